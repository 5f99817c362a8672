"""DataFrame operators. Each takes a DataFrame first, so it can be chained with ``DataFrame.transform``."""
