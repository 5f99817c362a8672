"""Command-line entry point for the corpus jobs."""

from quayside.catalog import get_module_jobs
from quayside.cli import main

if __name__ == "__main__":
    main(jobs=get_module_jobs("quayside.llm.jobs"))
