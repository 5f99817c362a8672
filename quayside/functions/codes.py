"""Classification code helpers. Codes are always strings, to preserve leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions import ColumnOrName


def code_prefix(code: ColumnOrName, length: Column | int) -> Column:
    """Return the ancestor code with ``length`` characters. Shorter codes are returned unchanged."""
    return F.substring(code, 1, length)


def code_level(code: ColumnOrName) -> Column:
    """Return a code's hierarchy level, which is its length."""
    return F.length(code)


def split_codes(codes: ColumnOrName) -> Column:
    """Split a space-delimited list of codes, keeping empty tokens to preserve positions."""
    return F.split(codes, " ", -1)
