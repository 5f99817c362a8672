"""Row filters. All are plain predicates, which Spark pushes down to the scan."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import code_level
from quayside.functions.months import parse_period
from quayside.functions.text import is_leaf_label
from quayside.vocabulary import GRAND_TOTAL

# Sentinel end period for a range that runs through the latest month.
OPEN_END = "0"


def drop_totals(df: DataFrame) -> DataFrame:
    """Drop each report's grand-total row. Rows with a null period are kept."""
    return df.filter(~F.col("period").eqNullSafe(GRAND_TOTAL))


def filter_leaf_rows(df: DataFrame) -> DataFrame:
    """Keep the leaf category rows and drop the subtotal rows between them."""
    return df.filter(is_leaf_label("label"))


def filter_direction(df: DataFrame, *directions: str) -> DataFrame:
    """Keep the rows whose direction exactly matches one of ``directions``."""
    return df.filter(F.col("direction").isin(*directions))


def _parse_month_bound(bound: date | str) -> date:
    return bound if isinstance(bound, date) else parse_period(bound)


def filter_months(
    df: DataFrame, start: date | str, end: date | str | None = None
) -> DataFrame:
    """Keep the months from ``start`` through ``end``, given as dates or as ``yyyy.MM``.

    If ``end`` is omitted or ``"0"``, the range is open-ended. On a month-partitioned store, other partitions are pruned.
    """
    filtered = df.filter(F.col("month") >= _parse_month_bound(start))
    return (
        filtered
        if end in (None, OPEN_END)
        else filtered.filter(F.col("month") <= _parse_month_bound(end))
    )


def drop_null_codes(df: DataFrame, *columns: str) -> DataFrame:
    """Drop the rows that have a null in any of the given code or key columns."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def filter_code_level(df: DataFrame, column: str, *levels: int) -> DataFrame:
    """Keep the rows whose code is at one of the given hierarchy levels."""
    return df.filter(code_level(column).isin(*levels))
