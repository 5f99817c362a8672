"""Column expressions for customs report data. Each accepts a column or a column name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def propagate_nulls(
    source: ColumnOrName, derived: Column, placeholder: object
) -> Column:
    """Wrap ``derived`` so it is null exactly when ``source`` is. ``placeholder`` is any non-null value of its type.

    Spark pushes not-null filters on join and grouping keys down to the scan. This wrapper lets the
    filter apply to the source column, which avoids computing the derived key twice for every row.
    """
    return F.when(
        as_column(source).isNotNull(), F.coalesce(derived, F.lit(placeholder))
    )
