"""Union, explode and unpivot operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import split_codes
from quayside.operators.filters import drop_null_codes

_PERIOD_ROLES = ("current", "earlier")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(
    dfs_by_tag: Mapping[str, DataFrame], tag_col: str = "dataset"
) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_all(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def explode_codes(
    df: DataFrame, list_col: str, code_col: str, position_col: str | None = None
) -> DataFrame:
    """Explode a space-separated list into one row per token, in ``code_col``. A null list produces no rows.

    If given, ``position_col`` holds the token's 0-based index in its list.
    """
    tokens = F.posexplode(split_codes(list_col)).alias(
        position_col or "_position", code_col
    )
    return df.select("*", tokens).drop(list_col, "_position")


def unpivot_codes(
    df: DataFrame, id_cols: Sequence[str], code_cols: Sequence[str]
) -> DataFrame:
    """Unpivot code columns into rows of ``source_column`` and ``code``, dropping nulls."""
    return drop_null_codes(
        df.unpivot(list(id_cols), list(code_cols), "source_column", "code"), "code"
    )


def unpivot_direction(
    df: DataFrame, id_cols: Sequence[str], units: Sequence[str]
) -> DataFrame:
    """Unpivot ``export_<unit>`` and ``import_<unit>`` columns into an 'export' row and an 'import' row."""
    flow_structs = (
        F.struct(
            F.lit(flow).alias("direction"),
            *(F.col(f"{flow}_{unit}").alias(unit) for unit in units),
        )
        for flow in ("export", "import")
    )
    return df.select(*id_cols, F.inline(F.array(*flow_structs)))


def with_lagged_measure(
    df: DataFrame, keys: Sequence[str], period: str, lag: int, measure: str
) -> DataFrame:
    """Return the measure (``current``) and its value ``lag`` periods ago (``earlier``) per key and numeric period.

    A row exists if either value does, with null for the other. Equivalent to a full outer self-join, in one pass.
    """
    roles = F.posexplode(F.array(period, F.col(period) + lag)).alias("_role", period)
    aggs = (
        F.sum(F.when(F.col("_role") == role, F.col(measure))).alias(name)
        for role, name in enumerate(_PERIOD_ROLES)
    )
    return df.select(*keys, measure, roles).groupBy(period, *keys).agg(*aggs)


def cells_to_rows(df: DataFrame, cells_col: str, fields: Sequence[str]) -> DataFrame:
    """Split a flat array of table cells into records, each a sequence number (dropped) followed by ``fields``.

    ``record_no`` is the record's 0-based index in its array. An incomplete last record is padded with
    nulls, or dropped if it has only its first cell.
    """
    record_width = len(fields) + 1
    cells = F.col(cells_col)
    starts = F.sequence(
        F.lit(2), F.greatest(F.size(cells), F.lit(2)), F.lit(record_width)
    )
    records = F.transform(starts, lambda start: F.slice(cells, start, len(fields)))
    id_cols = [name for name in df.columns if name != cells_col]
    return (
        df.select(*id_cols, F.posexplode(records).alias("record_no", "_record"))
        .filter(F.size("_record") > 0)
        .select(
            *id_cols,
            "record_no",
            *(F.get("_record", i).alias(name) for i, name in enumerate(fields)),
        )
    )
