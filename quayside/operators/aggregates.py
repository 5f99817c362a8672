"""Aggregation operators. By default each uses map-side aggregation, so a hot key shuffles one row per task."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import ColumnOrName
from quayside.functions.numbers import zero_if_null, total
from quayside.operators.columns import quoted
from quayside.operators.filters import drop_null_codes, filter_direction
from quayside.operators.partitioning import spread
from quayside.schemas import FLOW_MEASURES
from quayside.vocabulary import DIRECTION_SUFFIXES, EXPORT, IMPORT

LIST_SEPARATOR = ", "

# Lists are first concatenated in chunks that each cover 2^14 consecutive source positions.
_CHUNK_BITS = 14


def dedupe(
    df: DataFrame, order: str | None = None, few_repeats: bool = False
) -> DataFrame:
    """Remove duplicate rows.

    ``order`` names a position column that is excluded from the comparison; its minimum value is kept.
    Set ``few_repeats`` when duplicates are rare, so the deduplicating tasks must hold nearly all rows. The input is
    then repartitioned by its size without map-side aggregation, regardless of the session's shuffle partition count.
    """
    key_columns = [quoted(name) for name in df.columns if name != order]
    rows = spread(df, *key_columns) if few_repeats else df
    if order is None:
        return rows.distinct()
    return rows.groupBy(*key_columns).agg(F.min(order).alias(order))


def distinct_values(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return the distinct non-null values of a column as a single-column DataFrame."""
    values = df.select(column)
    return drop_null_codes(values, *values.columns).distinct()


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the measures per key. Rows with a null key are dropped, and an all-null measure sums to 0."""
    return (
        drop_null_codes(df, *keys)
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in measures))
    )


def split_by_direction(df: DataFrame) -> DataFrame:
    """Split each row's weight and amount into export and import columns, with 0 for the other direction."""
    return df.withColumns(
        {
            f"{prefix}_{unit}": zero_if_null(
                F.when(F.col("direction") == direction, F.col(measure))
            )
            for unit, measure in (("ton", "weight"), ("kusd", "amount"))
            for prefix, direction in (("export", EXPORT), ("import", IMPORT))
        }
    )


def pivot_direction(
    df: DataFrame, keys: Sequence[str], keep_other_directions: bool = False
) -> DataFrame:
    """Sum export and import rows into one row per key with four weight and amount columns.

    Other directions do not contribute to the sums. With ``keep_other_directions`` their keys still get a row.
    """
    rows = (
        drop_null_codes(df, "direction")
        if keep_other_directions
        else filter_direction(df, EXPORT, IMPORT)
    )
    return sum_by(split_by_direction(rows), keys, FLOW_MEASURES)


def pivot_values(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a pivot column.

    Raises if there are more than ``spark.sql.pivotMaxValues``, as Spark's own pivot does.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        row[0] for row in distinct_values(df, column).orderBy(column).take(limit + 1)
    ]
    if len(values) > limit:
        raise ValueError(
            f"{column} has more than {limit} values; raise spark.sql.pivotMaxValues to spread them"
        )
    return values


def _disambiguate_headers(headers: Sequence[str]) -> list[str]:
    """Add a numeric suffix to headers that collide under Spark's case-insensitive column resolution."""
    seen: Counter[str] = Counter()
    names = []
    for header in headers:
        seen[header.lower()] += 1
        names.append(
            header if seen[header.lower()] == 1 else f"{header} #{seen[header.lower()]}"
        )
    return names


def pivot_dynamic(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Sequence[str] | None = None,
    suffixes: Mapping[str, str] = DIRECTION_SUFFIXES,
) -> DataFrame:
    """Sum each measure in ``suffixes`` into one column per value of ``column``, named value + suffix.

    If ``values`` is omitted, they are collected from the data, which costs an extra pass.
    """
    rows = drop_null_codes(df, *keys, column)
    values = pivot_values(rows, column) if values is None else list(values)
    if not values:
        return rows.select(*keys).distinct()
    # Pivot on each value's index to keep arbitrary strings out of the plan's intermediate column names.
    indexed = rows.withColumn("_value", F.array_position(F.lit(values), F.col(column)))
    pivoted = indexed.groupBy(*keys).pivot("_value", list(range(1, len(values) + 1)))
    pivoted = pivoted.agg(*(F.sum(measure).alias(measure) for measure in suffixes))
    headers = _disambiguate_headers(
        [value + suffix for value in values for suffix in suffixes.values()]
    )
    return pivoted.fillna(0, pivoted.columns[len(keys) :]).toDF(*keys, *headers)


def _ordered_listagg(column: str, order: str) -> Column:
    return F.expr(
        f"listagg(`{column}`, '{LIST_SEPARATOR}') WITHIN GROUP (ORDER BY `{order}`)"
    ).alias(column)


def concat_ordered(
    df: DataFrame, keys: Sequence[str], column: str, order: str
) -> DataFrame:
    """Concatenate each group's strings by integer position. Nulls are skipped; an all-null group yields null.

    Chunks of consecutive positions are sorted and concatenated in parallel, so the final task for a very
    large group receives only the pre-aggregated chunks.
    """
    chunk_id = F.shiftright(F.col(order).cast("bigint"), _CHUNK_BITS).alias("_piece")
    chunks = df.groupBy(*keys, chunk_id).agg(_ordered_listagg(column, order))
    return chunks.groupBy(*keys).agg(_ordered_listagg(column, "_piece"))


def concat_distinct(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    distinct_on: Sequence[str],
    order: str,
) -> DataFrame:
    """Like ``concat_ordered``, but keep only the first occurrence of each string within ``distinct_on``."""
    selected_columns = dict.fromkeys([*keys, *distinct_on, column, order])
    return concat_ordered(
        dedupe(df.select(*selected_columns), order), keys, column, order
    )


def content_digest(columns: Sequence[str]) -> Column:
    """Build an aggregate expression for an order-independent checksum of the rows. Collisions are very unlikely."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(20,0)"))
        for seed in (1, 2)
    )
    return F.concat_ws(
        ":", F.count("*").cast("string"), *(value.cast("string") for value in hash_sums)
    )
