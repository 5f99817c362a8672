"""Joins between facts and the classification tables.

Classification tables grow with the data, so their size is checked before broadcasting. Duplicate keys
multiply rows, as in any join; ``quality.coverage.classification_conflicts`` reports such keys.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from quayside.functions.codes import code_level, code_prefix
from quayside.functions.numbers import zero_if_null, total
from quayside.functions.text import unwrap_label
from quayside.operators.columns import (
    drop_columns,
    hashable_columns,
    quoted,
    strip_name_suffix,
    unique_column_name,
)
from quayside.operators.filters import filter_code_level
from quayside.session import shuffle_partitions

SEARCH_LEVELS = (4, 6)
INDUSTRY_LEVELS = (2, 3, 4)

# Facts partitioned by leaf are also salted, so that a very large leaf is split across several tasks.
SALT_COLUMN = "_lane"
_NUM_SALT_BUCKETS = 8

# Fixed memory overhead per row and per field, excluding the contents of strings and nested values.
_SLOT_BYTES = 16
# Approximate upper bound on a nested value's in-memory bytes per byte of its string representation.
_NESTED_SIZE_FACTOR = 4


def _broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner would broadcast the table, based on its compressed file size."""
    return int(
        df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    ) <= _broadcast_threshold(df)


def measure_in_memory_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of a table's rows. This triggers a Spark job."""
    size = F.lit(_SLOT_BYTES * (1 + len(df.columns))).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zero_if_null(F.octet_length(quoted(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += (
                zero_if_null(F.octet_length(quoted(field.name).cast("string"))).cast(
                    "bigint"
                )
                * _NESTED_SIZE_FACTOR
            )
    return df.agg(total(size)).collect()[0][0]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's measured size is under ``spark.sql.autoBroadcastJoinThreshold``.

    Only a table whose files are that small is measured, so the answer is cheap.
    """
    return _is_estimated_broadcastable(df) and measure_in_memory_bytes(
        df
    ) <= _broadcast_threshold(df)


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def shuffle_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join by shuffling both sides, with a plan that lets adaptive query execution (AQE) split hot keys.

    AQE skew handling needs a dedicated shuffle directly below each side of the join. A table just grouped
    by the join key has none, so the rebalance hint adds one.
    """
    right = lookup.hint("rebalance")
    return facts.join(
        right.hint("merge") if _is_estimated_broadcastable(lookup) else right,
        _normalize_join_keys(on),
        how,
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Equi-join facts, whose keys may be heavily skewed, to a lookup table of any size.

    The lookup table is broadcast if its in-memory size allows, and shuffled otherwise. Pass ``table_bytes``
    if that size has already been measured.
    """
    if (
        fits_broadcast(lookup)
        if table_bytes is None
        else table_bytes <= _broadcast_threshold(lookup)
    ):
        return facts.join(F.broadcast(lookup), _normalize_join_keys(on), how)
    return shuffle_lookup_join(facts, lookup, on, how)


def salted_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but salt hot keys regardless of session settings. Reads the facts twice.

    With n shuffle partitions, only the n most frequent keys can exceed a partition's share. Each gets salts
    in proportion to its row count, at most 2n in total, and the lookup rows are replicated for every salt.
    A fact's salt is a hash of its values and partition ID, so even duplicate rows are distributed, and a
    retried task assigns the same salts.
    """
    keys = _normalize_join_keys(on)
    num_partitions = shuffle_partitions(facts.sparkSession)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    count_col, salt_col, num_salts_col = (
        unique_column_name(base, facts, lookup) for base in ("_rows", "_salt", "_salts")
    )
    top_keys = (
        facts.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .orderBy(F.desc(count_col), *keys)
        .limit(num_partitions)
    )
    share = F.col(count_col) / F.sum(count_col).over(Window.partitionBy())
    hot_keys = F.broadcast(
        top_keys.select(*keys, F.ceil(share * num_partitions).alias(num_salts_col))
    )
    num_salts = F.coalesce(num_salts_col, F.lit(1))
    row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns(facts))
    salted = facts.join(hot_keys, keys, "left").withColumn(
        salt_col, F.pmod(row_hash, num_salts)
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop(num_salts_col)
        .join(replicated.drop(num_salts_col).hint("merge"), [*keys, salt_col], how)
        .drop(salt_col)
    )


def null_safe_lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but treat nulls in the join keys as equal."""
    key = F.struct(*on)
    return lookup_join(
        facts.withColumn("_key", key),
        lookup.withColumn("_key", key).drop(*on),
        "_key",
        how,
    ).drop("_key")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would process each group in a single task."""
    totals = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return shuffle_lookup_join(df, totals, keys)


def salt_bucket(column: str) -> Column:
    """Hash a column to a salt bucket, for use as ``SALT_COLUMN``."""
    return F.pmod(F.hash(column), F.lit(_NUM_SALT_BUCKETS))


def attach_category(facts: DataFrame, category_short: DataFrame) -> DataFrame:
    """Replace each fact's label with its category path and description. Unmatched leaves are dropped.

    Facts partitioned by ``leaf`` and ``SALT_COLUMN`` are not reshuffled; the paths are replicated per salt bucket.
    """
    paths = strip_name_suffix(category_short)
    if SALT_COLUMN not in facts.columns:
        return lookup_join(
            facts.withColumn("cat5", unwrap_label("label")).drop("label"), paths, "cat5"
        )
    salted_facts = facts.withColumnRenamed("leaf", "cat5").drop("label")
    if fits_broadcast(paths):
        return salted_facts.join(F.broadcast(paths), "cat5").drop(SALT_COLUMN)
    replicated_paths = paths.withColumn(
        SALT_COLUMN, F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
    )
    return salted_facts.join(
        replicated_paths.hint("merge"), ["cat5", SALT_COLUMN]
    ).drop(SALT_COLUMN)


def attach_hs(facts: DataFrame, hs_bridge: DataFrame) -> DataFrame:
    """Add the category path and HS names of each fact's 10-digit code. Unmatched codes are dropped."""
    return salted_lookup_join(
        facts, drop_columns(hs_bridge, ["hs2", "hs4", "hs6", "position"]), "hs10"
    )


def join_summaries(paths: DataFrame, summaries: Sequence[DataFrame]) -> DataFrame:
    """Join summary tables, each with one row per leaf, to the category paths on ``cat5_name``."""
    return shuffle_lookup_join(
        paths,
        reduce(lambda left, right: left.join(right, "cat5_name"), summaries),
        "cat5_name",
    )


def attach_hs6_names(df: DataFrame, hs6_names: DataFrame) -> DataFrame:
    """Add ``hs6_name``, with one row per distinct name of the code, or null if it has none."""
    return lookup_join(
        df, hs6_names.select("hs6", "hs6_name").distinct(), "hs6", "left"
    )


def attach_industry(hs_bridge: DataFrame, industry_hs: DataFrame) -> DataFrame:
    """Join each code to the industry links of its 6-digit ancestor. Unmatched codes are dropped."""
    return lookup_join(hs_bridge, industry_hs.withColumnRenamed("hsc", "hs6"), "hs6")


def prefix_join(
    df: DataFrame,
    ancestors: DataFrame,
    levels: Sequence[int] = INDUSTRY_LEVELS,
    code_col: str = "isc5",
    ancestor_col: str = "istans_code",
) -> DataFrame:
    """Join each code to every ancestor that matches its prefix at one of the lengths in ``levels``.

    The prefixes are exploded and equi-joined, because a starts-with condition would need a nested loop join.
    """
    valid_levels = F.filter(
        F.lit(list(levels)), lambda level: level <= code_level(code_col)
    )
    prefixes = F.transform(valid_levels, lambda level: code_prefix(code_col, level))
    return lookup_join(
        df.withColumn(ancestor_col, F.explode(prefixes)), ancestors, ancestor_col
    )


def filter_hs_codes(facts: DataFrame, searches: DataFrame) -> DataFrame:
    """Keep the facts whose ``hs10`` starts with a 4- or 6-digit ``hs_code`` in ``searches``.

    ``searches`` may restrict each code by ``start_month`` and ``end_month``, where null means unbounded.
    Searches are aggregated to one row per code, with at most one range per calendar month, so a fact
    that matches several searches is never duplicated.
    """
    missing_bounds = [
        bound for bound in ("start_month", "end_month") if bound not in searches.columns
    ]
    searches = searches.withColumns(
        {bound: F.lit(None).cast("date") for bound in missing_bounds}
    )
    latest_end = F.when(F.every(F.col("end_month").isNotNull()), F.max("end_month"))
    ranges = (
        searches.groupBy("hs_code", "start_month")
        .agg(latest_end.alias("end_month"))
        .groupBy("hs_code")
        .agg(F.collect_list(F.struct("start_month", "end_month")).alias("ranges"))
    )

    def contains_month(interval: Column) -> Column:
        has_started = interval.start_month.isNull() | (
            interval.start_month <= F.col("month")
        )
        return has_started & (
            interval.end_month.isNull() | (F.col("month") <= interval.end_month)
        )

    joined = facts
    for level in SEARCH_LEVELS:
        level_ranges = filter_code_level(ranges, "hs_code", level).toDF(
            "_prefix", f"_ranges{level}"
        )
        joined = lookup_join(
            joined.withColumn("_prefix", code_prefix("hs10", level)),
            level_ranges,
            "_prefix",
            "left",
        )
    is_match = reduce(
        or_, (F.exists(f"_ranges{level}", contains_month) for level in SEARCH_LEVELS)
    )
    return joined.filter(is_match).select(*facts.columns)


def filter_pages_by_heading(pages: DataFrame, headings: DataFrame) -> DataFrame:
    """Keep the saved lookup pages whose ``hs4`` is in ``headings``."""
    return lookup_join(pages, headings.select("hs4"), "hs4", "left_semi")
