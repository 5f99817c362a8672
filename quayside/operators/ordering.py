"""Sorting, ranking and running aggregates that do not require a group to fit in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions import ColumnOrName
from quayside.functions.numbers import zero_if_null
from quayside.operators.columns import quoted
from quayside.operators.joins import lookup_join, null_safe_lookup_join
from quayside.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int = 2,
    position_col: str | None = None,
) -> DataFrame:
    """Keep the first ``n`` rows of each group, with a 1-based row number in ``position_col`` if given.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number_col = position_col or "_position"
    numbered = df.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(F.col(row_number_col) <= n).drop("_position")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_n_per_group(df, keys, order, 1)


def _ascending(keys: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(key) for key in keys]


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last. A row hash breaks ties, which splits a hot key across tasks."""
    return df.orderBy(*_ascending(keys), F.xxhash64(*map(quoted, df.columns)))


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each group, for groups of any size.

    The rows are range-partitioned evenly and materialized with ``store``, since a task retry could
    otherwise change the partition boundaries. Each partition computes its own window, then merges in the
    aggregates of the preceding partitions. A group's first row gets 0 for sums and null for maxima.
    ``order`` must be unique within a group.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    group_key = F.struct(*keys) if keys else F.lit(0)
    partitioned = store(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumns(
        {**sums, **maxima, "_part": F.struct("_slice", group_key.alias("group"))}
    )

    # This window sees one row per partition and group. Only a partition's first group can have started in
    # an earlier partition, so at most one carry-over row per partition is broadcast.
    prior_partitions = Window.partitionBy("_part.group").orderBy("_part._slice")
    prior_partitions = prior_partitions.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = (
        partitioned.groupBy("_part")
        .agg(*(fn(name).alias(name) for name, fn in agg_fns.items()))
        .select(
            "_part",
            F.count("*").over(prior_partitions).alias("_slices_before"),
            F.struct(
                *(
                    fn(name).over(prior_partitions).alias(name)
                    for name, fn in agg_fns.items()
                )
            ).alias("_carry"),
        )
        .filter(F.col("_slices_before") > 0)
    )

    prior_rows = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = partitioned.withColumns(
        {name: fn(name).over(prior_rows) for name, fn in agg_fns.items()}
    )
    return (
        local_aggs.join(F.broadcast(carry_over), "_part", "left")
        .withColumns(
            {name: zero_if_null(name) + zero_if_null(f"_carry.{name}") for name in sums}
        )
        .withColumns({name: F.greatest(name, f"_carry.{name}") for name in maxima})
        .drop("_part", "_slice", "_slices_before", "_carry")
    )


def with_global_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based global rank by ``keys`` with nulls last. Ties share a rank, as in SQL ``RANK``."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_ties"))
    running_counts = add_running_aggregates(
        key_counts, [], _ascending(keys), sums={"_before": F.col("_ties")}
    )
    return null_safe_lookup_join(
        df, running_counts.select(*keys, (F.col("_before") + 1).alias("position")), keys
    )


def rank_with_cumulative_sums(
    df: DataFrame, keys: Sequence[str], member_col: str, value_col: str
) -> DataFrame:
    """Rank each group's members by descending value, breaking ties by name, for computing cumulative shares.

    Adds ``position`` (1-based), ``before`` (the sum of the preceding values) and ``whole`` (the group total).
    """
    members = materialize(df)
    sums = {"position": F.lit(1), "before": F.col(value_col)}
    ranked = add_running_aggregates(
        members, keys, [F.desc(value_col), member_col], sums=sums
    )
    group_totals = members.groupBy(*keys).agg(F.sum(value_col).alias("whole"))
    return lookup_join(
        ranked.withColumn("position", F.col("position") + 1), group_totals, keys
    )
