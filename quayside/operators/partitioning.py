"""Partition sizing that bounds the data per task, so that more input means more tasks rather than larger ones.

Report rows take about twenty times as much space in a hash table or a sort as in Parquet. Spark sizes tasks by
compressed bytes, so by default it would put many millions of rows in one task.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from quayside.functions import ColumnOrName
from quayside.session import rebind_to_session, clone_session, shuffle_partitions

# Target input file bytes per scan task, and per task that runs several consecutive aggregations.
SPLIT_BYTES = 8 << 20
TASK_BYTES = 4 << 20


def _source_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the source tables of ``df``, or None if Spark does not know it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return size if size < df.sparkSession._jconf.defaultSizeInBytes() else None


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for ``df``: one per ``TASK_BYTES`` of source data, and at least one per core."""
    spark, size = df.sparkSession, _source_bytes(df)
    if size is None:
        return shuffle_partitions(spark)
    return max(spark.sparkContext.defaultParallelism, ceil(size / TASK_BYTES))


def spread(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition into ``estimate_task_count`` partitions. Later groupings that include the keys need no shuffle."""
    return df.repartition(estimate_task_count(df), *keys)


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load a table with ``read``, capping input splits at ``SPLIT_BYTES``. Other tables keep the session's setting."""
    df = read(spark)
    is_small = (
        _source_bytes(df) or 0
    ) <= SPLIT_BYTES * spark.sparkContext.defaultParallelism
    if is_small or spark._jconf.filesMaxPartitionBytes() <= SPLIT_BYTES:
        return df
    # A scan uses the split settings of the session that opened its files, regardless of which session runs it.
    conf = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // 16,
    }
    return rebind_to_session(spark, read(clone_session(spark, conf)))
