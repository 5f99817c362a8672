"""Streaming state stored in a table that micro-batches append to, with periodic compaction."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import fits_broadcast, null_safe_lookup_join
from quayside.sources.warehouse import Warehouse, partition_filter

APPENDS_PER_COMPACTION = 16


@dataclass(frozen=True)
class Journal:
    """A state table partitioned by ``month``. ``compact`` periodically drops superseded rows from a partition.

    A retried micro-batch appends its rows again, so readers must tolerate duplicates.
    """

    warehouse: Warehouse
    name: str
    compact: Callable[[DataFrame], DataFrame]

    def _stored(self, template_df: DataFrame, months: Sequence[str]) -> DataFrame:
        self.warehouse.finish_merge(self.name)
        return self.warehouse.read_partitions(self.name, template_df.schema).filter(
            partition_filter("month", months)
        )

    def matching(
        self, batch_df: DataFrame, keys: Sequence[str], months: Sequence[str]
    ) -> DataFrame:
        """Return the journal rows in ``months`` that match the batch on ``keys``, using a null-safe semi join."""
        return null_safe_lookup_join(
            self._stored(batch_df, months), batch_df.select(*keys), keys, "left_semi"
        )

    def unseen(self, batch_df: DataFrame, months: Sequence[str]) -> DataFrame:
        """Return the distinct batch rows that are not in the journal for ``months``, using a single shuffle.

        A batch small enough to broadcast filters the journal at the scan, so unmatched journal rows are not shuffled.
        """
        existing_df = (
            self.matching(batch_df, batch_df.columns, months)
            if fits_broadcast(batch_df)
            else self._stored(batch_df, months)
        )
        union_df = batch_df.withColumn("_known", F.lit(False)).unionByName(
            existing_df.withColumn("_known", F.lit(True))
        )
        return (
            union_df.groupBy(*batch_df.columns)
            .agg(F.max("_known").alias("_known"))
            .filter(~F.col("_known"))
            .drop("_known")
        )

    def append(self, df: DataFrame, months: Sequence[str]) -> None:
        """Append rows for ``months``, compacting each partition after every ``APPENDS_PER_COMPACTION`` appends."""
        self.warehouse.finish_merge(self.name)
        df.hint("rebalance", "month").write.partitionBy("month").parquet(
            self.warehouse.path(self.name), "append"
        )
        append_counts = self.warehouse.recall(self.name)
        append_counts |= {
            month: (append_counts.get(month, 0) + 1) % APPENDS_PER_COMPACTION
            for month in months
        }
        if months_to_compact := [month for month in months if not append_counts[month]]:
            self.warehouse.merge(
                self.name,
                df,
                lambda existing_df, _: self.compact(existing_df),
                "month",
                months_to_compact,
            )
        self.warehouse.remember(self.name, append_counts)
