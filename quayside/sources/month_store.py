"""Storage for the HS10 history, partitioned by month. Each partition holds that month's latest batch."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.aggregates import content_digest, dedupe
from quayside.operators.partitioning import estimate_task_count
from quayside.plans.history import (
    filter_accepted_rows,
    filter_latest_batches,
    validate_hs10,
)
from quayside.sources.scratch import materialize, release_materialized
from quayside.sources.tables import (
    truncate_partitions,
    list_files,
    read_months,
    write_months,
)
from quayside.sources.warehouse import Warehouse, partition_filter

MONTH_STORE = "hs10_months"


class MonthVersion(NamedTuple):
    """The version of a month partition. File loads rank above the batch they follow and below the next batch.

    ``content`` is the row count and digest of the delivered rows, or None for a month loaded by streaming.
    """

    batch: int
    from_files: bool = False
    content: str | None = None

    @property
    def rank(self) -> tuple[int, bool]:
        return self.batch, self.from_files


class MonthStore:
    """Incrementally loaded HS10 history. Changed months are detected from the incoming rows, so none are missed.

    A month's batch ID is read from the table, and its digest from saved state that is cleared while the month
    is being written. An interrupted load therefore reprocesses its unfinished months on the next run.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.path = warehouse.path(MONTH_STORE)

    def exists(self) -> bool:
        """Return whether any data has been loaded."""
        return (self.warehouse.root / MONTH_STORE).exists()

    def read(self) -> DataFrame:
        """Read the full history as one DataFrame."""
        return read_months(self.spark, self.path)

    def _noted(self) -> dict[str, MonthVersion]:
        return {
            month: MonthVersion(*fields)
            for month, fields in self.warehouse.recall(MONTH_STORE).items()
        }

    def versions(self) -> dict[str, MonthVersion]:
        """Return the version of each stored month."""
        self.warehouse.finish_merge(MONTH_STORE)
        stored_batches = (
            self.read()
            .groupBy(F.col("month").cast("string"))
            .agg(F.max("batch_id"))
            .collect()
        )
        saved_versions = {
            (month, version.batch): version for month, version in self._noted().items()
        }
        return {
            month: saved_versions.get((month, batch), MonthVersion(batch))
            for month, batch in stored_batches
        }

    def last_batch(self) -> int:
        """Return the highest stored batch ID, or 0 if the store is empty."""
        return max((version.batch for version in self.versions().values()), default=0)

    def year_fingerprints(self) -> dict[str, str]:
        """Return a fingerprint per year that changes whenever one of its months is written."""
        if not self.exists():
            return {}
        files_df = list_files(self.spark, [self.path])
        year = (
            F.regexp_extract("path", r"/month=(\d+)-[^/]*/[^/]*\z", 1)
            .cast("int")
            .cast("string")
        )
        return dict(
            files_df.groupBy(year).agg(content_digest(files_df.columns)).collect()
        )

    def _delivered(self, df: DataFrame, from_files: bool) -> dict[str, MonthVersion]:
        digests_df = df.groupBy("month", "batch_id").agg(
            content_digest(df.columns).alias("content")
        )
        latest_df = digests_df.groupBy(F.col("month").cast("string")).agg(
            F.max(F.struct("batch_id", "content"))
        )
        return {
            month: MonthVersion(batch, from_files, content)
            for month, (batch, content) in latest_df.collect()
        }

    def _withdrawn(
        self,
        validated_df: DataFrame,
        stored: dict[str, MonthVersion],
        incoming: dict[str, MonthVersion],
    ) -> set[str]:
        """Return the stored months whose source batch has been redelivered without them."""
        candidates = {
            month: version.batch
            for month, version in stored.items()
            if version.content is not None and not version.from_files
            if month not in incoming or incoming[month].batch < version.batch
        }
        redelivered_df = validated_df.select("batch_id").filter(
            F.col("batch_id").isin(list(set(candidates.values())))
        )
        redelivered_batches = (
            {batch for (batch,) in redelivered_df.distinct().collect()}
            if candidates
            else set()
        )
        return {
            month for month, batch in candidates.items() if batch in redelivered_batches
        }

    def _write(self, df: DataFrame, versions: dict[str, MonthVersion]) -> None:
        target_keys = [
            f"{month} {version.batch}" for month, version in versions.items()
        ]
        month_batch_key = F.concat_ws(
            " ", F.col("month").cast("string"), F.col("batch_id").cast("string")
        )
        # A single shuffle co-locates duplicates and limits the files per month. Sorting by code improves compression.
        partitioned_df = df.filter(
            month_batch_key.isin(target_keys)
        ).repartitionByRange(estimate_task_count(df), "month", "hs10", "product_name")
        write_months(
            dedupe(partitioned_df).sortWithinPartitions("month", "hs10"),
            self.path,
            rebalance=False,
        )

    def load(self, raw_df: DataFrame, commits: int = 1) -> None:
        """Validate raw rows and load them with ``load_screened``, skipping invalid rows."""
        validated_df = materialize(validate_hs10(raw_df))
        self.load_screened(validated_df, commits)
        release_materialized(validated_df)

    def load_screened(
        self, validated_df: DataFrame, commits: int = 1, from_files: bool = False
    ) -> None:
        """Overwrite the months that are new, superseded or corrected in a materialized ``validate_hs10`` result.

        Each incoming batch is treated as complete, so a month missing from a redelivered batch falls back to an
        earlier batch or is deleted. Otherwise, an earlier batch never overwrites a month, and months absent from
        the input are left unchanged. Months are written oldest batch first in at most ``commits`` steps; more
        steps mean less reprocessing after a failure.
        """
        accepted_df, stored = filter_accepted_rows(validated_df), self.versions()
        incoming = self._delivered(accepted_df, from_files)
        withdrawn_months = (
            set() if from_files else self._withdrawn(validated_df, stored, incoming)
        )
        pending_months = [
            month
            for month, version in sorted(
                incoming.items(), key=lambda item: (item[1].batch, item[0])
            )
            if month in withdrawn_months
            or (
                version != stored.get(month)
                and version.rank >= stored.get(month, version).rank
            )
        ]
        stored |= {
            month: stored[month]._replace(content="")
            for month in stored.keys() & {*pending_months, *withdrawn_months}
        }
        self.warehouse.remember(MONTH_STORE, stored)

        truncate_partitions(
            accepted_df, self.path, "month", withdrawn_months - incoming.keys()
        )
        for step in range(commits):
            if months := pending_months[
                len(pending_months)
                * step
                // commits : len(pending_months)
                * (step + 1)
                // commits
            ]:
                new_versions = {month: incoming[month] for month in months}
                self._write(accepted_df, new_versions)
                stored |= new_versions
                self.warehouse.remember(MONTH_STORE, stored)

    def extend(self, df: DataFrame) -> None:
        """Merge prepared rows from partial batches, such as streaming micro-batches, into the store.

        Each month keeps only the latest batch across its stored and incoming rows.
        """
        file_load_batches = {
            month: version.batch
            for month, version in self._noted().items()
            if version.from_files
        }
        for batch in set(file_load_batches.values()):
            months = (
                month
                for month in file_load_batches
                if file_load_batches[month] == batch
            )
            df = df.filter(
                ~partition_filter("month", months) | (F.col("batch_id") > batch)
            )
        self.warehouse.merge(
            MONTH_STORE,
            df,
            lambda stored_df, new_df: filter_latest_batches(
                stored_df.unionByName(new_df)
            ),
            "month",
        )
