"""Exact deduplication against a persistent index of text digests, using only built-in Spark functions.

The index is a Parquet table bucketed and sorted by digest. Each new batch is shuffled into the same buckets
and sort-merge joined against it, so the index itself is never shuffled or rewritten, regardless of its size.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import (
    ASCII_WHITESPACE,
    keep_one_per_row_key,
    row_key,
    text_or_empty,
)
from quayside.operators.joins import salted_lookup_join
from quayside.session import shuffle_partitions
from quayside.sources.filesystem import Location
from quayside.sources.scratch import materialize


def text_digest() -> Column:
    """Return the 32-byte SHA-256 of ``text`` with ASCII whitespace removed. Null is treated as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(), f"[{ASCII_WHITESPACE}]+", ""), 256)
    )


class DigestIndex:
    """A persistent index that maps the digest of every text seen so far to its canonical document.

    The number of ``buckets`` is fixed when the index is created and defaults to the session's number of
    shuffle partitions. Allow one bucket per few million texts. Each batch adds a file to every bucket; to
    compact an index or increase its bucket count, merge it into a new one with ``absorb``. Concurrent writers
    are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        index_dir = Location(spark, path).make_folder()
        bucket_count_file = index_dir / "_buckets"
        if not bucket_count_file.read_text():
            if index_dir.count("[^_.]*"):
                raise FileExistsError(
                    f"{path} holds something other than a digest index"
                )
            bucket_count_file.write_text(str(buckets or shuffle_partitions(spark)))
        self.spark = spark
        self.buckets = int(bucket_count_file.read_text())
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"{path} was created with {self.buckets} buckets, not {buckets}"
            )

        # Spark stores bucketing metadata in its catalog, so each session has to register the table again.
        self._name = (
            "digest_index_"
            + hashlib.sha256(
                f"{self.buckets} {index_dir.qualified()}".encode()
            ).hexdigest()[:16]
        )
        escaped_location = (
            index_dir.qualified().replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} (digest binary, keeper struct<doc_id: bigint, text_hash: bigint>)"
            f" USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def close(self) -> None:
        """Drop the table from the session's catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._name}")

    def entries(self) -> DataFrame:
        """Return each stored ``digest`` with the row key of its canonical document (``keeper``)."""
        self.spark.catalog.refreshTable(self._name)
        return self.spark.table(self._name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return self._merge(df, "left_anti")

    def _merge(self, df: DataFrame, how: str) -> DataFrame:
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )

    def absorb(self, other: "DigestIndex") -> None:
        """Append the entries of ``other`` that are missing from this index, as one sorted file per bucket.

        ``other`` is not modified. If a digest is in both indexes, this index keeps its canonical document.
        """
        self.unseen(other.entries()).write.insertInto(self._name)

    def add(self, docs: DataFrame) -> DataFrame:
        """Append the digests of new texts to the index, and map every row to its canonical document.

        Texts are duplicates if they differ only in ASCII whitespace; null, empty and blank texts are all equal.
        A text that is already indexed keeps its canonical document. Otherwise the row with the most code points
        is chosen, with ties broken by smallest id, nulls last. If that row is repeated, only one copy is ``kept``.

        Returns one row per input row: ``doc_id``, ``row_key``, ``digest``, ``keep_id``, ``group_size`` (the
        rows in this batch with the same digest) and ``kept``. Other columns are ignored. The call is idempotent:
        retrying a batch, e.g. after an interruption, writes any missing entries and returns the same result.
        """
        length = F.length(text_or_empty()).alias("length")
        hashed_docs = docs.select(
            text_digest().alias("digest"), row_key().alias("row_key"), length
        )
        hashed_docs = materialize(
            hashed_docs.withColumn("number", F.monotonically_increasing_id())
        )
        sort_key = F.struct(
            -F.col("length"), F.col("row_key.doc_id").isNull(), "row_key", "number"
        )
        best_row_aggs = (
            F.min(sort_key)["row_key"].alias("best"),
            F.min(sort_key)["number"].alias("best_number"),
        )
        groups = materialize(
            hashed_docs.groupBy("digest").agg(
                *best_row_aggs, F.count("*").alias("group_size")
            )
        )

        self.unseen(groups.select("digest", "best")).write.insertInto(self._name)

        is_canonical = F.col("best") == F.col("keeper")
        duplicate_groups = materialize(
            self._merge(groups, "inner").filter(
                (F.col("group_size") > 1) | ~is_canonical
            )
        )
        return salted_lookup_join(
            hashed_docs, duplicate_groups, "digest", "left"
        ).select(
            "row_key.doc_id",
            "row_key",
            "digest",
            F.coalesce("keeper", "row_key")["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(
                is_canonical & (F.col("number") == F.col("best_number")), F.lit(True)
            ).alias("kept"),
        )

    def admit(self, docs: DataFrame) -> DataFrame:
        """Index the documents with ``add`` and return only the canonical ones, preserving all columns."""
        return keep_one_per_row_key(docs, self.add(docs).filter("kept"))
