"""The directory of Parquet tables that jobs write to, with progress markers for resuming interrupted jobs."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.sources.filesystem import Location
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import (
    truncate_partitions,
    read_partitions,
    read_table,
    write_partitions,
    write_table,
)


def partition_values(df: DataFrame, partition_col: str) -> list[str]:
    """Return the distinct values of a month or year partition column as strings."""
    # Collect as strings, since a date with a mistyped year such as 0202 does not round-trip through Python.
    return [
        row[0]
        for row in df.select(partition_col)
        .distinct()
        .select(F.col(partition_col).cast("string"))
        .collect()
    ]


def partition_filter(partition_col: str, values: Iterable[str]) -> Column:
    """Build a partition-pruning predicate from values in the format returned by ``partition_values``."""
    return F.col(partition_col).cast("string").isin(list(values))


class Warehouse:
    """Named tables under one root directory. Defaults to a scratch directory removed when the application ends.

    Only one job may write to a table at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            create_scratch_folder(spark) if root is None else Location(spark, root)
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return str(self.root / name)

    def read(self, name: str, required: Iterable[str] = ()) -> DataFrame:
        """Read a table and validate that it has the ``required`` columns."""
        return read_table(self.spark, self.path(name), required=required)

    def read_partitions(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an incrementally built table, or return an empty DataFrame if it does not exist yet."""
        return read_partitions(self.spark, self.path(name), schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the stored table."""
        write_table(df, self.path(name))
        return read_table(self.spark, self.path(name), df.schema)

    def is_complete(self, name: str) -> bool:
        """Return whether the last ``replace`` of this table completed successfully."""
        return (self.root / name / "_SUCCESS").exists()

    def has_rows(self, name: str) -> bool:
        """Return whether the table is complete and non-empty."""
        return self.is_complete(name) and not self.read(name).isEmpty()

    def note(self, step: str) -> Location:
        """Return the location of a step's progress marker file."""
        return self.root / f"progress/{step}"

    def recall(self, step: str) -> dict:
        """Load the state saved by ``remember``. Returns an empty dict if the marker is missing or truncated."""
        try:
            return json.loads(self.note(step).read_text())
        except json.JSONDecodeError:
            return {}

    def remember(self, step: str, state: dict) -> None:
        """Overwrite a step's progress marker with a small JSON state, such as one entry per calendar month."""
        self.note(step).write_text(json.dumps(state))

    def once(
        self,
        step: str,
        version: str,
        action: Callable[[], object],
        tables: Iterable[str] = (),
    ) -> None:
        """Run ``action`` unless it already succeeded for this input ``version`` and its tables are complete.

        The progress marker is cleared before the action runs, so an interrupted step is never treated as complete.
        """
        marker = self.note(step)
        if marker.read_text() == version and all(
            self.is_complete(name) for name in tables
        ):
            return
        marker.write_text("")
        action()
        marker.write_text(version)

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: str | None = None,
        partitions: Iterable[str] | None = None,
    ) -> None:
        """Overwrite a table with ``merge_fn(existing_df, updates_df)``. ``merge_fn`` must be idempotent.

        With ``partition_by``, a month or year column, only the given ``partitions`` are read and rewritten. They
        default to those in ``updates_df``, which is then scanned twice. To prevent data loss, the result is fully
        staged before the table is modified, and any merge that was interrupted while committing its staged
        result is completed first.
        """
        self.finish_merge(name)
        existing_df = self.read_partitions(name, updates_df.schema)
        to_truncate = set(partitions or ())
        if partition_by:
            existing_df = existing_df.filter(
                partition_filter(
                    partition_by,
                    to_truncate or partition_values(updates_df, partition_by),
                )
            )
        merged_df = self.replace(
            f"staging/{name}/merged",
            merge_fn(existing_df, updates_df).select(*updates_df.columns),
        )
        if to_truncate:
            to_truncate -= set(partition_values(merged_df, partition_by))
        manifest = {
            "schema": merged_df.schema.jsonValue(),
            "partition_by": partition_by,
            "emptied": sorted(to_truncate),
        }
        self.remember(f"{name}.merge", manifest)
        self.finish_merge(name)

    def finish_merge(self, name: str) -> None:
        """Commit the staged result of a pending merge, if any, to the target table."""
        if not (manifest := self.recall(f"{name}.merge")):
            return
        merged_df = read_table(
            self.spark,
            self.path(f"staging/{name}/merged"),
            StructType.fromJson(manifest["schema"]),
        )
        if partition_col := manifest["partition_by"]:
            write_partitions(merged_df, self.path(name), partition_col)
            truncate_partitions(
                merged_df, self.path(name), partition_col, manifest["emptied"]
            )
        else:
            write_table(merged_df, self.path(name))
        self.remember(f"{name}.merge", {})
