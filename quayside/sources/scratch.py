"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import ScratchSpaceError
from quayside.sources.filesystem import Location
from quayside.sources.tables import read_in_small_splits, read_table

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ScratchSpaceError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder under the checkpoint directory that is deleted on application exit."""
    return (
        Location(spark, get_checkpoint_dir(spark)) / f"quayside-{uuid.uuid4().hex}"
    ).make_temporary_folder()


def materialize(df: DataFrame, small_splits: bool = False) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates lineage, avoids recomputing a shared result, and gives the planner accurate size statistics.
    Set ``small_splits`` if the DataFrame has many narrow rows that will be grouped or sorted.
    """
    folder = create_scratch_folder(df.sparkSession)
    path = str(folder / "table")
    df.write.parquet(path)
    materialized_df = (read_in_small_splits if small_splits else read_table)(
        df.sparkSession, path, df.schema
    )
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _SCRATCH_FOLDERS.pop(df).remove_temporary_folder()
