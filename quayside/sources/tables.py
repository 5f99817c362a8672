"""Table readers and writers. A location is either a Parquet path or ``catalog:`` followed by a table name."""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quayside.errors import SchemaError
from quayside.operators.partitioning import read_with_small_splits
from quayside.schemas import (
    INPUT_SCHEMAS,
    MONTH_STORE_SCHEMA,
    REPORT_TABLES,
    require_columns,
)
from quayside.session import concurrently
from quayside.sources.filesystem import Location

CATALOG_PREFIX = "catalog:"


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str | None = None,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read a table and validate that it has the ``required`` columns."""
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    else:
        df = (spark.read if schema is None else spark.read.schema(schema)).parquet(
            location
        )
    return require_columns(df, required, location)


def read_in_small_splits(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table with small input splits. Intended for many narrow rows that will be grouped or sorted."""
    return read_with_small_splits(
        spark, partial(read_table, location=path, schema=schema)
    )


def replacing(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path`` with ``df``.

    Spark would overwrite any existing data, so this raises FileExistsError if the path contains non-Spark output.
    """
    target = Location(df.sparkSession, path)
    if target.exists() and (
        target.is_file() or target.count("[^_.]*") > target.count("{part-*,*=*}")
    ):
        raise FileExistsError(
            f"{path} holds something other than a table, so it is not replaced"
        )
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static"
    )


def _parquet_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a Parquet overwrite writer that uses Zstandard compression unless the session configures a codec."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return replacing(df, path).format("parquet").option("compression", codec)


def write_table(df: DataFrame, location: str) -> None:
    """Write a table, overwriting any existing version."""
    if location.startswith(CATALOG_PREFIX):
        df.write.saveAsTable(
            location.removeprefix(CATALOG_PREFIX), "parquet", "overwrite"
        )
    else:
        _parquet_overwrite_writer(df, location).save()


def write_partitions(
    df: DataFrame, path: str, partition_col: str, rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rebalancing keeps the file count per partition low while still splitting skewed partitions across tasks.
    It can be skipped if ``df`` is already range-partitioned by ``partition_col``.
    """
    writer = _parquet_overwrite_writer(
        df.hint("rebalance", partition_col) if rebalance else df, path
    )
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).save()


def truncate_partitions(
    template_df: DataFrame, path: str, partition_col: str, values: Iterable[str]
) -> None:
    """Overwrite the given partitions with empty ones, using the schema of ``template_df``."""
    for value in values:
        write_table(
            template_df.drop(partition_col).limit(0), f"{path}/{partition_col}={value}"
        )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the columns of ``schema`` from all partitions, or return an empty DataFrame if the path does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not Location(spark, path).exists():
        return spark.createDataFrame([], schema).limit(0)
    return read_in_small_splits(spark, path, schema).select(*schema.names)


def write_months(df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Overwrite the month partitions present in ``df``, even if it has fewer rows for them than are stored."""
    write_partitions(df, path, "month", rebalance)


def read_months(
    spark: SparkSession, path: str, schema: StructType = MONTH_STORE_SCHEMA
) -> DataFrame:
    """Read all month partitions as one DataFrame. Filtering on ``month`` prunes partitions."""
    return read_partitions(spark, path, schema)


def input_path(input_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def _is_type_compatible(actual_type: DataType, declared_type: DataType) -> bool:
    """Return whether the Parquet reader can losslessly read the stored type as the declared type."""
    compatible_types = {LongType(): IntegralType, TimestampNTZType(): TimestampType}
    return actual_type == declared_type or isinstance(
        actual_type, compatible_types.get(declared_type, ())
    )


def read_input(
    spark: SparkSession, input_dir: str, name: str, keep_other_columns: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, after validating that the file schema is compatible.

    A code stored as a number is rejected rather than cast, since its leading zeros are already lost.
    """
    path = input_path(input_dir, name)
    declared_schema = INPUT_SCHEMAS[name]
    file_schema = read_table(spark, path, required=declared_schema.names).schema
    for field in declared_schema:
        if not _is_type_compatible(file_schema[field.name].dataType, field.dataType):
            actual = file_schema[field.name].dataType.simpleString()
            expected = field.dataType.simpleString()
            raise SchemaError(
                f"{path} holds {field.name} as {actual}, not as {expected}"
            )
    extra_fields = (
        [field for field in file_schema if field.name not in declared_schema.names]
        if keep_other_columns
        else []
    )
    read_fn = read_in_small_splits if name in REPORT_TABLES else read_table
    return read_fn(spark, path, StructType([*declared_schema, *extra_fields]))


def read_inputs(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables with ``read_input``, validating their schemas concurrently."""
    return concurrently(
        spark, *(partial(read_input, spark, input_dir, name) for name in names)
    )


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of the data files under ``paths`` without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that changes when a file under ``paths`` is added, removed or rewritten."""
    summary = (
        list_files(spark, paths).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    )
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()[:16]
