"""Publish serving copies of output tables for dashboards and other downstream consumers."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from quayside.operators.columns import rename_columns
from quayside.session import concurrently
from quayside.sources.tables import read_table, replacing, write_table
from quayside.vocabulary import DISPLAY_LABELS

# RFC 4180 quoting, with whitespace preserved. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Target:
    """The location, columns and output format of a published table."""

    location: str
    columns: Sequence[str]
    format: Literal["parquet", "csv"] = "parquet"
    korean_headers: bool = False

    @property
    def labels(self) -> dict[str, str]:
        """Mapping from column name to display header, for columns that are renamed on publish."""
        return DISPLAY_LABELS if self.korean_headers else {}


def _write_target(df: DataFrame, target: Target) -> None:
    output_df = rename_columns(df.select(*target.columns), target.labels)
    if target.format == "csv":
        replacing(output_df, target.location).format("csv").options(
            **_CSV_OPTIONS
        ).save()
    else:
        write_table(output_df, target.location)


def publish(df: DataFrame, targets: Sequence[Target]) -> None:
    """Overwrite each target with its projection of ``df``.

    Each target reads ``df`` separately, so pass a materialized table to keep them consistent and avoid recomputation.
    """
    concurrently(
        df.sparkSession, *(partial(_write_target, df, target) for target in targets)
    )


def read_published(
    spark: SparkSession, target: Target, schema: StructType
) -> DataFrame:
    """Read a published table, restoring the column names and types from ``schema``."""
    labels = target.labels
    read_schema = StructType(
        [
            StructField(labels.get(name, name), schema[name].dataType)
            for name in target.columns
        ]
    )
    if target.format != "csv":
        return read_table(spark, target.location, read_schema).toDF(*target.columns)
    # Spark reads "" as null unless nullValue is set, so use a random sentinel that no file contains.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(read_schema)
        .options(**options)
        .csv(target.location)
        .toDF(*target.columns)
    )
