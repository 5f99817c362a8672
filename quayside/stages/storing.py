"""Stages that run each source and sink in isolation, using scratch space, to check a storage system for data loss."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.columns import cast_decimals_to_double
from quayside.plans.facts import by_country, by_product
from quayside.plans.history import build_store_snapshot
from quayside.schemas import REPORT_CELLS, VIEWS
from quayside.sources import downloads, serving, tables
from quayside.sources.archive import restore_files
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import read_input


def _restored(spark: SparkSession, input_dir: str, folders: list[str]) -> str:
    root = create_scratch_folder(spark)
    restore_files(read_input(spark, input_dir, "report_files"), root, folders)
    return str(root)


def downloaded_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the archived reports into rows without writing them to landing tables."""
    return downloads.read_reports(
        spark, _restored(spark, input_dir, list(REPORT_CELLS))
    )


def workbook_sheet_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode the archived classification workbooks into rows without writing them to landing tables."""
    return downloads.read_sheet_range(
        spark, f"{_restored(spark, input_dir, ['concordance'])}/concordance"
    )


def raw_input_table(
    spark: SparkSession, input_dir: str, name: str = "concordance"
) -> DataFrame:
    """Read an input table with its file schema instead of the declared schema."""
    return tables.read_table(spark, tables.input_path(input_dir, name))


def table_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the product fact table and read it back."""
    location = str(create_scratch_folder(spark) / "table")
    tables.write_table(
        by_product(read_input(spark, input_dir, "raw_product")), location
    )
    return tables.read_table(spark, location)


def month_store_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the HS10 history partitioned by month and read it back."""
    path = str(create_scratch_folder(spark) / "months")
    tables.write_months(
        build_store_snapshot(read_input(spark, input_dir, "raw_hs10")), path
    )
    return cast_decimals_to_double(tables.read_months(spark, path))


def month_partition_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows in each partition of ``month_store_round_trip``."""
    return (
        month_store_round_trip(spark, input_dir)
        .groupBy("month")
        .count()
        .withColumnRenamed("count", "row_count")
    )


def dashboard_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish the country fact table as CSV with Korean headers and read it back."""
    country_df = by_country(read_input(spark, input_dir, "raw_country"))
    target = serving.Target(
        str(create_scratch_folder(spark) / "dashboard"),
        VIEWS["country"],
        "csv",
        korean_headers=True,
    )
    serving.publish(country_df, [target])
    return serving.read_published(spark, target, country_df.schema)
