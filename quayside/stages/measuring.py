"""Stages that show each derived measure alongside its cleaned inputs, with the product code retained."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import measures
from quayside.operators.columns import (
    cast_decimals_to_double,
    project_view,
    rename_columns,
)
from quayside.plans.reports import MEASURE_RENAMES, clean_rows
from quayside.schemas import AMOUNT_COLUMNS, COUNT_COLUMNS, FLOW_MEASURES
from quayside.sources.tables import read_input


def _load_products(spark: SparkSession, input_dir: str) -> DataFrame:
    cleaned_df = rename_columns(
        clean_rows(read_input(spark, input_dir, "raw_product")), MEASURE_RENAMES
    )
    return cleaned_df.select("month", "product_code", "product_name", *FLOW_MEASURES)


def scaled_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return product amounts in thousands, millions and hundred millions of USD."""
    return cast_decimals_to_double(
        measures.scale_amounts(_load_products(spark, input_dir))
    )


def product_volumes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the trade volume (exports plus imports) to each product row."""
    return cast_decimals_to_double(
        measures.add_volume(_load_products(spark, input_dir))
    )


def product_balances(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the trade balance (exports minus imports) to each product row."""
    return cast_decimals_to_double(
        measures.add_balance(_load_products(spark, input_dir))
    )


def values_per_ton(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the value per ton to each product row."""
    return cast_decimals_to_double(
        measures.add_per_ton(_load_products(spark, input_dir))
    )


def values_per_case(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the value per customs case to each country row."""
    cleaned_df = rename_columns(
        clean_rows(read_input(spark, input_dir, "raw_country")), MEASURE_RENAMES
    )
    return cast_decimals_to_double(
        measures.add_per_case(
            cleaned_df.select("month", "country", *COUNT_COLUMNS, *AMOUNT_COLUMNS)
        )
    )


def products_with_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add all derived measures to each product row."""
    return cast_decimals_to_double(
        measures.add_measures(_load_products(spark, input_dir))
    )


def product_serving_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project ``products_with_measures`` onto the published columns."""
    products_df = products_with_measures(spark, input_dir).withColumnRenamed(
        "product_name", "cat1"
    )
    return project_view(products_df, "product_serving")
