"""Dry runs that compute a job's output without persisting, quarantining or publishing anything."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.columns import cast_decimals_to_double
from quayside.plans import facts
from quayside.plans.classifications import (
    category_short,
    get_distinct_headings,
    hs6_names,
    hs_bridge,
)
from quayside.plans.history import prepare_hs10, build_store_snapshot
from quayside.sources.tables import read_input, read_inputs


def preview_category_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the category fact table without persisting it."""
    raw_df, concordance_df = read_inputs(
        spark, input_dir, "raw_category", "concordance"
    )
    return facts.by_category(raw_df, category_short(concordance_df))


def preview_product_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the product fact table without persisting it."""
    return facts.by_product(read_input(spark, input_dir, "raw_product"))


def preview_country_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the country fact table without persisting it."""
    return facts.by_country(read_input(spark, input_dir, "raw_country"))


def preview_country_category_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the country-by-category fact table without persisting it."""
    raw_df, concordance_df = read_inputs(
        spark, input_dir, "raw_country_category", "concordance"
    )
    return facts.by_country_category(raw_df, category_short(concordance_df))


def preview_hs10_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows of all HS10 batches as prepared for loading, before later batches overwrite earlier ones."""
    return cast_decimals_to_double(
        prepare_hs10(read_input(spark, input_dir, "raw_hs10"))
    )


def preview_hs10_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the enriched HS10 history without loading the month store."""
    raw_df, concordance_df, names_df = read_inputs(
        spark, input_dir, "raw_hs10", "concordance", "hs6_names"
    )
    return facts.build_hs10_facts(
        build_store_snapshot(raw_df), hs_bridge(concordance_df, names_df)
    )


def preview_page_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the HS6 names from the saved pages without overwriting the stored names."""
    concordance_df, pages_df = read_inputs(spark, input_dir, "concordance", "hs6_pages")
    return hs6_names(get_distinct_headings(concordance_df), pages_df)
