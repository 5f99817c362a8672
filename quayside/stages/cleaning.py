"""Stages that clean raw reports and aggregate them into trade flows."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.months import month_label, month_label_ko, parse_month
from quayside.functions.numbers import parse_number
from quayside.functions.text import unwrap_label
from quayside.operators import aggregates, columns, filters, reshape
from quayside.operators.columns import cast_decimals_to_double
from quayside.plans.history import build_store_snapshot
from quayside.plans.reports import MEASURE_RENAMES, clean_rows
from quayside.schemas import REPORT_TABLES
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input, read_inputs
from quayside.vocabulary import EXPORT

_DOWNLOAD_COLUMNS = ["file_id", "saved_at"]


def unioned_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union all five raw reports by column name."""
    return reshape.union_all(read_inputs(spark, input_dir, *REPORT_TABLES)).drop(
        *_DOWNLOAD_COLUMNS
    )


def tagged_reports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the three reports that feed the combined table, tagging each row with its source."""
    names = ("raw_category", "raw_product", "raw_country")
    return reshape.union_tagged(
        dict(zip(names, read_inputs(spark, input_dir, *names)))
    ).drop(*_DOWNLOAD_COLUMNS)


def deduplicated_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the country-by-category report, keeping the earliest ``src_order`` of each row."""
    raw_df = read_input(spark, input_dir, "raw_country_category").drop(
        *_DOWNLOAD_COLUMNS
    )
    return aggregates.dedupe(raw_df, "src_order", few_repeats=True)


def rows_without_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the grand-total rows from the product report."""
    return filters.drop_totals(read_input(spark, input_dir, "raw_product")).drop(
        *_DOWNLOAD_COLUMNS
    )


def leaf_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the subtotal rows from the category report."""
    return filters.filter_leaf_rows(read_input(spark, input_dir, "raw_category")).drop(
        *_DOWNLOAD_COLUMNS
    )


def rows_for_direction(
    spark: SparkSession, input_dir: str, direction: str = EXPORT
) -> DataFrame:
    """Filter the category report to one trade direction, exports by default."""
    return filters.filter_direction(
        read_input(spark, input_dir, "raw_category"), direction
    ).drop(*_DOWNLOAD_COLUMNS)


def history_in_range(
    spark: SparkSession, input_dir: str, start: str = "2019.01", end: str | None = None
) -> DataFrame:
    """Filter the HS10 history to the months from ``start`` to ``end``, inclusive."""
    return cast_decimals_to_double(
        filters.filter_months(
            build_store_snapshot(read_input(spark, input_dir, "raw_hs10")), start, end
        )
    )


def distinct_directions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct trade directions in the country-by-category report."""
    return aggregates.distinct_values(
        read_input(spark, input_dir, "raw_country_category"), "direction"
    )


def parsed_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw and parsed weight and amount of each country-by-category row."""
    parsed_cols = [
        parse_number("weight").alias("ton"),
        parse_number("amount").alias("kusd"),
    ]
    raw_df = read_input(spark, input_dir, "raw_country_category")
    return cast_decimals_to_double(
        raw_df.select("src_order", "weight", "amount", *parsed_cols)
    )


def parsed_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw period and parsed month of each HS10 report row."""
    return read_input(spark, input_dir, "raw_hs10").select(
        "src_order", "period", parse_month("period").alias("month")
    )


def month_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add a display label to each period of the HS10 report."""
    return parsed_periods(spark, input_dir).withColumn(
        "month_label", month_label("month")
    )


def korean_month_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add a Korean display label to each period of the HS10 report."""
    return parsed_periods(spark, input_dir).withColumn(
        "month_label_ko", month_label_ko("month")
    )


def parsed_leaf_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each leaf label of the category report with the lookup key parsed from it."""
    return leaf_rows(spark, input_dir).select(
        "src_order", "label", unwrap_label("label").alias("leaf")
    )


def typed_product_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the measure columns of the product report as numbers. Unparseable values become null."""
    measure_patterns = ["weight", "amount", "balance"]
    return cast_decimals_to_double(
        columns.transform_matching_columns(
            rows_without_totals(spark, input_dir), measure_patterns, parse_number
        )
    )


def product_rows_with_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the measure columns of ``typed_product_rows`` after their units."""
    return columns.rename_columns(typed_product_rows(spark, input_dir), MEASURE_RENAMES)


def projected_product_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the product code and reported balance from ``product_rows_with_units``, as the fact table omits them."""
    return columns.drop_columns(
        product_rows_with_units(spark, input_dir), ["product_code", "balance_kusd"]
    )


def direction_sums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the cleaned country-by-category rows by month, partner country and direction."""
    cleaned_df = clean_rows(read_input(spark, input_dir, "raw_country_category"))
    return cast_decimals_to_double(
        aggregates.sum_by(
            cleaned_df, ["month", "country", "direction"], ["weight", "amount"]
        )
    )


def direction_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot ``direction_sums`` into a pair of columns for each direction present in the data."""
    return aggregates.pivot_dynamic(
        materialize(direction_sums(spark, input_dir)), ["month", "country"], "direction"
    )


def unclassified_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate exports and imports by month and label, before labels are joined to categories."""
    cleaned_df = clean_rows(read_input(spark, input_dir, "raw_category"))
    return cast_decimals_to_double(
        aggregates.pivot_direction(cleaned_df, ["month", "label"])
    )
