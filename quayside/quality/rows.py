"""Row-level and file-level data quality checks on the raw reports."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import cast_number, zero_if_null, parse_number, total
from quayside.jobs.quarantine import quarantine
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.filters import drop_null_codes
from quayside.operators.ordering import add_running_aggregates
from quayside.operators.partitioning import spread
from quayside.operators.reshape import union_tagged
from quayside.plans.reports import (
    invalid_cell_flags,
    get_report_columns,
    clean_rows,
    classify_row,
)
from quayside.schemas import REPORT_TABLES
from quayside.session import concurrently
from quayside.sources.tables import read_input
from quayside.sources.warehouse import Warehouse

# Maximum difference, in thousand USD, between a reported balance and exports minus imports that counts as rounding.
ROUNDING_TOLERANCE_KUSD = 1


def list_invalid_cells(malformed_df: DataFrame) -> DataFrame:
    """Return one row per invalid cell in the malformed rows, with its column name and raw value."""
    invalid_cells = (
        F.when(
            is_invalid,
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name, is_invalid in invalid_cell_flags(malformed_df).items()
    )
    return malformed_df.select(
        "src_order", "file_id", F.inline(F.array_compact(F.array(*invalid_cells)))
    )


def report_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed rows of all five reports and return their invalid cells."""
    warehouse = Warehouse(spark, output_dir)
    writes = [
        partial(quarantine, warehouse, name, read_input(spark, input_dir, name))
        for name in REPORT_TABLES
    ]
    quarantined_dfs = concurrently(spark, *writes)
    return union_tagged(
        {
            name: list_invalid_cells(df)
            for name, df in zip(REPORT_TABLES, quarantined_dfs)
        },
        "source",
    )


def _reconciliation_gap() -> Column:
    return (F.col("summed_kusd") - F.col("reported_kusd")).alias("gap_kusd")


def audit_files(report_df: DataFrame) -> DataFrame:
    """Count each file's rows by kind and reconcile its reported grand total with the sum of its detail rows."""
    report_cols = get_report_columns(report_df)
    amount_col = "amount" if "amount" in report_df.columns else "export_amount"
    kind = F.col("kind")

    def count_rows(row_kind: str) -> Column:
        return total(F.when(kind == row_kind, F.col("copies"))).alias(
            f"{row_kind}_rows"
        )

    first_total = F.min_by(
        F.when(kind == "total", parse_number(amount_col)),
        F.when(kind == "total", F.col("src_order")),
    )
    # Each window partition has one row per file containing these values. Leading with their hash keeps the sort cheap.
    first_file = F.min_by("file_id", "src_order").over(
        Window.partitionBy(F.xxhash64(*report_cols), *report_cols)
    )
    file_stats_df = (
        spread(report_df, *report_cols)
        .groupBy("file_id", *report_cols)
        .agg(F.count("*").alias("copies"), F.min("src_order").alias("src_order"))
        .withColumn("first_file", first_file)
        .withColumn("kind", classify_row(report_df))
        .groupBy("file_id")
        .agg(
            F.sum("copies").alias("rows_read"),
            *map(count_rows, ("total", "subtotal", "malformed", "valid")),
            F.count_if(
                (kind == "valid") & (F.col("file_id") == F.col("first_file"))
            ).alias("clean_rows"),
            first_total.alias("reported_kusd"),
            total(F.when(kind == "valid", cast_number(amount_col))).alias(
                "summed_kusd"
            ),
        )
    )
    return cast_decimals_to_double(
        file_stats_df.select(
            *(
                "file_id",
                "rows_read",
                "total_rows",
                "subtotal_rows",
                "malformed_rows",
                "clean_rows",
            ),
            (F.col("valid_rows") - F.col("clean_rows")).alias("repeat_rows"),
            *("reported_kusd", "summed_kusd", _reconciliation_gap()),
        )
    )


def report_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the row counts and totals of every downloaded file to detect truncated or duplicate files."""
    return union_tagged(
        {
            name: audit_files(read_input(spark, input_dir, name))
            for name in REPORT_TABLES
        },
        "source",
    )


def check_subtotals(report_df: DataFrame) -> DataFrame:
    """Reconcile each subtotal with the distinct valid rows between it and the next subtotal in the same file."""
    classified_df = report_df.withColumn("kind", classify_row(report_df))
    is_heading = (F.col("kind") == "subtotal") & F.col("label").isNotNull()
    is_valid = F.col("kind") == "valid"
    report_cols = get_report_columns(report_df)
    sectioned_df = add_running_aggregates(
        classified_df.filter(is_heading | is_valid).select(
            "file_id", "src_order", "kind", *report_cols
        ),
        ["file_id"],
        ["src_order"],
        maxima={"heading": F.when(is_heading, F.col("src_order"))},
    )
    section_totals_df = (
        sectioned_df.filter(is_valid & F.col("heading").isNotNull())
        .select(F.col("heading").alias("src_order"), *report_cols)
        .distinct()
        .groupBy("src_order")
        .agg(F.count("*").alias("rows"), F.sum(cast_number("amount")).alias("kusd"))
    )
    comparison_df = (
        classified_df.filter(is_heading)
        .join(section_totals_df, "src_order", "left")
        .select(
            *("src_order", "file_id", "period", "label"),
            zero_if_null("rows").alias("leaf_rows"),
            parse_number("amount").alias("reported_kusd"),
            zero_if_null("kusd").alias("summed_kusd"),
        )
    )
    return cast_decimals_to_double(comparison_df.select("*", _reconciliation_gap()))


def category_subtotal_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the subtotals in the category reports to detect missing leaf rows."""
    return check_subtotals(read_input(spark, input_dir, "raw_category"))


def check_balances(report_df: DataFrame) -> DataFrame:
    """Count the reported balances that differ from exports minus imports per month, and find the largest gap."""
    complete_df = drop_null_codes(
        clean_rows(report_df, "period", keep_order=True),
        "export_amount",
        "import_amount",
        "balance",
    )
    gap = F.abs(F.col("balance") - (F.col("export_amount") - F.col("import_amount")))
    return cast_decimals_to_double(
        complete_df.groupBy("month").agg(
            F.count("*").alias("checked_rows"),
            F.count_if((gap > 0) & (gap <= ROUNDING_TOLERANCE_KUSD)).alias(
                "rounding_rows"
            ),
            F.count_if(gap > ROUNDING_TOLERANCE_KUSD).alias("wrong_rows"),
            F.max(gap).alias("max_gap_kusd"),
            F.min(F.struct(-gap, "src_order")).src_order.alias("worst_src_order"),
        )
    )


def reported_balance_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the reported balances in the product, country and HS10 reports against exports minus imports."""
    table_names = ("raw_product", "raw_country", "raw_hs10")
    return union_tagged(
        {
            name: check_balances(read_input(spark, input_dir, name))
            for name in table_names
        },
        "source",
    )


def find_revisions(report_df: DataFrame) -> DataFrame:
    """Return the figures that have multiple versions, with the overcount caused by summing all versions."""
    revisions_df = (
        clean_rows(
            report_df,
            "period",
            "country",
            "direction",
            keep_order=True,
            together=["leaf", "country"],
        )
        .groupBy("month", "country", "direction", "leaf")
        .agg(
            F.count("*").alias("versions"),
            F.min_by("amount", "src_order").alias("first_kusd"),
            F.max_by("amount", "src_order").alias("last_kusd"),
            total("amount").alias("summed_kusd"),
        )
        .filter(F.col("versions") > 1)
    )
    return cast_decimals_to_double(
        revisions_df.withColumn(
            "overcount_kusd", F.col("summed_kusd") - zero_if_null("last_kusd")
        )
    )


def revised_figures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the country-by-category figures that the fact table counts more than once."""
    return find_revisions(read_input(spark, input_dir, "raw_country_category"))
