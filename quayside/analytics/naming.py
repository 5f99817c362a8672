"""Point-in-time lookup of HS6 names for historical trade flows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.months import month_index, parse_date
from quayside.operators.aggregates import sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.filters import drop_null_codes
from quayside.operators.ordering import first_per_key
from quayside.operators.reshape import union_all
from quayside.plans.classifications import get_distinct_headings, hs6_names
from quayside.plans.flows import read_code_flows
from quayside.schemas import AMOUNT_COLUMNS
from quayside.sources.tables import read_inputs


def join_names_as_of(code_flows: DataFrame, names: DataFrame) -> DataFrame:
    """Return monthly amounts per HS6 code with the latest name effective on or before the first of the month.

    The as-of join unions names with flows and forward-fills the name within each code. Names are first
    deduplicated to the latest version for each month, so a code has at most two rows per calendar month.
    """
    parsed_names = names.select(
        "hs6", "hs6_name", parse_date("effective_from").alias("valid_from")
    )
    effective_month = month_index("valid_from") + (F.dayofmonth("valid_from") > 1).cast(
        "int"
    )
    versions = (
        drop_null_codes(parsed_names, "hs6", "valid_from")
        .filter(F.col("hs6_name") != "")
        .withColumn("at", effective_month)
    )
    versions = first_per_key(
        versions, ["hs6", "at"], [F.desc("valid_from"), "hs6_name"]
    )
    monthly_flows = sum_by(code_flows, ["month", "hs6"], AMOUNT_COLUMNS).withColumn(
        "at", month_index("month")
    )

    as_of_window = Window.partitionBy("hs6").orderBy("at")
    forward_fill_cols = {
        name: F.last(name, ignorenulls=True).over(as_of_window)
        for name in ("hs6_name", "valid_from")
    }
    named_flows = drop_null_codes(
        union_all([monthly_flows, versions]).withColumns(forward_fill_cols), "month"
    )
    return cast_decimals_to_double(
        named_flows.select("month", "hs6", *forward_fill_cols, *AMOUNT_COLUMNS)
    )


def hs6_flows_named_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate historical flows by month and HS6 code, labelled with the name in effect that month."""
    existing_names, pages, concordance = read_inputs(
        spark, input_dir, "hs6_names", "hs6_pages", "concordance"
    )
    names = union_all(
        [existing_names, hs6_names(get_distinct_headings(concordance), pages)]
    )
    return join_names_as_of(read_code_flows(spark, input_dir), names)
