"""Transformations for the 10-digit HS history, where the latest batch for a month replaces earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import code_level, code_prefix
from quayside.functions.months import parse_month
from quayside.functions.numbers import zero_if_null
from quayside.operators.aggregates import dedupe
from quayside.operators.columns import rename_columns
from quayside.operators.filters import OPEN_END, drop_null_codes, drop_totals
from quayside.operators.joins import SEARCH_LEVELS
from quayside.plans.reports import (
    MEASURE_RENAMES,
    is_unloadable,
    cast_report_columns,
    valid_rows,
)
from quayside.schemas import FLOW_MEASURES, MONTH_STORE_SCHEMA


def _to_store_schema(df: DataFrame, *extra_cols: str) -> DataFrame:
    df = rename_columns(df, {**MEASURE_RENAMES, "product_code": "hs10"})
    return df.withColumn("hs6", code_prefix("hs10", 6)).select(
        *MONTH_STORE_SCHEMA.names, *extra_cols
    )


def prepare_hs10(raw_df: DataFrame) -> DataFrame:
    """Convert the valid rows with a non-null period from one or more batches to the month store schema."""
    return _to_store_schema(valid_rows(raw_df, "period"))


def validate_hs10(raw_df: DataFrame) -> DataFrame:
    """Prepare rows like ``prepare_hs10`` and, in the same pass, capture unloadable rows in a ``rejected`` struct."""
    validated_df = drop_totals(raw_df).withColumn(
        "rejected", F.when(is_unloadable(raw_df), F.struct("*"))
    )
    return _to_store_schema(cast_report_columns(validated_df), "rejected")


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that ``validate_hs10`` did not reject."""
    return validated_df.filter(F.col("rejected").isNull()).drop("rejected")


def filter_latest_batches(prepared_df: DataFrame) -> DataFrame:
    """Keep the prepared rows with the highest ``batch_id`` for each month and deduplicate them by value."""
    latest_batches_df = prepared_df.groupBy("month").agg(
        F.max("batch_id").alias("batch_id")
    )
    # One row per calendar month, so the broadcast does not grow with the data.
    latest_rows_df = prepared_df.join(
        F.broadcast(latest_batches_df), ["month", "batch_id"], "left_semi"
    )
    return dedupe(latest_rows_df.select(*prepared_df.columns), few_repeats=True)


def build_store_snapshot(raw_df: DataFrame) -> DataFrame:
    """Return the contents of the month store after loading every batch in ``raw_df``."""
    return filter_latest_batches(prepare_hs10(raw_df))


def build_code_entries(history_df: DataFrame) -> DataFrame:
    """Return the stored rows with a non-null code, replacing nulls in the four flow measures with 0."""
    measures = (zero_if_null(name).alias(name) for name in FLOW_MEASURES)
    return drop_null_codes(history_df, "hs10").select("month", "hs10", "hs6", *measures)


def validate_watchlist(watchlist_df: DataFrame) -> DataFrame:
    """Add ``start_month`` and ``end_month`` to each search request, and a ``problem`` message if it is invalid."""
    is_open_ended = F.col("end_period").isNull() | (F.col("end_period") == OPEN_END)
    is_supported_level = F.coalesce(
        code_level("hs_code").isin(*SEARCH_LEVELS), F.lit(False)
    )
    error_message = (
        F.when(~is_supported_level, "hs_code must have 4 or 6 characters")
        .when(F.col("start_month").isNull(), "start_period is not a month")
        .when(
            F.col("end_month").isNull() & ~is_open_ended,
            "end_period is neither a month nor open",
        )
    )
    month_cols = {
        "start_month": parse_month("start_period"),
        "end_month": parse_month("end_period"),
    }
    return watchlist_df.withColumns(month_cols).withColumn("problem", error_message)
