"""Remediation reports for download operators: months to backfill, duplicate downloads and values to correct."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.months import month_from_index, month_index, parse_period
from quayside.functions.numbers import zero_if_null
from quayside.functions.text import spelling_key, unwrap_label
from quayside.operators.aggregates import content_digest, distinct_values
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.filters import drop_null_codes, drop_totals, filter_code_level
from quayside.operators.joins import (
    SEARCH_LEVELS,
    lookup_join,
    prefix_join,
    shuffle_lookup_join,
    with_group_totals,
)
from quayside.operators.partitioning import spread
from quayside.operators.reshape import union_all, union_tagged
from quayside.plans.flows import read_code_flows
from quayside.plans.history import validate_watchlist
from quayside.plans.reports import (
    invalid_cell_flags,
    get_report_columns,
    clean_rows,
    valid_rows,
)
from quayside.schemas import REPORT_TABLES
from quayside.session import concurrently
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input, read_inputs


def _total_volume() -> Column:
    return F.sum(F.col("export_kusd") + F.col("import_kusd")).alias("volume_kusd")


def plan_downloads(
    watchlist_df: DataFrame, code_flows_df: DataFrame, as_of: date
) -> DataFrame:
    """For each watchlist code, find the requested month ranges with no stored rows under that code prefix.

    Open-ended requests end in the ``as_of`` month. Each request and each stored month is an interval with a
    start and an end event; a sweep-line pass per code finds the ranges that are requested but not stored.
    """
    stored_months_df = materialize(
        code_flows_df.select("hs6", month_index("month").alias("opens")).distinct()
    )
    requests_df = validate_watchlist(watchlist_df).filter(F.col("problem").isNull())
    requested_df = requests_df.select(
        "hs_code",
        month_index("start_month").alias("opens"),
        month_index(F.coalesce("end_month", F.lit(as_of))).alias("through"),
    )
    covered_df = prefix_join(
        stored_months_df,
        distinct_values(requests_df, "hs_code"),
        SEARCH_LEVELS,
        "hs6",
        "hs_code",
    )

    def to_boundary_events(intervals_df: DataFrame, delta_col: str) -> DataFrame:
        boundaries = F.posexplode(F.array("opens", F.col("through") + 1)).alias(
            "closes", "at"
        )
        return intervals_df.select("hs_code", boundaries).select(
            "hs_code", "at", (1 - 2 * F.col("closes")).alias(delta_col)
        )

    events_df = union_all(
        [
            to_boundary_events(
                requested_df.filter(F.col("opens") <= F.col("through")), "wanted"
            ),
            to_boundary_events(
                covered_df.withColumn("through", F.col("opens")), "held"
            ),
        ]
    )
    window = Window.partitionBy("hs_code").orderBy("at")
    is_missing = (zero_if_null(F.sum("wanted").over(window)) > 0) & (
        zero_if_null(F.sum("held").over(window)) == 0
    )
    return (
        events_df.groupBy("hs_code", "at")
        .agg(F.sum("wanted").alias("wanted"), F.sum("held").alias("held"))
        .withColumn("lacking", is_missing)
        .withColumn(
            "turns", F.col("lacking") != F.lag("lacking", default=False).over(window)
        )
        .filter("turns")
        .withColumn("months", F.lead("at").over(window) - F.col("at"))
        .filter("lacking")
        .select(
            "hs_code",
            month_from_index("at").alias("first_month"),
            month_from_index(F.col("at") + F.col("months") - 1).alias("last_month"),
            "months",
        )
    )


def watchlist_download_plan(
    spark: SparkSession, input_dir: str, as_of: str | None = None
) -> DataFrame:
    """Compute the minimal set of month ranges still to be downloaded for each watchlist code.

    Open-ended requests run through the ``as_of`` period, which defaults to the previous calendar month.
    """
    as_of_date = (
        parse_period(as_of)
        if as_of
        else date.today().replace(day=1) - timedelta(days=1)
    )
    return plan_downloads(
        read_input(spark, input_dir, "hs_watchlist"),
        read_code_flows(spark, input_dir),
        as_of_date,
    )


def _find_overlapping_files(report: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Find the files that share a row key with a candidate. Only hashes are shuffled, so false positives are possible."""
    key_cols = [
        name
        for name in get_report_columns(report)
        if name == "period" or name not in invalid_cell_flags(report)
    ]
    key_hash = F.xxhash64(
        *(unwrap_label(name) if name == "label" else name for name in key_cols)
    )
    file_keys_df = drop_totals(report).select("file_id", key_hash.alias("subject"))
    candidate_keys_df = lookup_join(
        file_keys_df, candidates_df, "file_id", "left_semi"
    ).select("subject")
    return distinct_values(
        shuffle_lookup_join(file_keys_df, candidate_keys_df, "subject", "left_semi"),
        "file_id",
    )


def _find_revising_files(
    report: DataFrame, files: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Find the candidate files whose measures for any row key differ from the previous file containing that key."""
    overlapping_files_df = files.select("file_id", "arrival").join(
        _find_overlapping_files(report, candidates_df), "file_id", "left_semi"
    )
    valid_df = valid_rows(report)
    measure_cols = [name for name in invalid_cell_flags(report) if name != "period"]
    key_cols = valid_df.drop(
        "src_order", "file_id", "saved_at", "label", *measure_cols
    ).columns
    valid_df = spread(
        lookup_join(valid_df, materialize(overlapping_files_df), "file_id"), *key_cols
    )
    digests_df = valid_df.groupBy("file_id", "arrival", *key_cols).agg(
        content_digest(measure_cols).alias("figures")
    )
    # Each window partition has only one row per file containing the key.
    with_previous_df = digests_df.withColumn(
        "last", F.lag("figures").over(Window.partitionBy(*key_cols).orderBy("arrival"))
    )
    revising_files_df = distinct_values(
        with_previous_df.filter(F.col("last") != F.col("figures")), "file_id"
    )
    return revising_files_df.join(candidates_df, "file_id", "left_semi")


def find_duplicate_files(report: DataFrame) -> DataFrame:
    """List all files, setting ``duplicate_of`` on redundant ones to the earliest file with the same rows in any order.

    Files from different batches are not duplicates, because a batch overwrites whole months. A file that
    restores a value revised by an intervening download is not a duplicate either.
    """
    content_hash = content_digest(
        [
            name
            for name in report.columns
            if name in (*get_report_columns(report), "batch_id")
        ]
    )
    arrival_order = F.min(F.struct("saved_at", "src_order")).alias("arrival")
    files = report.groupBy("file_id").agg(
        F.count("*").alias("row_count"), content_hash.alias("content"), arrival_order
    )
    files = materialize(files)
    matched_df = materialize(
        with_group_totals(
            files, ["content"], original_file_id=F.min_by("file_id", "arrival")
        )
    )
    candidates_df = materialize(
        matched_df.filter(F.col("file_id") != F.col("original_file_id")).select(
            "file_id"
        )
    )
    revising_files_df = _find_revising_files(report, files, candidates_df).withColumn(
        "revises", F.lit(True)
    )
    duplicate_of = F.when(
        F.col("revises").isNull(), F.nullif("original_file_id", "file_id")
    ).alias("duplicate_of")
    return matched_df.join(revising_files_df, "file_id", "left").select(
        "file_id", "row_count", duplicate_of
    )


def duplicate_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the downloads that duplicate an earlier one and can be removed from the archive."""
    reports = read_inputs(spark, input_dir, *REPORT_TABLES)
    flagged_dfs = concurrently(
        spark, *(partial(find_duplicate_files, report) for report in reports)
    )
    return union_tagged(dict(zip(REPORT_TABLES, flagged_dfs)), "source")


def restore_leading_zeros(
    code_flows_df: DataFrame, concordance: DataFrame
) -> DataFrame:
    """Find the reported codes that fail to match the concordance only because one side lost a leading zero."""
    known_codes_df = distinct_values(concordance, "hs10")
    grouped_by_code = filter_code_level(code_flows_df, "hs10", 9, 10).groupBy("hs10")
    unmatched_df = grouped_by_code.agg(
        F.countDistinct("month").alias("months"), _total_volume()
    ).join(known_codes_df, "hs10", "left_anti")
    is_lost_in_report = F.length("hs10") == 9
    candidate_code = F.when(is_lost_in_report, F.concat(F.lit("0"), "hs10")).when(
        F.col("hs10").startswith("0"), F.substring("hs10", 2, 9)
    )
    repairs_df = unmatched_df.withColumn("listed_as", candidate_code).join(
        known_codes_df.toDF("listed_as"), "listed_as", "left_semi"
    )
    lost_in = (
        F.when(is_lost_in_report, "report").otherwise("concordance").alias("lost_in")
    )
    return cast_decimals_to_double(
        repairs_df.select("hs10", "listed_as", lost_in, "months", "volume_kusd")
    )


def lost_zero_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the unclassified flows that can be recovered by restoring a code's leading zero."""
    return restore_leading_zeros(
        read_code_flows(spark, input_dir), read_input(spark, input_dir, "concordance")
    )


def _sum_amounts_by_country(report: DataFrame) -> DataFrame:
    """Sum cleaned amounts by country across all directions, and append every country name in the raw report."""
    row_amount = sum(
        zero_if_null(name)
        for name in get_report_columns(report)
        if name.endswith("amount")
    )
    totals_df = (
        clean_rows(report).groupBy("country").agg(F.sum(row_amount).alias("kusd"))
    )
    return drop_null_codes(
        union_all([totals_df, distinct_values(report, "country")]), "country"
    )


def find_country_name_variants(*reports: DataFrame) -> DataFrame:
    """Find the country names that differ from a higher-volume name only in whitespace, case or Unicode form.

    The reports describe the same flows, so a name's volume is its maximum across reports.
    """
    amounts_df = union_all(map(_sum_amounts_by_country, reports))
    names_df = amounts_df.groupBy("country").agg(
        zero_if_null(F.max("kusd")).alias("volume_kusd")
    )
    names_df = materialize(names_df.withColumn("key", spelling_key("country")))
    canonical_name = F.min(F.struct(-F.col("volume_kusd"), "country")).country
    variants_df = with_group_totals(
        names_df, ["key"], usual_name=canonical_name
    ).filter(F.col("country") != F.col("usual_name"))
    return cast_decimals_to_double(
        variants_df.select("country", "usual_name", "volume_kusd")
    )


def country_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the spelling variants that split one partner country across several keys, with each variant's volume."""
    return find_country_name_variants(
        *read_inputs(spark, input_dir, "raw_country_category", "raw_country")
    )
