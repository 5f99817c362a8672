"""Coverage checks for the classifications and the downloaded reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.codes import code_level, code_prefix
from quayside.functions.months import month_from_index, month_index
from quayside.functions.numbers import ratio
from quayside.functions.text import spelling_key
from quayside.operators.aggregates import distinct_values
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.filters import drop_null_codes, filter_direction
from quayside.operators.joins import with_group_totals
from quayside.operators.reshape import union_all, union_tagged
from quayside.operators.spelling import fuzzy_match_names
from quayside.plans.classifications import category_short
from quayside.plans.flows import read_code_flows, read_leaf_flows, read_partner_flows
from quayside.plans.reports import valid_rows
from quayside.schemas import AMOUNT_COLUMNS, CATEGORY_NAME_COLUMNS
from quayside.session import concurrently
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input, read_inputs
from quayside.vocabulary import EXPORT, IMPORT


def _summarize_by_subject(flows_df: DataFrame, key_col: str) -> DataFrame:
    return flows_df.groupBy(F.col(key_col).alias("subject")).agg(
        F.countDistinct("month").alias("months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
    )


def find_unmapped(
    leaf_flows_df: DataFrame,
    partner_flows_df: DataFrame,
    code_flows_df: DataFrame,
    concordance: DataFrame,
) -> DataFrame:
    """Return the leaves and codes that have flows but no classification, with their share of the report's volume."""
    summaries = {
        "raw_category": _summarize_by_subject(leaf_flows_df, "leaf"),
        "raw_country_category": _summarize_by_subject(partner_flows_df, "leaf"),
        "raw_hs10": _summarize_by_subject(code_flows_df, "hs10"),
    }
    leaves_df = category_short(concordance).select(F.col("cat5_name").alias("subject"))
    codes_df = distinct_values(concordance, F.col("hs10").alias("subject"))
    mapped_keys_df = union_tagged(
        dict(zip(summaries, (leaves_df, leaves_df, codes_df))), "source"
    )

    volume = F.col("export_kusd") + F.col("import_kusd")
    with_totals_df = with_group_totals(
        materialize(union_tagged(summaries, "source")),
        ["source"],
        all_kusd=F.sum(volume),
    )
    unmapped_df = with_totals_df.join(
        mapped_keys_df, ["source", "subject"], "left_anti"
    )
    return cast_decimals_to_double(
        unmapped_df.withColumn("volume_share", ratio(volume, "all_kusd")).drop(
            "all_kusd"
        )
    )


def unmapped_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the flows that the fact jobs drop because their leaf or code is not classified."""
    flow_dfs = (
        reader(spark, input_dir)
        for reader in (read_leaf_flows, read_partner_flows, read_code_flows)
    )
    return find_unmapped(*flow_dfs, read_input(spark, input_dir, "concordance"))


def _count_variants(df: DataFrame, key_col: str, *value_cols: str) -> DataFrame:
    """Count the distinct combinations of ``value_cols`` for each non-null key."""
    distinct_df = (
        drop_null_codes(df, key_col)
        .select(F.col(key_col).alias("subject"), *value_cols)
        .distinct()
    )
    return distinct_df.groupBy("subject").agg(F.count("*").alias("n"))


def find_conflicts(
    concordance: DataFrame, hs6_names_df: DataFrame, industry_hs_df: DataFrame
) -> DataFrame:
    """Return the ambiguous, malformed or unmapped classification keys, tagged with the ``kind`` of conflict."""
    is_ambiguous = F.col("n") > 1
    codes_df = distinct_values(concordance, "hs10")
    used_hs6_df = _count_variants(
        codes_df.withColumn("hs6", code_prefix("hs10", 6)), "hs6", "hs10"
    )
    name_counts_df = _count_variants(
        drop_null_codes(hs6_names_df, "hs6_name"), "hs6", "hs6_name"
    )
    industry_codes_df = distinct_values(
        drop_null_codes(industry_hs_df, "isc5"), F.col("hsc").alias("subject")
    )
    code_lengths_df = codes_df.select(
        F.col("hs10").alias("subject"), code_level("hs10").cast("bigint").alias("n")
    )
    conflicts = {
        "leaf_paths": _count_variants(
            concordance, "cat5_name", *CATEGORY_NAME_COLUMNS[:-1]
        ).filter(is_ambiguous),
        "code_leaves": _count_variants(
            drop_null_codes(concordance, "cat5_name"), "hs10", "cat5_name"
        ).filter(is_ambiguous),
        "code_length": code_lengths_df.filter(F.col("n") != 10),
        "hs6_names": name_counts_df.filter(is_ambiguous).join(
            used_hs6_df, "subject", "left_semi"
        ),
        "hs6_unnamed": used_hs6_df.join(name_counts_df, "subject", "left_anti"),
        "hs6_no_industry": used_hs6_df.join(industry_codes_df, "subject", "left_anti"),
    }
    return union_tagged(conflicts, "kind")


def classification_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the classification keys that cause fan-out or dropped rows when joined to facts."""
    return find_conflicts(
        *read_inputs(spark, input_dir, "concordance", "hs6_names", "industry_hs")
    )


def find_missing_months(report: DataFrame) -> DataFrame:
    """Find the month gaps in each (leaf, direction) series, from its first month to the report's latest month."""
    valid_df = valid_rows(filter_direction(report, EXPORT, IMPORT), "period")
    observed_df = materialize(
        valid_df.select(
            "leaf", "direction", month_index("month").alias("present")
        ).distinct()
    )
    next_observed_month = F.lead("present").over(
        Window.partitionBy("leaf", "direction").orderBy("present")
    )
    gaps_df = observed_df.withColumn("resumes", next_observed_month).withColumn(
        "through",
        F.coalesce(F.col("resumes") - 1, observed_df.agg(F.max("present")).scalar()),
    )
    return gaps_df.filter(F.col("through") > F.col("present")).select(
        "leaf",
        "direction",
        month_from_index(F.col("present") + 1).alias("first_month"),
        month_from_index("through").alias("last_month"),
        (F.col("through") - F.col("present")).alias("months"),
        F.col("resumes").isNull().alias("open_ended"),
    )


def missing_month_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the month ranges to backfill for each leaf's export and import series."""
    return find_missing_months(read_input(spark, input_dir, "raw_category"))


def suggest_leaves(reports: list[DataFrame], concordance: DataFrame) -> DataFrame:
    """Fuzzy match each reported leaf missing from the concordance to a category name within edit distance 1."""
    names_df = distinct_values(concordance, F.col("cat5_name").alias("name"))
    leaves_df = distinct_values(
        union_all(valid_rows(report).select("leaf") for report in reports), "leaf"
    )
    unmapped_df = leaves_df.join(names_df, leaves_df.leaf == names_df.name, "left_anti")
    unmapped_df, names_df = concurrently(
        concordance.sparkSession,
        lambda: materialize(unmapped_df.withColumn("key", spelling_key("leaf"))),
        lambda: materialize(names_df.withColumn("key", spelling_key("name"))),
    )
    matched_df = unmapped_df.join(
        fuzzy_match_names(unmapped_df.select("key").distinct(), names_df), "key", "left"
    )
    return matched_df.select(
        "leaf", F.col("name").alias("suggestion"), "distance", "candidates"
    ).fillna({"candidates": 0})


def leaf_match_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the intended category for each misspelt leaf, so that its flows can be recovered."""
    reports = [
        read_input(spark, input_dir, name)
        for name in ("raw_category", "raw_country_category")
    ]
    return suggest_leaves(reports, read_input(spark, input_dir, "concordance"))
