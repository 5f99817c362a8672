"""Predict a code's second-level category from its prefixes and the words in its name.

Each feature votes for its most frequent category, weighted by the feature's reliability. The model is a
table of counts, so labelled codes are scored leave-one-out by subtracting their own label to avoid leakage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.codes import code_prefix
from quayside.functions.numbers import zero_if_null, ratio, deterministic_sum
from quayside.operators.filters import drop_null_codes
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import first_per_key, top_n_per_group
from quayside.plans.history import build_store_snapshot
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input

# Feature weight by prefix length, relative to a word feature. The empty prefix is shared by all codes
# and acts as a fallback when there is no other evidence.
_PREFIX_WEIGHTS = {0: 0.01, 2: 0.1, 4: 0.3, 6: 1.0}
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def _extract_features(codes: DataFrame, names: DataFrame) -> DataFrame:
    """Return one row per code and feature, with the code's ``known_cat2`` and the feature's ``weight``."""

    def build_prefix_feature(length: int) -> Column:
        feature = F.concat(F.lit(f"{length}:"), code_prefix("hs10", length))
        return F.struct(
            feature.alias("feature"), F.lit(_PREFIX_WEIGHTS[length]).alias("weight")
        )

    word = F.explode(
        F.regexp_extract_all(F.lower("name"), F.lit(_WORD_PATTERN), 0)
    ).alias("feature")
    word_features = lookup_join(
        names.select("hs10", word).distinct(), codes, "hs10"
    ).withColumn("weight", F.lit(1.0))
    return codes.select(
        "*", F.inline(F.array(*map(build_prefix_feature, _PREFIX_WEIGHTS)))
    ).unionByName(word_features)


def _rank_categories_per_feature(features: DataFrame) -> DataFrame:
    """Return each feature's number of labelled codes and its two most frequent categories.

    Leaving one label out can only promote the second-ranked category, so the top two are sufficient.
    """
    counts = (
        drop_null_codes(features, "known_cat2")
        .groupBy("feature", F.col("known_cat2").alias("cat2"))
        .count()
    )
    top_two = top_n_per_group(counts, ["feature"], [F.desc("count"), "cat2"], 2)
    top_categories = top_two.groupBy("feature").agg(
        F.collect_list(F.struct("count", "cat2")).alias("leaders")
    )
    return top_categories.join(
        counts.groupBy("feature").agg(F.sum("count").alias("labelled")), "feature"
    )


def _compute_leave_one_out_votes(features: DataFrame) -> DataFrame:
    """Compute each feature's vote for every code that has it, excluding that code's own label."""

    def exclude_own_label(category: Column) -> Column:
        support = category["count"] - category.cat2.eqNullSafe(
            F.col("known_cat2")
        ).cast("int")
        return F.struct(
            (-support).alias("rank"),
            category.cat2.alias("cat2"),
            support.alias("support"),
        )

    other_label_count = F.col("labelled") - F.col("known_cat2").isNotNull().cast("int")
    evidence = -F.log(1 - F.col("vote.support") / (other_label_count + 1)) * F.col(
        "weight"
    )
    votes = lookup_join(features, _rank_categories_per_feature(features), "feature")
    votes = votes.withColumn(
        "vote", F.array_min(F.transform("leaders", exclude_own_label))
    )
    return votes.filter(F.col("vote.support") > 0).select(
        "hs10", "vote.cat2", evidence.alias("evidence")
    )


def classify_codes(concordance: DataFrame, history: DataFrame) -> DataFrame:
    """Predict a category, with a confidence score, for every code in the concordance or the stored history."""
    concordance_codes = drop_null_codes(concordance, "hs10")
    reported_codes = drop_null_codes(history, "hs10").select("hs10", "product_name")
    names = materialize(
        concordance_codes.select("hs10", F.col("hs10_name").alias("name"))
        .union(reported_codes)
        .distinct()
    )
    labels = first_per_key(concordance_codes, ["hs10"], ["src_order"]).select(
        "hs10", F.col("cat2_name").alias("known_cat2")
    )
    codes = materialize(names.select("hs10").distinct().join(labels, "hs10", "left"))

    votes = _compute_leave_one_out_votes(materialize(_extract_features(codes, names)))
    category_scores = votes.groupBy("hs10", "cat2").agg(
        deterministic_sum("evidence").alias("evidence")
    )
    predictions = category_scores.groupBy("hs10").agg(
        F.max(F.struct("evidence", "cat2")).alias("best"),
        deterministic_sum("evidence").alias("all_evidence"),
    )
    confidence = -F.expm1(-F.col("best.evidence")) * ratio(
        "best.evidence", "all_evidence"
    )
    return codes.join(predictions, "hs10", "left").select(
        "hs10",
        "known_cat2",
        F.col("best.cat2").alias("predicted_cat2"),
        zero_if_null(confidence).alias("confidence"),
    )


def hs10_category_classifier(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict categories for reported codes missing from the concordance, and cross-check the existing labels."""
    history = build_store_snapshot(read_input(spark, input_dir, "raw_hs10"))
    return classify_codes(read_input(spark, input_dir, "concordance"), history)
