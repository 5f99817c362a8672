"""Score document quality from the text and its site using hierarchical empirical Bayes.

Each host's rate of good documents varies around the corpus rate, and each path's rate around its host's.
Both levels are beta distributions whose concentration is estimated from the whole corpus, using the
classifier's probabilities as soft labels. Estimates for large sites are thus dominated by their own data,
while sparse sites are shrunk towards the parent level. All statistics are computed as grouped sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import total
from quayside.llm.classifier import Classifier
from quayside.llm.corpus import (
    ASCII_WHITESPACE,
    drop_by_row_key,
    row_key,
    text_or_empty,
    utf8_bytes,
)
from quayside.operators.joins import salted_lookup_join, with_group_totals
from quayside.sources.scratch import materialize

# Minimum and maximum strength of the parent level's prior, as a pseudo-count of documents.
_CONCENTRATION_BOUNDS = (2.0, 1e6)


def extract_url_site(url: str = "url") -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory, the two levels of the site hierarchy."""
    host, directory = (
        F.regexp_extract(url, r"://([^/?#]*)((?:/[^/?#]*(?=/))?)", group_index)
        for group_index in (1, 2)
    )
    return F.lower(host), directory


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _decimal_sum(value: Column) -> Column:
    """Sum a column using decimal arithmetic, so the result does not depend on row order."""
    return total(value.cast("decimal(28,9)")).cast("double")


def _estimate_concentration(groups: DataFrame) -> float:
    """Estimate the prior's concentration (pseudo-count) from the overdispersion of groups around their parent.

    ``groups`` has four columns, in order: the total and good document counts of each group, then those of
    its parent. Uses the method of moments for the beta-binomial distribution, pooled over all parents.
    """
    size, good_count, parent_size, parent_good_count = map(F.col, groups.columns)
    parent_rate = parent_good_count / parent_size
    sampling_variance = (
        parent_rate
        * (1 - parent_rate)
        * (parent_size - size)
        / F.greatest(parent_size - 1, F.lit(1))
    )
    moments = (
        size * (good_count / size - parent_rate) ** 2,
        sampling_variance,
        sampling_variance * (size - 1),
    )
    observed, expected, sensitivity = groups.agg(*map(_decimal_sum, moments)).first()
    lower_bound, upper_bound = _CONCENTRATION_BOUNDS
    if observed <= expected or sensitivity <= 0:
        return upper_bound
    return min(max(sensitivity / (observed - expected) - 1, lower_bound), upper_bound)


def _compute_site_priors(documents: DataFrame, aspects: Sequence[str]) -> DataFrame:
    """Compute the host's posterior mean rate and the path's beta posterior for each site and aspect."""
    good_sums = (
        _decimal_sum(F.col("alone")[aspect]).alias(f"good_{i}")
        for i, aspect in enumerate(aspects)
    )
    path_stats = documents.groupBy("site").agg(F.count("*").alias("size"), *good_sums)
    count_cols = path_stats.columns[1:]
    path_stats = path_stats.withColumn("host", F.struct("site.host"))
    path_stats = materialize(
        with_group_totals(
            path_stats,
            ["host"],
            **{f"host_{name}": _decimal_sum(F.col(name)) for name in count_cols},
        )
    )
    corpus_size, *corpus_good_counts = path_stats.agg(
        *(_decimal_sum(F.col(name)) for name in count_cols)
    ).first()

    size = F.col("size")
    host_size = F.col("host_size")
    priors = []
    for i, (aspect, corpus_good) in enumerate(zip(aspects, corpus_good_counts)):
        path_good = F.col(f"good_{i}")
        host_good = F.col(f"host_good_{i}")
        host_stats = (
            path_stats.select("host", host_size, host_good).distinct().drop("host")
        )
        host_concentration = _estimate_concentration(
            host_stats.withColumns(
                {"all": F.lit(corpus_size), "all_good": F.lit(corpus_good)}
            )
        )
        path_concentration = _estimate_concentration(
            path_stats.select(size, path_good, host_size, host_good)
        )

        prior_alpha = host_concentration * (corpus_good + 0.5) / (corpus_size + 1)
        other_paths_rate = (host_good - path_good + prior_alpha) / (
            host_size - size + host_concentration
        )
        posterior = {
            "host_rate": (host_good + prior_alpha) / (host_size + host_concentration),
            "good": path_good + path_concentration * other_paths_rate,
            "bad": size - path_good + path_concentration * (1 - other_paths_rate),
        }
        priors.append(
            F.struct(*(value.alias(name) for name, value in posterior.items())).alias(
                aspect
            )
        )
    return path_stats.select("site", F.struct(*priors).alias("priors"))


def score_documents(
    docs: DataFrame,
    classifier: Classifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Compute each document's posterior probability of being good in each of the classifier's aspects.

    A document's prior is the leave-one-out posterior of its ``host`` and ``path``. A null host or path is
    treated as a separate site. Null or blank texts score 0 and are excluded from the site statistics.

    Returns one row per input row, even if ids are null or duplicated: ``doc_id``, ``row_key``, ``keep`` (true
    if no score is below ``threshold``) and, for each aspect, a struct of ``score``, ``text_score`` (without
    the site prior), ``host_rate`` and ``path_rate``. Other columns are ignored.
    """
    aspects = classifier.aspects
    site = F.struct(host.alias("host"), path.alias("path")).alias("site")
    has_text = text_or_empty().rlike(f"[^{ASCII_WHITESPACE}]").alias("worded")
    evidence = classifier.evidence(utf8_bytes()).alias("evidence")
    documents = materialize(
        docs.select(row_key().alias("row_key"), site, has_text, evidence)
    )
    text_scores = (
        _sigmoid(F.col("evidence")[aspect] + classifier.prior_log_odds(aspect)).alias(
            aspect
        )
        for aspect in aspects
    )
    documents = documents.withColumn("alone", F.struct(*text_scores))

    def score_aspect(aspect: str) -> Column:
        prior = F.col("priors")[aspect]
        text_score = F.col("alone")[aspect]
        alpha, beta = (
            F.greatest(count, F.lit(1e-6))
            for count in (prior["good"] - text_score, prior["bad"] - (1 - text_score))
        )
        score = F.round(_sigmoid(F.col("evidence")[aspect] + F.log(alpha / beta)), 9)
        return F.struct(
            F.when(F.col("worded"), score).otherwise(0.0).alias("score"),
            F.when(F.col("worded"), text_score).otherwise(0.0).alias("text_score"),
            prior["host_rate"].alias("host_rate"),
            (prior["good"] / (prior["good"] + prior["bad"])).alias("path_rate"),
        ).alias(aspect)

    scored = salted_lookup_join(
        documents,
        _compute_site_priors(documents.filter("worded"), aspects),
        "site",
        "left",
    )
    scored = scored.select("row_key.doc_id", "row_key", *map(score_aspect, aspects))
    return scored.withColumn(
        "keep",
        F.array_min(F.array(*(F.col(name)["score"] for name in aspects))) >= threshold,
    )


def drop_rejected(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``score_documents``, including all rows with the same id and text."""
    return drop_by_row_key(
        docs, materialize(scored.filter(~F.col("keep")).select("row_key"))
    )
