"""Mix sources to target weights using hash-threshold sampling, without sorting or shuffling any text.

Every document has a deterministic sampling hash. A source's target is met by a number of full passes over
it, plus the documents whose hash is below a threshold. The threshold comes from a histogram of word counts
by source and hash bucket, in which only the boundary bucket is refined. Hashes do not depend on the budget,
so the mix for a smaller budget is a subset of the mix for a larger one.

Duplicate rows share a hash, so no threshold can separate them. If a target falls among duplicates, only
those rows are ranked, which does shuffle them, and as many are sampled as the target requires.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import zero_if_null, total
from quayside.llm.corpus import add_index_within_group, word_count
from quayside.operators.columns import unique_column_name
from quayside.operators.joins import salted_lookup_join
from quayside.operators.ordering import add_running_aggregates
from quayside.sources.scratch import materialize, release_materialized

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def _sampling_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed.cast("bigint"), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").alias("source"))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = add_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], sums={"rank": F.lit(1)}
    )
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        (F.col("rank") % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, share: float, max_passes: int) -> float:
    """Solve for the words per unit of weight by water-filling, redistributing the shortfall of capped sources."""
    words_per_weight = 0.0
    while True:
        is_capped = (
            F.col("source_size") * max_passes <= F.col("weight") * words_per_weight
        )
        capped_size = F.when(is_capped, F.col("source_size"))
        uncapped_weight = F.when(~is_capped, F.col("weight"))
        total_size, capped_size, uncapped_weight = sources.agg(
            total("source_size"), total(capped_size), total(uncapped_weight)
        ).first()
        if (
            not uncapped_weight
            or (
                candidate := (share * total_size - max_passes * capped_size)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = candidate


def _compute_source_targets(
    sources: DataFrame, shares: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute the word target for each source and share, split into full ``passes`` and remaining words ``needed``."""
    levels = {
        float(share): _solve_words_per_weight(sources, share, max_passes)
        for share in shares
    }
    budgets = (
        F.struct(F.lit(share).alias("share"), F.lit(level).alias("level"))
        for share, level in levels.items()
    )
    size = F.col("source_size")
    targets = sources.select("*", F.inline(F.array(*budgets)))
    targets = targets.withColumn(
        "target", F.least(size * float(max_passes), F.col("weight") * F.col("level"))
    )
    target_words = F.round("target").cast("bigint")
    divisor = F.greatest(size, F.lit(1))
    passes = F.call_function("div", target_words, divisor).alias("passes")
    return targets.select(
        "key",
        "share",
        "source_size",
        "target",
        passes,
        (target_words % divisor).alias("needed"),
    )


def _refine_boundaries(sizes: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """Narrow each unresolved boundary to the sub-bucket in which the cumulative word count crosses the target.

    A boundary is resolved once its sub-bucket holds a single hash value. The number of rows sampled from
    that sub-bucket is chosen to come closest to the target.
    """
    unresolved_buckets = plan.filter(F.col("threshold").isNull()).select(
        "key", "bucket"
    )
    bucketed = sizes.withColumn("bucket", F.shiftright("draw", shift + _BUCKET_BITS))
    histogram = (
        salted_lookup_join(bucketed, unresolved_buckets, ["key", "bucket"], "left_semi")
        .groupBy("key", "bucket", F.shiftright("draw", shift).alias("finer"))
        .agg(F.sum("size"), F.count("*"), F.min("draw"), F.max("draw"))
        .toDF("key", "bucket", "finer", "words", "rows", "low", "high")
        .withColumn(
            "through",
            F.sum("words").over(Window.partitionBy("key", "bucket").orderBy("finer")),
        )
    )
    remaining_words = F.col("needed") - F.col("through") + F.col("words")
    sample_count = F.round(F.try_divide(remaining_words, "words") * F.col("rows")).cast(
        "bigint"
    )
    threshold = F.when(
        F.col("low") == F.col("high"),
        F.col("low") + (sample_count == F.col("rows")).cast("int"),
    )
    boundaries = plan.filter(F.col("threshold").isNull()).join(
        histogram.hint("merge"), ["key", "bucket"]
    )
    boundaries = boundaries.filter(
        (remaining_words >= 0) & (remaining_words < F.col("words"))
    )
    updates = {
        "bucket": F.col("finer"),
        "needed": remaining_words,
        "threshold": threshold,
        "ties": sample_count % F.col("rows"),
    }
    return plan.filter(F.col("threshold").isNotNull()).union(
        boundaries.withColumns(updates).select(*plan.columns)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_passes: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for each budget in ``shares``, expressed as a fraction of the total word count.

    The budget is allocated to sources in proportion to their ``weight``. Each source is capped at
    ``max_passes`` times its word count, and the excess is redistributed among the others. Sources without a
    positive weight contribute nothing, and multiple weights for one source are summed. Null is treated as a
    separate source, and a null text has zero words.

    Returns one row per source and share: ``source``, ``share``, ``source_size``, ``target``, ``passes``,
    ``threshold``, ``ties`` (the number of rows to sample whose hash equals the threshold) and ``seed``. Rows
    are never split, so a source misses its target by at most half a row, even with duplicate rows.
    """
    key = _null_safe_source_key().alias("key")
    sizes = materialize(
        docs.select(
            key, _sampling_hash(F.lit(seed)).alias("draw"), word_count().alias("size")
        )
    )
    positive_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = (
        sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights.hint("merge"), "key", "left")
    )
    sources = materialize(sources.withColumn("weight", zero_if_null("weight")))

    zero = F.lit(0).cast("bigint")
    initial_state = {
        "bucket": zero,
        "threshold": F.when(F.col("needed") == 0, zero),
        "ties": zero,
        "seed": F.lit(seed),
    }
    plan = materialize(
        _compute_source_targets(sources, shares, max_passes).withColumns(initial_state)
    )
    shift = _SAMPLING_HASH_BITS
    while plan.filter(F.col("threshold").isNull()).count():
        shift -= _BUCKET_BITS
        previous_plan = plan
        plan = materialize(_refine_boundaries(sizes, plan, shift))
        release_materialized(previous_plan)
    release_materialized(sizes, sources)
    return plan.select(
        "key.source",
        "share",
        "source_size",
        "target",
        "passes",
        "threshold",
        "ties",
        "seed",
    )


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, column: str = "mix"
) -> DataFrame:
    """Add a struct of ``share``, ``source_size``, ``target`` and ``copies`` (how many times the row is sampled).

    Each row appears once per share in the plan, and is dropped if its source is not in the plan. Rows with
    the same source, id and text are interchangeable: every run samples the same number of them.
    """
    key_col, plan_col, rank_col = (
        unique_column_name(f"{column}_{suffix}", docs)
        for suffix in ("key", "plan", "rank")
    )
    plan_by_source = plan.select(
        _null_safe_source_key().alias(key_col), F.struct("*").alias(plan_col)
    )
    joined = salted_lookup_join(
        docs.withColumn(key_col, _null_safe_source_key()), plan_by_source, key_col
    )
    source_plan = F.col(plan_col)
    is_sampled = _sampling_hash(source_plan["seed"]) < source_plan["threshold"]
    if not plan.filter(F.col("ties") > 0).isEmpty():
        is_tied = (source_plan["ties"] > 0) & (
            _sampling_hash(source_plan["seed"]) == source_plan["threshold"]
        )
        ranked_ties = add_index_within_group(
            joined.filter(is_tied),
            F.struct(key_col, source_plan["share"].alias("share")),
            rank_col,
        )
        joined = (
            joined.filter(~is_tied)
            .withColumn(rank_col, source_plan["ties"])
            .union(ranked_ties)
        )
        is_sampled |= F.col(rank_col) < source_plan["ties"]
    copies = (
        (source_plan["passes"] + is_sampled.cast("int")).cast("int").alias("copies")
    )
    plan_fields = (
        source_plan[name].alias(name) for name in ("share", "source_size", "target")
    )
    return joined.withColumn(column, F.struct(*plan_fields, copies)).drop(
        key_col, plan_col, rank_col
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a single-share plan, emitting each row once per sampled copy with all its columns."""
    mix_col = unique_column_name("mix", docs)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col(mix_col)["copies"]))
    return (
        with_copy_counts(docs, plan, mix_col)
        .withColumn(mix_col, exploded_copies)
        .drop(mix_col)
    )
