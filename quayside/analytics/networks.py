"""Iterative algorithms on the country-by-leaf matrix.

The matrix is materialized once. Each iteration joins it to one vector and aggregates to compute the
other, so only the vectors change between iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import exact_product, zero_if_null, ratio, total
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.joins import lookup_join
from quayside.plans.flows import sum_positive_totals, read_partner_flows, with_year
from quayside.sources.scratch import materialize, release_materialized
from quayside.vocabulary import EXPORT, IMPORT

_AXES = ("country", "leaf")
_AXIS_PAIRS = (("country", "leaf"), ("leaf", "country"))
_ROW_BYTES = 48

# Truncate lineage at this iteration interval to keep plans small and limit recomputation after a failure.
_CHECKPOINT_INTERVAL = 4


def _build_specialisation_matrix(partner_flows: DataFrame) -> DataFrame:
    """Return the (country, leaf) pairs whose imports are at least the value expected from their marginals."""
    cells = materialize(sum_positive_totals(partner_flows, list(_AXES), "import_kusd"))
    with_totals = cells.withColumn("all_kusd", cells.agg(F.sum("import_kusd")).scalar())
    for axis in _AXES:
        with_totals = lookup_join(
            with_totals,
            cells.groupBy(axis).agg(F.sum("import_kusd").alias(f"{axis}_kusd")),
            axis,
        )
    is_specialised = exact_product("import_kusd", "all_kusd") >= exact_product(
        "country_kusd", "leaf_kusd"
    )
    return with_totals.filter(is_specialised).select(*_AXES)


def _estimate_vector_bytes(matrix: DataFrame, *keys: str) -> int:
    """Estimate the size in bytes of a vector with one number per key. The last key column must be a string.

    The planner's size estimates are unreliable across chained joins, but the vector's size is the same
    in every iteration.
    """
    return (
        matrix.select(*keys)
        .distinct()
        .agg(total(F.octet_length(keys[-1]) + _ROW_BYTES))
        .first()[0]
    )


def run_method_of_reflections(partner_flows: DataFrame, passes: int = 10) -> DataFrame:
    """Run Hidalgo and Hausmann's method of reflections and return the scores of the last two iterations."""
    node_keys = ["kind", "member"]
    neighbour_keys = ["neighbour_kind", "neighbour"]
    edge_structs = (
        F.struct(F.lit(src), F.col(src).alias("a"), F.lit(dst), F.col(dst).alias("b"))
        for src, dst in _AXIS_PAIRS
    )
    edges = (
        materialize(_build_specialisation_matrix(partner_flows))
        .select(F.inline(F.array(*edge_structs)))
        .toDF(*node_keys, *neighbour_keys)
    )
    vector_bytes = _estimate_vector_bytes(edges, *node_keys)

    previous_scores = scores = edges.groupBy(*node_keys).agg(
        F.count("*").cast("double").alias("score")
    )
    for remaining_passes in reversed(range(passes)):
        grouped_scores = lookup_join(
            edges,
            scores.select(*node_keys, "score"),
            node_keys,
            table_bytes=vector_bytes,
        ).groupBy(*neighbour_keys)
        previous_scores = scores
        scores = grouped_scores.agg(F.count("*"), F.avg("score")).toDF(
            *node_keys, "degree", "score"
        )
        if remaining_passes % _CHECKPOINT_INTERVAL == 1:
            scores = materialize(scores)
    joined_scores = scores.join(
        previous_scores.select(*node_keys, F.col("score").alias(f"score_{passes - 1}")),
        node_keys,
    )
    return joined_scores.select(
        *node_keys,
        "degree",
        f"score_{passes - 1}",
        F.col("score").alias(f"score_{passes}"),
    )


def leaf_complexity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute economic complexity scores for goods and supplier countries from specialisation patterns."""
    return run_method_of_reflections(read_partner_flows(spark, input_dir, IMPORT))


def _build_seed_matrix(partner_flows: DataFrame) -> DataFrame:
    """Return prior-year cells whose country and leaf both have a current-year target, with current actuals."""
    keys = ["year", *_AXES]
    cells = materialize(
        sum_positive_totals(with_year(partner_flows), keys, "export_kusd")
    )
    seed = cells.select(
        (F.col("year") + 1).alias("year"),
        *_AXES,
        F.col("export_kusd").alias("previous_kusd"),
    )
    for axis in _AXES:
        targets = cells.groupBy("year", axis).agg(
            F.sum("export_kusd").alias(f"{axis}_target")
        )
        seed = lookup_join(seed, targets, ["year", axis])
    seed = (
        seed.join(cells, keys, "left")
        .withColumn("actual_kusd", zero_if_null("export_kusd"))
        .drop("export_kusd")
    )
    return cast_decimals_to_double(seed).withColumn(
        "estimated_kusd", F.col("previous_kusd")
    )


def run_proportional_fitting(partner_flows: DataFrame, passes: int = 20) -> DataFrame:
    """Run iterative proportional fitting on each year's matrix, seeded with the previous year's values.

    Each iteration computes the scaling factors that match the country targets, then those for the leaves.
    """
    matrix = materialize(_build_seed_matrix(partner_flows))
    vector_bytes = {
        axis: _estimate_vector_bytes(matrix, "year", axis) for axis in _AXES
    }
    factors: dict[str, DataFrame] = {}
    materialized: list[DataFrame] = []

    def apply_scaling_factor(cells: DataFrame, axis: str) -> DataFrame:
        if axis not in factors:
            return cells
        cells = lookup_join(
            cells, factors[axis], ["year", axis], table_bytes=vector_bytes[axis]
        )
        return cells.withColumn(
            "estimated_kusd", F.col("estimated_kusd") * F.col("factor")
        ).drop("factor")

    for remaining_passes in reversed(range(passes)):
        for axis, other_axis in _AXIS_PAIRS:
            factor = ratio(F.max(f"{axis}_target"), F.sum("estimated_kusd")).alias(
                "factor"
            )
            factors[axis] = (
                apply_scaling_factor(matrix, other_axis)
                .groupBy("year", axis)
                .agg(factor)
            )
        if remaining_passes % _CHECKPOINT_INTERVAL == 1:
            factors["leaf"] = materialize(factors["leaf"])
            release_materialized(*materialized)
            materialized = [factors["leaf"]]
    return reduce(apply_scaling_factor, _AXES, matrix).select(
        "year", *_AXES, "previous_kusd", "estimated_kusd", "actual_kusd"
    )


def balance_export_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate partner-by-leaf exports from the previous year's matrix and the current year's marginal totals."""
    return run_proportional_fitting(read_partner_flows(spark, input_dir, EXPORT))
