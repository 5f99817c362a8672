"""Recommend export markets by matrix factorization of leaf-country co-occurrence.

The latent factors are the leading singular vectors of the leaf-by-country matrix. They are computed by subspace
iteration, with two joins and two aggregations over the edges per iteration, so the model scales to any number of
countries. A leaf's existing markets are projected onto the factors to score its unserved markets.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import seeded_exponential, deterministic_sum
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import top_n_per_group
from quayside.plans.flows import sum_positive_totals, read_partner_flows, with_year
from quayside.session import register_pickle_by_value
from quayside.sources.scratch import materialize, release_materialized
from quayside.vocabulary import EXPORT

register_pickle_by_value(__name__)

_NUM_FACTORS = 8
# Oversampling the subspace makes the leading factors converge within a few iterations.
_SUBSPACE_DIM = 16
_NUM_ITERATIONS = 5
_VECTOR_ROW_BYTES = 8 * _SUBSPACE_DIM + 64
_TILE_SIZE = 1024


def _vector_sum() -> Column:
    return F.array(
        *(deterministic_sum(F.get("vector", i)) for i in range(_SUBSPACE_DIM))
    ).alias("vector")


def _orthonormalize(vectors: DataFrame) -> DataFrame:
    """Rotate and scale the country vectors to orthonormal columns, ordered by descending singular value."""
    outer_product = F.flatten(
        F.transform("vector", lambda x: F.transform("vector", lambda y: x * y))
    )
    gram_entries = (
        vectors.select(F.posexplode(outer_product))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38,12)")))
    )
    gram = np.zeros((_SUBSPACE_DIM, _SUBSPACE_DIM))
    for index, value in gram_entries.collect():
        gram.flat[index] = value
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    projection = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[0], eigenvalues, np.inf)
    )

    def project(component_index: Column) -> Column:
        basis_vector = F.slice(
            F.lit(projection.T.ravel()),
            component_index * _SUBSPACE_DIM + 1,
            _SUBSPACE_DIM,
        )
        return F.aggregate(
            F.zip_with("vector", basis_vector, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return vectors.withColumn(
        "vector", F.transform(F.sequence(F.lit(0), F.lit(_SUBSPACE_DIM - 1)), project)
    )


def _fit_latent_factors(edges: DataFrame, vector_bytes: dict[str, int]) -> DataFrame:
    """Return each country's ``vector`` of latent factor loadings."""
    initial_vector = F.array(
        *(seeded_exponential("country", F.lit(i)) - 1 for i in range(_SUBSPACE_DIM))
    )
    country_vectors = country_sums = materialize(
        edges.select("country").distinct().withColumn("vector", initial_vector)
    )
    for _ in range(_NUM_ITERATIONS):
        leaf_groups = lookup_join(
            edges, country_vectors, "country", table_bytes=vector_bytes["country"]
        ).groupBy("leaf")
        edge_vectors = lookup_join(
            edges,
            leaf_groups.agg(_vector_sum()),
            "leaf",
            table_bytes=vector_bytes["leaf"],
        )
        previous_sums = country_sums
        country_sums = materialize(edge_vectors.groupBy("country").agg(_vector_sum()))
        release_materialized(previous_sums)
        country_vectors = _orthonormalize(country_sums)
    return materialize(country_vectors)


def _score_candidates(edges: DataFrame, top_n: int) -> DataFrame:
    """Score each leaf's unserved markets in tiles of bounded size, keeping the ``top_n`` per leaf in each tile."""
    block_counts, vector_bytes = {}, {}
    for axis in ("leaf", "country"):
        key_count, key_bytes = (
            edges.select(axis)
            .distinct()
            .agg(F.count("*"), F.sum(F.octet_length(axis)))
            .first()
        )
        block_counts[axis] = math.ceil(max(key_count, 1) / _TILE_SIZE)
        vector_bytes[axis] = key_count * _VECTOR_ROW_BYTES + (key_bytes or 0)

    def assign_block(axis: str) -> dict[str, Column]:
        return {f"{axis}_block": F.pmod(F.hash(axis), F.lit(block_counts[axis]))}

    def replicate_to_tiles(vectors: DataFrame, axis: str, other_axis: str) -> DataFrame:
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_axis] - 1))
        )
        return vectors.withColumns(assign_block(axis)).withColumn(
            f"{other_axis}_block", other_block_ids
        )

    def score_tile(vectors: pd.DataFrame, served: pd.DataFrame) -> pd.DataFrame:
        rows, columns = (
            vectors.dropna(subset=axis).set_index(axis).sort_index()["vector"]
            for axis in block_counts
        )
        # Taper the factor weights linearly, so no hard rank cutoff has to be tuned.
        taper = np.maximum(1 - np.arange(_SUBSPACE_DIM) / _NUM_FACTORS, 0)
        scores = (
            (np.stack(rows.tolist()) * taper) @ np.stack(columns.tolist()).T
        ).round(9)
        scores[
            rows.index.get_indexer(served["leaf"]),
            columns.index.get_indexer(served["country"]),
        ] = -np.inf
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
        pairs = {
            "leaf": rows.index.repeat(top_indices.shape[1]),
            "country": columns.index[top_indices.ravel()],
        }
        candidates = pd.DataFrame(
            {**pairs, "score": np.take_along_axis(scores, top_indices, 1).ravel()}
        )
        return candidates[np.isfinite(candidates["score"])]

    country_vectors = _fit_latent_factors(edges, vector_bytes)
    leaf_vectors = (
        lookup_join(
            edges, country_vectors, "country", table_bytes=vector_bytes["country"]
        )
        .groupBy("leaf")
        .agg(_vector_sum())
    )
    rows = replicate_to_tiles(leaf_vectors, "leaf", "country")
    columns = replicate_to_tiles(country_vectors, "country", "leaf")
    tiles = rows.unionByName(columns, allowMissingColumns=True).groupBy(
        "leaf_block", "country_block"
    )
    served = materialize(
        edges.withColumns(assign_block("leaf") | assign_block("country"))
    )
    cogrouped = tiles.cogroup(served.groupBy("leaf_block", "country_block"))
    return cogrouped.applyInPandas(
        score_tile, "leaf string, country string, score double"
    )


def recommend_markets(partner_flows: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend markets with the latest year held out, and flag those with exports in that year as ``entered``."""
    exports = with_year(
        sum_positive_totals(partner_flows, ["month", "country", "leaf"], "export_kusd")
    )
    year_bounds = [F.min("year").alias("since"), F.max("year").alias("until")]
    edges = materialize(exports.groupBy("leaf", "country").agg(*year_bounds))
    latest_year = edges.agg(F.max("until")).first()[0] or 0
    training = edges.where(F.col("since") < latest_year).select("leaf", "country")
    recommendations = top_n_per_group(
        _score_candidates(training, top_n),
        ["leaf"],
        [F.desc("score"), "country"],
        top_n,
        "position",
    )

    # A recommended pair has no training flow, so any matching edge is from the latest year.
    evaluated = recommendations.join(edges, ["leaf", "country"], "left")
    return evaluated.select(
        "leaf",
        "country",
        "position",
        "score",
        F.col("since").isNotNull().alias("entered"),
    )


def market_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recommend five new export markets per leaf, and flag those it entered in the latest year."""
    return recommend_markets(read_partner_flows(spark, input_dir, EXPORT))
