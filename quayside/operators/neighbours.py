"""Approximate nearest neighbours by cosine similarity for sparse, positive-weight vectors, with a recall check."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import ConvergenceError
from quayside.functions.numbers import seeded_exponential
from quayside.operators.ordering import top_n_per_group, add_running_aggregates
from quayside.session import register_pickle_by_value
from quayside.sources.scratch import materialize, release_materialized

register_pickle_by_value(__name__)

_PAIRS_SCHEMA = "id string, neighbour string, cosine double"
_INITIAL_ORDERINGS = 4
_RECALL_SAMPLE_SIZE = 512
_DENSE_CHUNK_COLUMNS = 2048


def _to_coo_arrays(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, dimension and weight of every non-zero entry (COO format)."""
    rows = np.repeat(np.arange(len(vectors)), vectors["dims"].map(len))
    return (
        rows,
        np.concatenate(vectors["dims"].tolist()),
        np.concatenate(vectors["weights"].tolist()),
    )


def _cosine_matrix(queries: pd.DataFrame, candidates: pd.DataFrame) -> np.ndarray:
    """Compute pairwise dot products of two bounded sets of unit vectors, densifying the dimensions in chunks."""
    coo_matrices = [_to_coo_arrays(queries), _to_coo_arrays(candidates)]
    shared_dims = np.intersect1d(coo_matrices[0][1], coo_matrices[1][1])
    cosines = np.zeros((len(queries), len(candidates)))
    for start in range(0, len(shared_dims), _DENSE_CHUNK_COLUMNS):
        chunk_dims = shared_dims[start : start + _DENSE_CHUNK_COLUMNS]
        dense = []
        for rows, dims, weights in coo_matrices:
            in_chunk = np.isin(dims, chunk_dims)
            dense.append(np.zeros((rows[-1] + 1, len(chunk_dims))))
            dense[-1][rows[in_chunk], np.searchsorted(chunk_dims, dims[in_chunk])] = (
                weights[in_chunk]
            )
        cosines += dense[0] @ dense[1].T
    return np.minimum(cosines, 1.0)


def _top_k_pairs(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's ``k`` nearest candidates, excluding self-matches."""
    cosines = _cosine_matrix(queries, candidates)
    ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    self_idx = pd.Index(candidate_ids).get_indexer(ids)
    cosines[np.nonzero(self_idx >= 0)[0], self_idx[self_idx >= 0]] = -1.0
    top_k = min(k, len(candidates))
    top_idx = np.argpartition(-cosines, top_k - 1, axis=1)[:, :top_k]
    scores = np.take_along_axis(cosines, top_idx, axis=1).ravel()
    return pd.DataFrame(
        {
            "id": ids.repeat(top_k),
            "neighbour": candidate_ids[top_idx.ravel()],
            "cosine": scores,
        }
    )[scores >= 0]


def _build_unit_vectors(
    df: DataFrame, item: str, dimension: str, weight: str
) -> DataFrame:
    entry = F.struct(
        F.xxhash64(dimension).alias("dim"), F.col(weight).cast("double").alias("x")
    )
    vectors = df.groupBy(F.col(item).alias("id")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    l2_norm = F.sqrt(F.aggregate("entries.x", F.lit(0.0), lambda acc, x: acc + x * x))
    weights = F.transform("entries.x", lambda x: x / F.col("length")).alias("weights")
    return vectors.withColumn("length", l2_norm).select(
        "id", F.col("entries.dim").alias("dims"), weights
    )


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("id", "neighbour").agg(
        F.max("cosine").alias("cosine")
    )
    ranked = top_n_per_group(
        distinct_pairs, ["id"], [F.desc("cosine"), "neighbour"], k, "position"
    )
    return ranked.select("id", "neighbour", "position", "cosine")


def _search_sorted_blocks(
    vectors: DataFrame, num_items: int, orderings: range, block: int, k: int
) -> DataFrame:
    """Sort the vectors by their top-weighted dimensions and search evenly sized blocks of at most ``block``.

    Each ordering randomly rescales the dimensions, so vectors separated in one can share a block in another.
    Blocks are assigned by rank, so many identical vectors do not cause task skew.
    """

    def rescale_dimension(dim: Column, weight: Column) -> Column:
        rank = -F.pow(weight, 3) / seeded_exponential(dim, "ordering")
        return F.struct(rank.alias("rank"), F.hash(dim, "ordering").alias("dim"))

    def search_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        block_pdf = block_pdf.sort_values("id")
        return _top_k_pairs(block_pdf, block_pdf, k)

    top_dims = F.slice(
        F.sort_array(F.zip_with("dims", "weights", rescale_dimension)), 1, 3
    ).dim
    keyed = vectors.withColumn(
        "ordering", F.explode(F.lit(list(orderings)))
    ).withColumn("key", top_dims)
    ranked = add_running_aggregates(
        keyed,
        ["ordering"],
        ["key", F.xxhash64("id", "ordering"), "id"],
        {"rank": F.lit(1)},
    )
    blocks = ranked.withColumn(
        "run", F.floor(F.col("rank") * math.ceil(num_items / block) / max(num_items, 1))
    )
    return blocks.groupBy("ordering", "run").applyInPandas(search_block, _PAIRS_SCHEMA)


def _exact_knn_for_sample(vectors: DataFrame, k: int) -> DataFrame:
    """Compute the exact nearest neighbours of a fixed-size sample in one pass over all vectors."""
    sample = pd.DataFrame(
        vectors.orderBy(F.xxhash64("id")).take(_RECALL_SAMPLE_SIZE),
        columns=vectors.columns,
    )
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample)

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_top_k_pairs(broadcast_sample.value, batch, k) for batch in batches)

    return _rank_neighbours(vectors.mapInPandas(search_batches, _PAIRS_SCHEMA), k)


def _estimate_recall(approx: DataFrame, exact: DataFrame, tolerance: float) -> float:
    joined = approx.join(
        exact.select("id", "position", F.col("cosine").alias("best")),
        ["id", "position"],
    )
    return joined.agg(
        F.avg((F.col("cosine") >= F.col("best") - tolerance).cast("int"))
    ).first()[0]


def nearest_by_cosine(
    df: DataFrame,
    item: str,
    dimension: str,
    weight: str,
    k: int,
    recall: float = 0.97,
    tolerance: float = 0.02,
    block: int = 256,
    max_orderings: int = 256,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours as ``id``, ``neighbour``, ``position`` and exact ``cosine``.

    ``df`` has one row per item (a string) and dimension. The search sorts the items in several orderings and
    compares them within blocks, so it is linear in the number of items. Results are checked against an exact
    search on a sample, and the number of orderings doubles until a fraction ``recall`` of them is within
    ``tolerance`` of the exact cosine. Raises ``ConvergenceError`` if ``max_orderings`` is not enough.
    """
    if block < 2 * (k + 1):
        raise ValueError(
            f"blocks need room for {2 * (k + 1)} items, so that even the shortest has {k} neighbours"
        )
    vectors = materialize(_build_unit_vectors(df, item, dimension, weight))
    num_items = vectors.count()
    exact = materialize(_exact_knn_for_sample(vectors, k))
    approx = materialize(exact.limit(0))
    orderings = range(_INITIAL_ORDERINGS)
    while orderings.stop <= max_orderings:
        pairs = _search_sorted_blocks(vectors, num_items, orderings, block, k)
        previous = approx
        approx = materialize(
            _rank_neighbours(pairs.unionByName(approx.drop("position")), k)
        )
        release_materialized(previous)
        if num_items < 2 or _estimate_recall(approx, exact, tolerance) >= recall:
            return approx
        orderings = range(orderings.stop, orderings.stop * 2)
    raise ConvergenceError(
        f"{max_orderings} orderings did not reach a recall of {recall}; try larger blocks"
    )
