"""Pairwise basket overlap, using a tiled matrix computation instead of a self-join."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets))


def basket_overlap(
    df: DataFrame,
    group: str,
    owner: str,
    item: str,
    weight: str,
    tile_owners: int = 512,
    tile_items: int = 1024,
) -> DataFrame:
    """Count shared items and sum their minimum weights, per group and pair of owners with an item in common.

    ``df`` has one row per group, owner and item, and owners are strings. A self-join on the item would emit
    a row for every pair of its owners. Instead, the owner-by-item matrix is split into tiles of bounded size
    on both axes; a task aggregates its tile in memory and emits each pair once for all the tile's items.
    """
    num_owners, num_items = df.agg(
        F.approx_count_distinct(owner), F.approx_count_distinct(item)
    ).first()
    owner_buckets = math.ceil(max(num_owners, 1) / tile_owners)
    item_buckets = math.ceil(max(num_items, 1) / tile_items)

    def aggregate_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        group_value, _, low_bucket, high_bucket = key
        owner_idx, owners = pd.factorize(tile[owner], sort=True)
        weights = tile[weight].to_numpy()
        bucket_ids = np.empty(len(owners), np.int64)
        bucket_ids[owner_idx] = tile["_band"].to_numpy()
        shared = np.zeros((len(owners),) * 2, np.int64)
        overlap = np.zeros((len(owners),) * 2)
        for rows in tile.groupby(item).indices.values():
            pair_idx = np.ix_(owner_idx[rows], owner_idx[rows])
            shared[pair_idx] += 1
            overlap[pair_idx] += np.minimum.outer(weights[rows], weights[rows])
        # Pairs within one owner bucket are counted in its diagonal tile, so off-diagonal tiles skip them.
        pair_mask = (bucket_ids[:, None] != bucket_ids) | (low_bucket == high_bucket)
        a, b = np.nonzero(np.triu(shared * pair_mask, 1))
        pairs = {
            "owner_a": owners[a],
            "owner_b": owners[b],
            "shared": shared[a, b],
            "overlap": overlap[a, b],
        }
        return pd.DataFrame({group: group_value, **pairs})

    tiled = df.withColumns(
        {
            "_band": _hash_bucket(owner, owner_buckets),
            "_stripe": _hash_bucket(item, item_buckets),
        }
    )
    tiled = tiled.withColumn(
        "_facing", F.explode(F.sequence(F.lit(0), F.lit(owner_buckets - 1)))
    )
    tiled = tiled.withColumns(
        {"_low": F.least("_band", "_facing"), "_high": F.greatest("_band", "_facing")}
    )
    group_type = df.schema[group].dataType.simpleString()
    partial_sums = tiled.groupBy(group, "_stripe", "_low", "_high").applyInPandas(
        aggregate_tile,
        f"{group} {group_type}, owner_a string, owner_b string, shared bigint, overlap double",
    )
    return partial_sums.groupBy(group, "owner_a", "owner_b").agg(
        *(F.sum(c).alias(c) for c in ("shared", "overlap"))
    )
