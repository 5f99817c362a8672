"""Near-duplicate detection using SimHash fingerprints and their deletion variants.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in
at most one bit. Each fingerprint is indexed under 64 variants, each a segment with one bit masked as a
wildcard. Close fingerprints always share a variant, so only those that share one are compared.

Unrelated fingerprints can also collide on a variant: about one pair in 20,000 at k = 4. These false
positives cost one XOR each within a bounded tile and are never materialized as rows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.corpus import keep_one_per_row_key, row_key, utf8_bytes
from quayside.operators.graphs import connected_components
from quayside.operators.joins import lookup_join, salted_lookup_join, with_group_totals
from quayside.session import register_pickle_by_value, shuffle_partitions
from quayside.sources.scratch import materialize

register_pickle_by_value(__name__)

_FINGERPRINT_BITS = 64
_SEED = 42
_SIGNATURE_COLUMNS = ["wildcard", "variant"]
_MAX_PAIRS_PER_BATCH = 1 << 20


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text``: the bits that are set in more than half of its shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and A to Z are lower-cased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return simhash(utf8_bytes())


def _segment_bounds(max_distance: int) -> list[int]:
    num_segments = max_distance // 2 + 1
    return [_FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]


def _generate_variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per wildcard bit, with the remaining bits of that bit's segment."""
    segments = pairwise(_segment_bounds(max_distance))
    masks = np.array(
        [
            2**stop - 2**start - 2**bit
            for start, stop in segments
            for bit in range(start, stop)
        ],
        np.uint64,
    )
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in masks.view(np.int64).tolist())
    )
    exploded = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("wildcard", "mask")
    )
    return exploded.select(
        "fingerprint",
        "wildcard",
        F.col("fingerprint").bitwiseAND(F.col("mask")).alias("variant"),
    )


def _build_comparison_tiles(variants: DataFrame, block_size: int) -> DataFrame:
    """Self-join the variant index on signature, producing tiles (pairs of fingerprint blocks) to compare.

    Skewed signatures are salted into multiple blocks, and each pair of blocks gets its own join key.
    """
    block_counts = variants.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    salted = lookup_join(
        variants,
        materialize(block_counts.filter(F.col("blocks") > 1)),
        _SIGNATURE_COLUMNS,
        "left",
    )
    blocks = salted.groupBy(
        *_SIGNATURE_COLUMNS,
        "blocks",
        F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).alias("block"),
    )
    blocks = blocks.agg(F.collect_list("fingerprint").alias("members"))
    blocks = materialize(
        blocks.filter((F.size("members") > 1) | F.col("block").isNotNull())
    )

    block = F.col("block")
    last_block = F.col("blocks") - 1
    left = F.col("members").alias("left")
    right = F.col("members").alias("right")
    later_blocks = F.explode(F.sequence(block + 1, last_block))
    earlier_blocks = F.explode(F.sequence(F.lit(0), block - 1))
    row_blocks = blocks.filter(block < last_block).select(
        *_SIGNATURE_COLUMNS, block.alias("row"), later_blocks.alias("column"), left
    )
    column_blocks = blocks.filter(block > 0).select(
        *_SIGNATURE_COLUMNS, earlier_blocks.alias("row"), block.alias("column"), right
    )
    cross_block_tiles = row_blocks.join(
        column_blocks.hint("merge"), [*_SIGNATURE_COLUMNS, "row", "column"]
    ).select("wildcard", "left", "right")
    return blocks.select("wildcard", left, right).union(cross_block_tiles)


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to at most one edge per node while preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _to_padded_matrix(
    lists: pa.ListArray, indices: np.ndarray, width: int
) -> np.ndarray:
    """Convert the lists at ``indices`` to matrix rows, padding each to ``width`` with its last element."""
    offsets = lists.offsets.to_numpy()
    return lists.values.to_numpy()[
        np.minimum(
            offsets[indices, None] + np.arange(width), offsets[indices + 1, None] - 1
        )
    ]


def _find_close_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within ``max_distance`` bits, verifying similarly sized tiles in batches.

    A pair with an identical segment matches on every bit of that segment, but is emitted only for the first.
    """
    wildcards = tiles["wildcard"].to_numpy()
    is_segment_start = np.isin(wildcards, _segment_bounds(max_distance))
    sizes = np.maximum(
        *(tiles[side].value_lengths().to_numpy() for side in ("left", "right"))
    )
    widths = 2 ** np.ceil(np.log2(sizes)).astype(int)
    for width in np.unique(widths).tolist():
        tile_indices = np.flatnonzero(widths == width)
        batch_size = max(_MAX_PAIRS_PER_BATCH // width**2, 1)
        for batch_indices in np.split(
            tile_indices, range(batch_size, len(tile_indices), batch_size)
        ):
            left = _to_padded_matrix(tiles["left"], batch_indices, width)
            right = _to_padded_matrix(tiles["right"], batch_indices, width)
            distances = np.bitwise_count(
                (left[:, :, None] ^ right[:, None]).view(np.uint64)
            )
            tile, row, column = np.nonzero(distances <= max_distance)
            pairs = np.stack([left[tile, row], right[tile, column]])
            differs_at_wildcard = (
                (pairs[0] ^ pairs[1]) >> wildcards[batch_indices[tile]]
            ) & 1 == 1
            yield pairs[
                :,
                differs_at_wildcard
                | (is_segment_start[batch_indices[tile]] & (pairs[0] != pairs[1])),
            ]


def _iter_verified_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        if forests := [
            _build_spanning_forest(pairs)
            for pairs in _find_close_pairs(tiles, max_distance)
        ]:
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(forests))), names=["one", "other"]
            )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 512
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within ``max_distance`` bits of each other.

    Every close pair is found, but each task emits only a spanning forest of its pairs.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be between 0 and {_FINGERPRINT_BITS} bits")
    # Repartition first: the table is small, but explodes 64-fold in the tasks that read it.
    repartitioned = fingerprints.select("fingerprint").repartition(
        shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    tiles = _build_comparison_tiles(
        _generate_variants(repartitioned, max_distance), block_size
    )
    return tiles.mapInArrow(
        partial(_iter_verified_links, max_distance=max_distance),
        "one bigint, other bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Returns one row per input row: ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` (the group's
    smallest id, null only if all ids are null), ``group_size`` and ``kept``, which flags that canonical
    document. Ties on id are broken by text hash, and duplicate rows get identical results. Null and empty
    texts are grouped under fingerprint 0. Texts are read in full, and other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            row_key().alias("row_key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )

    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, block_size)
    )
    labeled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component").hint("merge"), "fingerprint", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = with_group_totals(
        labeled,
        ["component"],
        keeper=F.min("first")["row_key"],
        group_size=F.sum("rows"),
    )
    groups = materialize(
        groups.filter(F.col("group_size") > 1).select(
            "fingerprint", "keeper", "group_size"
        )
    )

    canonical_key = F.coalesce("keeper", "row_key")
    return salted_lookup_join(fingerprints, groups, "fingerprint", "left").select(
        "row_key.doc_id",
        "row_key",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == F.col("row_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per group from ``find_near_duplicate_groups``, keeping all columns."""
    return keep_one_per_row_key(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter("kept"),
    )
