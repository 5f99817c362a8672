"""Partition rows into shards of nearly equal byte size with histogram sort, using only built-in functions.

Every row has a 63-bit sort key. Each pass over the keys and sizes counts the exact bytes below a set of
probes, and the next pass refines the histogram wherever a splitter is still too far from its target
(Kalé and Krishnan, "A comparison based parallel sorting algorithm", 1993). Full rows are shuffled once,
at the end. Data collected to the driver grows with the shard and partition counts, not the row count.

Duplicate rows share a key, so no probe can separate them. If they straddle a split point or are too large
for one task, only those rows are numbered first, and the number is used to salt their keys.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.corpus import add_index_within_group, text_or_empty
from quayside.operators.columns import unique_column_name
from quayside.session import shuffle_partitions
from quayside.sources.scratch import materialize, release_materialized

ROW_OVERHEAD_BYTES = 16

# A sort key is the group hash followed by this many bits that distinguish rows within the group.
_MEMBER_BITS = 23
_KEY_BITS = 63
_FIRST_PROBE_BITS = 12
_PROBE_BITS = 6

# Shards are split into this many pieces per shuffle partition, so no task has to sort a whole shard.
_PIECES_PER_PARTITION = 4


class HistogramBucket(NamedTuple):
    """The minimum key, maximum key, total bytes and row count of the rows between two probes."""

    low: int
    high: int
    size: int
    rows: int


class ShardPiece(NamedTuple):
    """A key range within a shard, starting at ``low``, with the slot of its first row."""

    low: int
    shard: int
    first_slot: int


class ShardPlan(NamedTuple):
    """The pieces of all shards, and the skewed keys whose duplicate rows need salting before they can be split."""

    pieces: list[ShardPiece]
    crowded_keys: set[int]


def _literal_array_element(values: Sequence[int], index: Column) -> Column:
    """Index into a list of integers that is embedded in the query plan as a single literal."""
    return F.get(
        F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>"), index
    )


def _find_range_index(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the sorted ``lower_bounds`` for the index of the last one <= ``key``, or 0 if there is none."""
    steps = F.lit(
        [2**power for power in reversed(range(len(lower_bounds).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            _literal_array_element(lower_bounds, acc + step) <= key, acc + step
        ).otherwise(acc),
    )


def _split_buckets(
    sizes: DataFrame, buckets: Sequence[HistogramBucket], bits: int
) -> list[HistogramBucket]:
    """Split each of the sorted ``buckets`` into up to ``2 ** bits`` sub-buckets and collect their statistics."""
    lows, highs, _, _ = zip(*buckets)
    shifts = [
        max((bucket.low ^ bucket.high).bit_length() - bits, 0) for bucket in buckets
    ]
    key, bucket_index = F.col("key"), F.col("cell")
    in_range = sizes.withColumn("cell", _find_range_index(key, lows)).filter(
        key.between(
            _literal_array_element(lows, bucket_index),
            _literal_array_element(highs, bucket_index),
        )
    )
    sub_buckets = in_range.groupBy(
        bucket_index,
        F.call_function(
            "shiftright", key, _literal_array_element(shifts, bucket_index).cast("int")
        ),
    )
    return [
        HistogramBucket(*row[2:])
        for row in sub_buckets.agg(
            F.min(key), F.max(key), F.sum("size"), F.count("*")
        ).collect()
    ]


def _find_buckets_to_split(
    buckets: Sequence[HistogramBucket],
    num_shards: int,
    tolerance: float,
    max_row_bytes: int,
    piece_bytes: float,
) -> set[HistogramBucket]:
    """Return the buckets that exceed ``piece_bytes`` or contain a splitter target too far from either boundary."""
    byte_offsets = [0, *accumulate(bucket.size for bucket in buckets)]
    to_split = {bucket for bucket in buckets if bucket.size > piece_bytes}
    for target in (
        byte_offsets[-1] * shard / num_shards for shard in range(1, num_shards)
    ):
        index = bisect_right(byte_offsets, target) - 1
        bucket, split_error = buckets[index], min(
            target - byte_offsets[index], byte_offsets[index + 1] - target
        )
        is_single_group = bucket.low >> _MEMBER_BITS == bucket.high >> _MEMBER_BITS
        if 2 * split_error > max(
            tolerance * byte_offsets[-1] / num_shards,
            max_row_bytes if is_single_group else 0,
        ):
            to_split.add(bucket)
    return to_split


def plan_shard_pieces(sizes: DataFrame, num_shards: int, tolerance: float) -> ShardPlan:
    """Compute the splitters and shard pieces for a DataFrame of non-negative ``key`` and positive ``size``."""
    total_bytes, max_row_bytes = sizes.agg(F.sum("size"), F.max("size")).first()
    if total_bytes is None:
        return ShardPlan([ShardPiece(0, 0, 0)], set())
    piece_bytes = max(
        total_bytes / shuffle_partitions(sizes.sparkSession) / _PIECES_PER_PARTITION,
        max_row_bytes,
    )
    buckets = sorted(
        _split_buckets(
            sizes,
            [HistogramBucket(0, 2**_KEY_BITS - 1, total_bytes, 0)],
            _FIRST_PROBE_BITS,
        )
    )
    while True:
        to_split = _find_buckets_to_split(
            buckets, num_shards, tolerance, max_row_bytes, piece_bytes
        )
        if not (
            splittable := {bucket for bucket in to_split if bucket.low < bucket.high}
        ):
            break
        buckets = sorted(
            [
                *(set(buckets) - splittable),
                *_split_buckets(sizes, sorted(splittable), _PROBE_BITS),
            ]
        )

    pieces = []
    byte_offset = 0
    slot = 0
    current_piece_bytes = 0
    for bucket in buckets:
        shard = (2 * byte_offset + bucket.size) * num_shards // (2 * total_bytes)
        if not pieces or shard != pieces[-1].shard:
            slot = 0
        if slot == 0 or current_piece_bytes + bucket.size > piece_bytes:
            pieces.append(ShardPiece(bucket.low, shard, slot))
            current_piece_bytes = 0
        byte_offset = byte_offset + bucket.size
        slot = slot + bucket.rows
        current_piece_bytes = current_piece_bytes + bucket.size
    return ShardPlan(pieces, {bucket.low for bucket in to_split})


def _salt_skewed_keys(
    keyed: DataFrame, key_col: str, skewed_keys: set[int]
) -> DataFrame:
    """Salt skewed keys so their rows get distinct keys within their group. The set of keys is deterministic."""
    is_skewed = F.col(key_col).isin(sorted(skewed_keys))
    rank_col = unique_column_name("rank", keyed)
    ranked = add_index_within_group(keyed.filter(is_skewed), F.col(key_col), rank_col)
    salted = ranked.withColumn(
        key_col, F.col(key_col).bitwiseXOR(F.col(rank_col) % 2**_MEMBER_BITS)
    ).drop(rank_col)
    return keyed.filter(~is_skewed).union(salted)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    group: Column | None = None,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 16), ``shard`` and a consecutive ``slot`` within the shard.

    Each shard's byte size differs from the mean by at most ``tolerance`` times the mean or the size of the
    largest row, whichever is greater, so a text larger than a shard can leave an adjacent shard empty. Rows
    are ordered by the hash of ``group``, which defaults to the text. A group is split across shards only if
    it is larger than the largest row.

    A null text counts as 16 bytes, and null ids and groups are treated as ordinary values. Duplicate rows
    each get their own slot and are split like any other group. Other columns pass through, except that
    existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    row_hash = F.xxhash64("doc_id", "text")
    group_hash = F.shiftrightunsigned(
        F.xxhash64(text_or_empty() if group is None else group), _MEMBER_BITS + 1
    )
    sort_key = F.shiftleft(group_hash, _MEMBER_BITS) + F.pmod(
        row_hash, F.lit(2**_MEMBER_BITS)
    )
    key_col, tiebreak_col, piece_col = (
        unique_column_name(base_name, docs)
        for base_name in ("sort_key", "tie_break", "piece")
    )
    result = keyed = docs.withColumns(
        {key_col: sort_key, tiebreak_col: row_hash, "size": size}
    )
    salted_keys: set[int] = set()
    while True:
        sizes = materialize(result.select(F.col(key_col).alias("key"), "size"))
        plan = plan_shard_pieces(sizes, num_shards, tolerance)
        release_materialized(sizes)
        if plan.crowded_keys <= salted_keys:
            break
        salted_keys |= plan.crowded_keys
        result = _salt_skewed_keys(keyed, key_col, salted_keys)

    lower_bounds, shard_ids, first_slots = zip(*plan.pieces)
    result = result.withColumn(
        piece_col, _find_range_index(F.col(key_col), lower_bounds)
    )
    result = result.withColumn(
        "shard", _literal_array_element(shard_ids, F.col(piece_col)).cast("int")
    )
    offset_in_piece = (
        F.row_number().over(
            Window.partitionBy("shard", piece_col).orderBy(key_col, tiebreak_col)
        )
        - 1
    )
    return result.withColumn(
        "slot", _literal_array_element(first_slots, F.col(piece_col)) + offset_in_piece
    ).drop(key_col, tiebreak_col, piece_col)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new Parquet directory partitioned by shard, and read it back."""
    sharded.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
