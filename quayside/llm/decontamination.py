"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

1. Every item, and the item-sized windows of every document, get LSH keys in several hash tables (``cgk``).
   The number of tables is chosen per item length to reach a target recall on scattered edits. LSH often misses
   a run of deleted or inserted words, so an item that allows k edits is also keyed by k + 1 disjoint pieces.
   By the pigeonhole principle one piece stays intact, so every match shares a key with its item.
2. An equi-join on the keys generates candidate items for each span of windows.
3. Candidates are verified by the exact edit distance between the item and that span of text.

Embedding a window costs far more than reading it, so a prefilter skips windows that cannot match any item of
their length: k edits destroy at most k * q of an item's q-grams. The prefilter has no false negatives, stores
no item ids and has a fixed size. The benchmark itself is never assumed to be small enough to collect or
broadcast, so it may be of any size.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.cgk import compute_lsh_keys, tables_for_recall
from quayside.llm.corpus import drop_by_row_key, row_key, utf8_bytes
from quayside.llm.words import (
    CASEFOLD_BYTE_MAP,
    TokenizedTexts,
    iter_chunk_slices,
    combine_hashes,
    normalize_text,
    ranges,
)
from quayside.operators.joins import salted_lookup_join
from quayside.session import register_pickle_by_value
from quayside.sources.scratch import materialize, release_materialized

register_pickle_by_value(__name__)

# Number of 64-bit prefilter slots: at most 16 MB, regardless of the size of the benchmark.
_PREFILTER_SLOTS = 1 << 21
_WINDOWS_PER_SPAN = 256
_MATCH_TYPE = pa.struct({"edits": pa.int32(), "start": pa.int32(), "stop": pa.int32()})


class SearchParams(NamedTuple):
    """Search parameters for benchmark items of a given length."""

    length: int
    edits: int
    tables: int

    @property
    def piece_words(self) -> int:
        return self.length // (self.edits + 1)

    @property
    def gram_words(self) -> int:
        return min(3, self.piece_words)

    @property
    def screen_bit(self) -> np.uint64:
        return np.uint64(1 << self.length % 64)


def _hash_qgrams(hashes: np.ndarray, gram_words: int) -> np.ndarray:
    qgram_hashes = hashes
    for offset in range(1, gram_words):
        qgram_hashes = combine_hashes(qgram_hashes[:-1], hashes[offset:])
    return qgram_hashes


def _compute_qgram_slots(hashes: np.ndarray, gram_words: int) -> np.ndarray:
    return (_hash_qgrams(hashes, gram_words) & (_PREFILTER_SLOTS - 1)).view(np.int64)


def _compute_piece_keys(hashes: np.ndarray, params: SearchParams) -> np.ndarray:
    """Compute the join key of the piece starting at each word. Items of different lengths share no keys."""
    piece_hashes = _hash_qgrams(hashes, params.piece_words)
    return combine_hashes(piece_hashes, np.full(len(piece_hashes), params.length)).view(
        np.int64
    )


def _split_benchmark_items(benchmark: DataFrame, part_words: int) -> DataFrame:
    """Normalise each item, and split it into equal parts if it has more than ``part_words`` words."""

    @F.arrow_udf("array<struct<words: binary, length: int>>")
    def split_items(texts: pa.Array) -> pa.Array:
        def split_into_parts(words: list[bytes]) -> list[tuple[bytes, int]]:
            bounds = (
                np.linspace(0, len(words), -(-len(words) // part_words) + 1)
                .round()
                .astype(int)
                .tolist()
            )
            return [
                (b" ".join(words[start:stop]), stop - start)
                for start, stop in pairwise(bounds)
            ]

        return_type = pa.list_(pa.struct({"words": pa.binary(), "length": pa.int32()}))
        return pa.array(
            [
                split_into_parts(
                    normalize_text(text).translate(CASEFOLD_BYTE_MAP).split()
                )
                for text in texts.to_pylist()
            ],
            return_type,
        )

    parts = benchmark.select("item_id", F.inline(split_items(utf8_bytes()))).distinct()
    return materialize(parts.withColumn("part", F.monotonically_increasing_id()))


def _index_parts(
    batches: Iterator[pa.RecordBatch], searches: Mapping[int, SearchParams]
) -> Iterator[pa.RecordBatch]:
    """Yield each part's join keys and the prefilter slots of its q-grams."""
    for parts in batches:
        words = TokenizedTexts(parts["words"].to_pylist(), CASEFOLD_BYTE_MAP)
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        for params in map(searches.get, np.unique(lengths).tolist()):
            part_indices = np.flatnonzero(lengths == params.length)
            hash_matrix = hashes[
                words.bounds[part_indices, None] + np.arange(params.length)
            ]
            piece_keys = [
                _compute_piece_keys(row, params)[:: params.piece_words][
                    : params.edits + 1
                ]
                for row in hash_matrix
            ]
            keys = list(
                np.hstack([compute_lsh_keys(hash_matrix, params.tables), piece_keys])
            )
            slots = [
                _compute_qgram_slots(row, params.gram_words) for row in hash_matrix
            ]
            bits = np.full(len(part_indices), params.screen_bit).view(np.int64)
            yield pa.record_batch(
                {
                    "part": parts["part"].take(part_indices),
                    "keys": keys,
                    "slots": slots,
                    "bit": bits,
                }
            )


def _find_candidate_starts(
    words: TokenizedTexts, hit_positions: np.ndarray, params: SearchParams
) -> np.ndarray:
    """Return the word positions where a match could start, given the prefilter hits for this item length."""
    max_lost_qgrams = params.gram_words * params.edits
    min_hits = params.length - params.gram_words + 1 - max_lost_qgrams
    first_hits = hit_positions[: max(len(hit_positions) - min_hits + 1, 0)]
    last_hits = hit_positions[min_hits - 1 :]
    first_hits = first_hits[
        (last_hits - first_hits <= params.length + params.edits)
        & (words.owners[first_hits] == words.owners[last_hits])
    ]
    earliest_starts = np.maximum(
        first_hits - max_lost_qgrams, words.bounds[words.owners[first_hits]]
    )
    earliest_starts[1:] = np.maximum(earliest_starts[1:], first_hits[:-1] + 1)
    return ranges(earliest_starts, first_hits + 1 - earliest_starts)


def _iter_candidate_spans(
    words: TokenizedTexts, hashes: np.ndarray, starts: np.ndarray, params: SearchParams
) -> Iterator[tuple]:
    """Yield (text index, word offset, passage padded for edits, distinct keys) per span of consecutive windows."""
    is_boundary = (np.diff(starts) > 1) | (np.diff(words.owners[starts]) > 0)
    for run_starts in np.split(starts, np.flatnonzero(is_boundary) + 1):
        text_index = words.owners[run_starts[0]]
        text_start, text_stop = words.bounds[text_index : text_index + 2]
        for window_starts in np.split(
            run_starts, range(_WINDOWS_PER_SPAN, len(run_starts), _WINDOWS_PER_SPAN)
        ):
            positions = window_starts[:, None] + np.arange(params.length)
            keys = compute_lsh_keys(
                np.where(positions < text_stop, hashes.take(positions, mode="clip"), 0),
                params.tables,
            )
            start = max(window_starts[0] - params.edits, text_start)
            stop = min(positions[-1, -1] + 1 + params.edits, text_stop)
            keys = np.union1d(keys, _compute_piece_keys(hashes[start:stop], params))
            yield text_index, start - text_start, words.data[
                words.starts[start] : words.ends[stop - 1]
            ], keys


def _embed_windows(
    batches: Iterator[pa.RecordBatch],
    searches: Mapping[int, SearchParams],
    filled: Broadcast,
) -> Iterator[pa.RecordBatch]:
    prefilter = np.zeros(_PREFILTER_SLOTS, np.uint64)
    prefilter[filled.value[0]] = filled.value[1].view(np.uint64)
    for docs in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        words = TokenizedTexts(
            [normalize_text(text) for text in docs["text"].to_pylist()],
            CASEFOLD_BYTE_MAP,
        )
        hashes, spans = words.hashes(), []
        for gram_words in {params.gram_words for params in searches.values()}:
            bits = prefilter[_compute_qgram_slots(hashes, gram_words)]
            hit_positions = np.flatnonzero(bits)
            hit_positions = hit_positions[
                words.owners[hit_positions]
                == words.owners[hit_positions + gram_words - 1]
            ]
            bits = bits[hit_positions]
            for params in (
                params
                for params in searches.values()
                if params.gram_words == gram_words
            ):
                if (
                    starts := _find_candidate_starts(
                        words, hit_positions[bits & params.screen_bit > 0], params
                    )
                ).size:
                    spans += _iter_candidate_spans(words, hashes, starts, params)
        if spans:
            text_indices, offsets, passages, keys = map(list, zip(*spans))
            columns = [
                docs["row_key"].take(text_indices),
                pa.array(offsets, pa.int32()),
                pa.array(passages),
                pa.array(keys),
            ]
            yield pa.record_batch(
                columns, names=["row_key", "offset", "passage", "keys"]
            )


def find_closest_passage(item: list[bytes], text: list[bytes]) -> tuple[int, int, int]:
    """Return (word edit distance, start, stop) for the passage of ``text`` that is closest to ``item``."""
    word_ids = {word: word_id for word_id, word in enumerate(item)}
    encoded_text = np.array([word_ids.get(word, -1) for word in text])

    # Each DP cell packs two values as ``edits * edit_cost + start``, where ``start`` is the passage's word offset.
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    gap_costs = row * edit_cost
    for word in item:
        next_row = row + edit_cost
        np.minimum(
            next_row[1:],
            row[:-1] + edit_cost * (encoded_text != word_ids[word]),
            out=next_row[1:],
        )
        row = np.minimum.accumulate(next_row - gap_costs) + gap_costs
    stop = int(row.argmin())
    return *divmod(int(row[stop]), edit_cost), stop


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    @F.arrow_udf("edits int, start int, stop int")
    def find_closest_matches(items: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(items.to_pylist(), passages.to_pylist())
        return pa.array(
            [
                find_closest_passage(item.split(), passage.split())
                for item, passage in pairs
            ],
            _MATCH_TYPE,
        )

    return candidates.withColumn("match", find_closest_matches("words", "passage"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    part_words: int = 128,
) -> DataFrame:
    """Find the documents that contain a benchmark item with at most ``max_edit_share`` of its words edited.

    Case, Unicode forms, punctuation and spacing are ignored, and each kana or Han character counts as a
    word. Every match is found and verified, wherever its edits fall: ``recall`` only sets the number of LSH
    tables, and the piece keys catch the matches LSH misses. An item of more than ``part_words`` words is split
    into equal parts, and a match on any part is a leak. There is no minimum length: a one-word item matches
    every document that contains that word. Texts that are null or have no words match nothing.

    Returns one row per document and item id: ``doc_id``, ``row_key``, ``item_id``, and the ``edits``,
    ``item_words`` and word span [``start``, ``stop``) of the closest match, with ties broken by earliest position.
    Duplicate rows count once, null ids are reported as null, and other columns are ignored.
    """
    if not (0 <= max_edit_share <= 0.5 and 0 < recall < 1):
        raise ValueError(
            "the share of edits must be from 0 to 0.5, and the recall between 0 and 1"
        )
    parts = _split_benchmark_items(benchmark, part_words).withColumn(
        "allowed", F.floor(F.round(F.col("length") * max_edit_share, 6))
    )
    edit_limits = parts.select("length", "allowed").distinct().collect()
    params_by_length = {
        length: SearchParams(length, edits, tables_for_recall(length, edits, recall))
        for length, edits in edit_limits
    }

    index_schema = "part bigint, keys array<bigint>, slots array<bigint>, bit bigint"
    index = materialize(
        parts.select("part", "words").mapInArrow(
            partial(_index_parts, searches=params_by_length), index_schema
        )
    )
    prefilter_slots = (
        index.select(F.explode("slots").alias("slot"), "bit")
        .groupBy("slot")
        .agg(F.bit_or("bit"))
        .toArrow()
    )
    prefilter_slots = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in prefilter_slots.columns]
    )

    texts = docs.select(row_key().alias("row_key"), utf8_bytes().alias("text"))
    span_schema = "row_key struct<doc_id: bigint, text_hash: bigint>, offset int, passage binary, keys array<bigint>"
    spans = texts.mapInArrow(
        partial(_embed_windows, searches=params_by_length, filled=prefilter_slots),
        span_schema,
    )
    spans = materialize(spans.withColumn("stretch", F.monotonically_increasing_id()))

    join_key = F.explode("keys").alias("key")
    collisions = salted_lookup_join(
        spans.select("stretch", join_key), index.select("part", join_key), "key"
    )
    candidates = (
        collisions.select("stretch", "part")
        .distinct()
        .join(spans.drop("keys").hint("merge"), "stretch")
    )
    candidates = materialize(candidates)
    release_materialized(index, spans)

    verified = _verify_candidates(salted_lookup_join(candidates, parts, "part"))
    match_bounds = (
        (F.col("offset") + F.col(f"match.{bound}")).alias(bound)
        for bound in ("start", "stop")
    )
    exceeds_max_edits = (F.col("match.edits") > F.col("allowed")).alias("too_far")
    match = F.struct(
        exceeds_max_edits,
        "match.edits",
        *match_bounds,
        F.col("length").alias("item_words"),
    )
    best_matches = (
        verified.groupBy("row_key", "item_id")
        .agg(F.min(match).alias("best"))
        .filter(~F.col("best.too_far"))
    )
    return best_matches.select("row_key.doc_id", "row_key", "item_id", "best.*").drop(
        "too_far"
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return drop_by_row_key(
        docs, materialize(find_leaks(docs, benchmark, max_edit_share, recall))
    )
