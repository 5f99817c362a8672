"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

A window is a fixed number of consecutive words. Three corpus-wide aggregations, from coarsest to finest,
identify the duplicate windows:

1. Whole texts. Exact duplicates are treated as one text in later stages, and all their windows are removed.
2. High-level symbols of the recompressed texts. Equal windows have the same anchor symbol, so an anchor
   that occurs once proves all its windows unique. One row covers about half a window's length.
3. Windows with a shared anchor, and the few without an anchor, are verified by 128-bit digests.

Each aggregation only looks for values that occur once. A passage in a million documents is therefore reduced
to one row per task, and is never joined back to its occurrences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from quayside.llm.corpus import utf8_bytes
from quayside.llm.recompression import find_window_anchors
from quayside.llm.words import (
    VERBATIM_BYTE_MAP,
    TokenizedTexts,
    iter_chunk_slices,
    ranges,
)
from quayside.session import register_pickle_by_value
from quayside.sources.scratch import materialize

register_pickle_by_value(__name__)

_TEXT_KEY_COLUMNS = ["owner", "text_hash"]
_ANCHOR_SCHEMA = "symbol bigint, start int, stop int, owner bigint, text_hash bigint"
_WINDOW_SCHEMA = "high bigint, low bigint, start int, number bigint"
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>"
_MAX_WORD_OFFSET = 2**31 - 1


def _window_start_mask(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return a mask of the words that start a full window within their text."""
    return np.arange(len(words)) + window <= words.bounds[words.owners + 1]


def _to_text_offsets(words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
    return (starts - words.bounds[words.owners[starts]]).astype(np.int32)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["text"])
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per span of consecutive windows that share an anchor."""
    for batch in _split_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), VERBATIM_BYTE_MAP)
        if len(words) >= window:
            symbol_hashes, anchors = find_window_anchors(
                words.hashes(), window, anchor_words
            )
            anchors[~_window_start_mask(words, window)] = -1
            run_bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
            anchored_runs = np.flatnonzero(anchors[run_bounds[:-1]] >= 0)
            starts, lengths = run_bounds[anchored_runs], np.diff(run_bounds)[
                anchored_runs
            ].astype(np.int32)
            offsets = _to_text_offsets(words, starts)
            text_keys = {
                name: batch[name].take(words.owners[starts])
                for name in _TEXT_KEY_COLUMNS
            }
            symbols = symbol_hashes[anchors[starts]].view(np.int64)
            yield pa.record_batch(
                {
                    "symbol": symbols,
                    "start": offsets,
                    "stop": offsets + lengths,
                    **text_keys,
                }
            )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit the digest and position of each window that is not yet known to be unique."""
    for batch in _split_batches(batches):
        words = TokenizedTexts(
            [b" ".join(text.split()) for text in batch["text"].to_pylist()],
            VERBATIM_BYTE_MAP,
        )
        candidate_mask, unique_spans = (
            _window_start_mask(words, window),
            batch["unique"].flatten(),
        )
        text_starts = np.repeat(
            words.bounds[:-1], batch["unique"].value_lengths().fill_null(0).to_numpy()
        )
        start, stop = (
            unique_spans.field(name).to_numpy() for name in ("start", "stop")
        )
        candidate_mask[ranges(text_starts + start, stop - start)] = False
        starts = np.flatnonzero(candidate_mask)
        spans = map(
            slice,
            words.starts[starts].tolist(),
            words.ends[starts + window - 1].tolist(),
        )
        digest_halves = np.frombuffer(
            b"".join(xxh3_128_digest(words.data[span]) for span in spans), "<i8"
        )
        positions = {
            "start": _to_text_offsets(words, starts),
            "number": batch["number"].take(words.owners[starts]),
        }
        yield pa.record_batch(
            {"high": digest_halves[::2], "low": digest_halves[1::2], **positions}
        )


def _find_unique_anchor_spans(anchors: DataFrame) -> DataFrame:
    """Return each text's window spans whose anchor occurs only once, ignoring exact duplicates of that text."""
    is_unique = (F.min("text_hash") == F.max("text_hash")) & (
        F.min("start") == F.max("start")
    )
    min_aggs = (
        F.min(column).alias(column) for column in (*_TEXT_KEY_COLUMNS, "start", "stop")
    )
    unique_anchors = (
        anchors.groupBy("symbol")
        .agg(is_unique.alias("alone"), *min_aggs)
        .where("alone")
    )
    return unique_anchors.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("unique")
    )


def _find_unique_windows(windows: DataFrame) -> DataFrame:
    """Return the start offsets of the windows whose digest occurs once, grouped by text ``number``."""
    digest_counts = windows.groupBy("high", "low").agg(
        F.count("*"), F.min("number"), F.min("start")
    )
    unique_windows = digest_counts.toDF(
        "high", "low", "places", "number", "start"
    ).where(F.col("places") == 1)
    return unique_windows.groupBy("number").agg(
        F.collect_list("start").alias("verified")
    )


def _repeated_window_spans() -> Column:
    """Return the spans not covered by the ``unique`` spans or the ``verified`` windows."""
    verified_spans = F.transform(
        "verified",
        lambda start: F.struct(start.alias("start"), (start + 1).alias("stop")),
    )
    unique_spans = F.sort_array(
        F.flatten(F.array_compact(F.array("unique", verified_spans)))
    )
    starts = F.array_prepend(unique_spans["stop"], 0)
    stops = F.array_append(unique_spans["start"], _MAX_WORD_OFFSET)
    gaps = F.zip_with(starts, stops, lambda start, stop: F.array(start, stop))
    return F.filter(gaps, lambda gap: gap[0] < gap[1])


def _remove_spans(text: bytes, repeated_spans: list[list[int]], window: int) -> tuple:
    """Remove the words covered by the given window spans from a text."""
    words = text.split()
    kept_words = []
    removed_spans = []
    cursor = 0
    for start, stop in repeated_spans:
        if start + window > len(words):
            break
        kept_words += words[cursor:start]
        merged_start = (
            removed_spans.pop()[0] if removed_spans and start <= cursor else start
        )
        cursor = min(stop - 1 + window, len(words))
        removed_spans.append((merged_start, cursor))
    kept_words += words[cursor:]
    return (
        b" ".join(kept_words).decode(errors="replace"),
        len(words),
        len(words) - len(kept_words),
        removed_spans,
    )


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, anchor_words: int = 6
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within a text or across texts.

    Words are split on ASCII whitespace and compared verbatim. All occurrences are removed, including the
    first, and duplicates are detected on the original input. ``anchor_words``, the minimum anchor length,
    affects only performance: short anchors are shared by chance, and long ones fit in few windows.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words, joined by spaces), ``n_words``,
    ``n_removed`` and ``removed``, the removed spans as word offsets. A null, empty or short text has no
    windows, so nothing is removed from it. Repeated rows count as duplicates. IDs, null or not, do not affect
    deduplication, and other columns are ignored. Task memory scales only with the longest text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    owner = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("owner")
    texts = docs.select(
        "doc_id",
        utf8_bytes().alias("text"),
        owner,
        F.xxhash64(utf8_bytes()).alias("text_hash"),
    )
    distinct_texts = texts.groupBy(F.sha2("text", 256).alias("digest"))
    distinct_texts = distinct_texts.agg(
        *(F.min(name).alias(name) for name in _TEXT_KEY_COLUMNS),
        F.count("*").alias("copies")
    ).drop("digest")

    anchors = texts.mapInArrow(
        partial(_extract_anchors, window=window, anchor_words=anchor_words),
        _ANCHOR_SCHEMA,
    )
    distinct_texts = distinct_texts.join(
        _find_unique_anchor_spans(anchors).hint("merge"), _TEXT_KEY_COLUMNS, "left"
    )
    distinct_texts = materialize(
        distinct_texts.withColumn("number", F.monotonically_increasing_id())
    )

    # Both joins with `texts` use the same columns and join key, so they share one shuffle.
    windows = texts.join(distinct_texts.hint("merge"), _TEXT_KEY_COLUMNS).mapInArrow(
        partial(_hash_windows, window=window), _WINDOW_SCHEMA
    )
    verified_windows = _find_unique_windows(windows).join(
        distinct_texts.select("number", *_TEXT_KEY_COLUMNS).hint("merge"), "number"
    )
    unique_spans = distinct_texts.where(F.col("copies") == 1).join(
        verified_windows.hint("merge"), _TEXT_KEY_COLUMNS, "left"
    )
    removal_type = to_arrow_type(StructType.fromDDL(_REMOVAL_SCHEMA))

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(text_array: pa.Array, spans_array: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_spans(text.as_py(), spans.as_py(), window)
                for text, spans in zip(text_array, spans_array)
            ),
            removal_type,
        )

    texts_with_spans = texts.join(unique_spans.hint("merge"), _TEXT_KEY_COLUMNS, "left")
    return texts_with_spans.select(
        "doc_id", remove_spans_udf("text", _repeated_window_spans()).alias("cut")
    ).select("doc_id", "cut.*")
