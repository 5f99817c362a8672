"""Recompress word sequences into symbols that identical passages share, regardless of position.

Each round replaces every run of one symbol with a new symbol, then does the same for every pair of a "left"
and a "right" symbol (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).
A symbol's name and its side in each round are content hashes, so names are globally consistent: all tasks
of a job agree on them without exchanging a dictionary.

Near its boundaries, a passage is parsed differently depending on the surrounding text. Each symbol therefore
records its context: the span of words that determined it. Wherever those words occur, so does the symbol.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quayside.llm.words import combine_hashes, ranges, mix64
from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# On average, each round reduces the symbol count to three quarters.
_GROWTH_PER_ROUND = 4 / 3


class Symbols(NamedTuple):
    """Parallel arrays of symbol names, word spans and context spans. Spans are half-open intervals."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    context_start: np.ndarray
    context_stop: np.ndarray

    def at(self, index: np.ndarray) -> "Symbols":
        return Symbols(*(field[index] for field in self))


def _extend_contexts(
    symbols: Symbols,
    indices: np.ndarray | slice,
    previous: Symbols,
    previous_indices: np.ndarray,
) -> None:
    """Extend the contexts at ``indices`` in place to cover those of the given symbols from the previous step."""
    symbols.context_start[indices] = np.minimum(
        symbols.context_start[indices],
        previous.context_start.take(previous_indices, mode="clip"),
    )
    symbols.context_stop[indices] = np.maximum(
        symbols.context_stop[indices],
        previous.context_stop.take(previous_indices, mode="clip"),
    )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Replace each run of two or more identical symbols with a single symbol."""
    first_indices = np.flatnonzero(
        np.append(True, symbols.name[1:] != symbols.name[:-1])
    )
    last_indices = np.append(first_indices[1:], len(symbols.name)) - 1
    runs = symbols.at(first_indices)._replace(stop=symbols.stop[last_indices])
    long_runs = np.flatnonzero(last_indices > first_indices)
    run_lengths = last_indices[long_runs] - first_indices[long_runs] + 1
    runs.name[long_runs] = combine_hashes(run_lengths, runs.name[long_runs])
    member_indices = ranges(first_indices[long_runs], run_lengths)
    np.minimum.at(
        runs.context_start,
        np.repeat(long_runs, run_lengths),
        symbols.context_start[member_indices],
    )
    np.maximum.at(
        runs.context_stop,
        np.repeat(long_runs, run_lengths),
        symbols.context_stop[member_indices],
    )

    # The adjacent word usually determines a run's boundary. If not, include the adjacent symbol's context.
    ambiguous = np.flatnonzero(words[runs.start - 1] == words[runs.stop - 1])
    _extend_contexts(runs, ambiguous, symbols, first_indices[ambiguous] - 1)
    ambiguous = np.flatnonzero(words.take(runs.stop, mode="clip") == words[runs.start])
    _extend_contexts(runs, ambiguous, symbols, last_indices[ambiguous] + 1)
    return runs


def _compress_pairs(symbols: Symbols, round_number: int) -> Symbols:
    """Merge each adjacent left-right pair of symbols into a single symbol."""
    is_left = mix64(symbols.name + round_number).view(np.int64) < 0
    is_pair_start = is_left & np.append(~is_left[1:], False)
    first_indices = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    pairs = symbols.at(first_indices)
    merged = np.flatnonzero(is_pair_start[first_indices])
    pairs.name[merged] = combine_hashes(
        pairs.name[merged], symbols.name[first_indices[merged] + 1]
    )
    pairs.stop[merged] = symbols.stop[first_indices[merged] + 1]
    _extend_contexts(
        pairs, slice(None), symbols, first_indices + 2 * is_left[first_indices] - 1
    )
    return pairs


def recompress(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Recompress a non-empty sequence of word hashes, yielding the symbols after each round.

    Contexts include the adjacent words, so any symbol that depends on the start or end of the sequence has
    a context that extends out of bounds.
    """
    positions = np.arange(len(words))
    symbols = Symbols(words, positions, positions + 1, positions - 1, positions + 2)
    for round_number in range(rounds):
        symbols = _compress_pairs(_compress_runs(symbols, words), round_number)
        yield symbols


def find_window_anchors(
    words: np.ndarray, window: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select an anchor for each sliding window: a symbol that all identical windows have at the same offset.

    An anchor spans at least ``min_words`` words, and its context lies entirely within the window. The
    narrowest context is preferred because it fits the most windows. Returns the symbol names and, for each
    window, the index of its anchor, or -1 if it has none.
    """
    candidates_by_round = []
    for symbols in recompress(
        words, 1 + math.ceil(math.log(window, _GROWTH_PER_ROUND))
    ):
        fits_window = symbols.context_stop - symbols.context_start <= window
        candidates_by_round.append(
            symbols.at(
                np.flatnonzero(
                    fits_window & (symbols.stop - symbols.start >= min_words)
                )
            )
        )
    candidates = Symbols(*map(np.concatenate, zip(*candidates_by_round)))
    window_counts = window + 1 - (candidates.context_stop - candidates.context_start)
    order = np.lexsort((candidates.start, candidates.name, window_counts))
    candidates = candidates.at(order)
    window_counts = window_counts[order]
    window_starts = ranges(candidates.context_stop - window, window_counts)
    ranks = np.repeat(np.arange(len(order)), window_counts)
    anchors = np.full(len(words), -1)
    np.maximum.at(anchors, window_starts[window_starts >= 0], ranks[window_starts >= 0])
    return candidates.name, anchors
