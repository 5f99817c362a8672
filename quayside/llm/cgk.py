"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step
emits the current word and advances if a random bit, determined by the step and the word, is set. After an edit,
two walks diverge until they resynchronize, so a small edit distance maps to a small Hamming distance.
Sampling a few steps of the walk therefore gives a hash under which similar sequences often collide.
"""

import math
from functools import cache

import numpy as np

from quayside.llm.words import combine_hashes, mix64
from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A walk takes two steps per word on average. One step is sampled from each third of the walk.
_STEPS_PER_WORD = 2
_SAMPLED_STEPS = 3

_TRIAL_TEXTS = 64
_TRIAL_TABLES = 512
_MAX_CELLS_PER_BATCH = 1 << 16


def compute_lsh_keys(windows: np.ndarray, num_tables: int) -> np.ndarray:
    """Compute one LSH key per hash table for each row of word hashes. Short rows must be zero-padded.

    Each table has its own random walk and sampled steps, seeded only by the table index and the row length.
    """
    num_rows, length = windows.shape
    if num_rows > (batch_size := max(_MAX_CELLS_PER_BATCH // num_tables, 1)):
        return np.vstack(
            [
                compute_lsh_keys(windows[start : start + batch_size], num_tables)
                for start in range(0, num_rows, batch_size)
            ]
        )
    num_steps = _STEPS_PER_WORD * length
    table_salts = combine_hashes(np.full(num_tables, length), np.arange(num_tables)) | 1
    step_salts = mix64(np.arange(1, num_steps + 1)) | 1
    sampled_steps = [
        (i * num_steps + mix64(table_salts + i) % num_steps) // _SAMPLED_STEPS
        for i in range(_SAMPLED_STEPS)
    ]

    padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(num_rows) * (length + 1), (num_tables, 1))
    keys = np.repeat(table_salts[:, None], num_rows, axis=1)
    sample_mask = np.zeros((num_steps, num_tables), bool)
    sample_mask[sampled_steps, np.arange(num_tables)] = True
    for step in range(num_steps):
        current_words = padded.take(positions)
        keys[sample_mask[step]] += current_words[sample_mask[step]] * step_salts[step]
        positions += (current_words * (table_salts * step_salts[step])[:, None]).view(
            np.int64
        ) < 0
    return keys.T.view(np.int64)


def _apply_random_edits(
    words: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random edits to ``words``, then truncate or pad with random words to the original length."""
    result = words.tolist()
    for edit_type in rng.integers(3, size=edits).tolist():
        position = rng.integers(len(result))
        replacement = [int(rng.integers(1, 2**63))]
        result[position : position + (edit_type > 0)] = (
            replacement if edit_type < 2 else []
        )
    return np.array(
        [*result, *rng.integers(1, 2**63, edits).tolist()][: len(words)], np.uint64
    )


@cache
def tables_for_recall(length: int, edits: int, recall: float) -> int:
    """Estimate the number of hash tables needed to reach ``recall`` on windows with ``edits`` random edits.

    The embedding's theoretical bounds are far too loose for short sequences, so the collision probability is
    estimated from seeded trials. Exact duplicates collide in every table.
    """
    if edits == 0:
        return 1
    rng = np.random.default_rng([length, edits])
    originals = rng.integers(1, 2**63, (_TRIAL_TEXTS, length), np.uint64)
    edited = np.stack([_apply_random_edits(words, edits, rng) for words in originals])
    collisions = (
        compute_lsh_keys(originals, _TRIAL_TABLES)
        == compute_lsh_keys(edited, _TRIAL_TABLES)
    ).sum(axis=1)
    miss_probs = 1 - (collisions + 0.5) / (_TRIAL_TABLES + 1)
    max_tables = math.ceil(math.log(1 - recall) / math.log(miss_probs.max()))
    return next(
        (n for n in range(1, max_tables) if (miss_probs**n).mean() <= 1 - recall),
        max_tables,
    )
