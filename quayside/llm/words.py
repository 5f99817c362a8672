"""Tokenize Arrow batches of texts into flat NumPy arrays for vectorized processing within a task."""

import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SPACE = ord(" ")

# Byte translation tables that map every separator to a space. VERBATIM_BYTE_MAP splits on ASCII whitespace.
# CASEFOLD_BYTE_MAP splits on every non-alphanumeric ASCII character and lowercases A to Z.
VERBATIM_BYTE_MAP = bytes(
    _SPACE if chr(byte) in string.whitespace else byte for byte in range(256)
)
CASEFOLD_BYTE_MAP = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

# Non-ASCII punctuation and invisible characters, and the scripts written without spaces (kana and Han).
_PUNCTUATION = r"\x80-\xbf\u2000-\u206f\u3000-\u303f\ufeff"
_UNSPACED_SCRIPTS = r"\u3040-\u30ff\u3400-\u9fff"
_RESPACE_PATTERN = re.compile(f"[{_PUNCTUATION}{_UNSPACED_SCRIPTS}]")

# Process texts in chunks of this size so that each pass's arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


def _respace(found: re.Match) -> str:
    category = unicodedata.category(found[0])
    return "" if category == "Cf" else f" {found[0]} " if category[0] in "LN" else " "


def normalize_text(text: bytes) -> bytes:
    """Normalize case, Unicode forms and punctuation in non-ASCII text, complementing ``CASEFOLD_BYTE_MAP``.

    Invisible characters such as soft hyphens are removed, and each kana or Han character becomes a word.
    """
    if text.isascii():
        return text
    return _RESPACE_PATTERN.sub(
        _respace,
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold(),
    ).encode()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values bijectively, using the constants of the SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(first.view(np.uint64) * 0x9E3779B97F4A7C15 + second.view(np.uint64))


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given start values and element counts."""
    return np.repeat(starts - step * (np.cumsum(counts) - counts), counts) + np.arange(
        0, step * counts.sum(), step
    )


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a column of non-null texts into slices of bounded size. An oversized text ends its slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _CHUNK_BYTES, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` contains the words
    from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], byte_map: bytes) -> None:
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(byte_map)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return self._hashes(self.starts, self.ends)

    def stem_hashes(self, indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes of the selected words. Shorter words are hashed whole and match no stem."""
        starts = self.starts[indices]
        ends = self.ends[indices]
        return self._hashes(starts, np.minimum(ends, starts + length)) + (
            ends - starts >= length
        )

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        block_counts = (ends - starts + 7) >> 3
        block_offsets = ranges(starts, block_counts, step=8)
        remaining_bytes = np.repeat(ends, block_counts) - block_offsets
        blocks = uint64_view[block_offsets] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)
        return np.add.reduceat(
            combine_hashes(remaining_bytes, blocks),
            np.cumsum(block_counts) - block_counts,
        )
