"""A document classifier trained on a bounded sample of labelled documents.

Each aspect, such as quality or civility, gets its own additive logistic model over surface features of the
text and word-level label statistics from the sample. Rare and unseen words back off to other words with the
same prefix, so inflected forms share their statistics. Texts are never truncated.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import utf8_bytes
from quayside.llm.words import (
    CASEFOLD_BYTE_MAP,
    TokenizedTexts,
    iter_chunk_slices,
    normalize_text,
)
from quayside.session import register_pickle_by_value
from quayside.sources.scratch import materialize, release_materialized

register_pickle_by_value(__name__)

# Character classes whose frequencies are used as features. A character belongs to the first class that contains it.
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, ".,", "\n", string.punctuation)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)

_STEM_BYTES = (4, 6, 8)
_MIN_DOCUMENTS_PER_WORD = 3
_SMOOTHING_PSEUDOCOUNT = 4
_MAX_RATE = 0.99
_LIFT_THRESHOLD = 0.5
_NUM_WORST_WORDS = 4
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 30


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts([normalize_text(text) for text in texts], CASEFOLD_BYTE_MAP)


def _build_vocabulary(
    words: TokenizedTexts, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, and the text index and vocabulary index of each distinct (text, word) pair.

    The vocabulary has one row of ids per distinct word, ordered from its shortest stem to the full word.
    """
    unique_hashes, vocab_indices = np.unique(hashes, return_inverse=True)
    example_positions = np.empty(len(unique_hashes), np.int64)
    example_positions[vocab_indices] = np.arange(len(words))
    ids = np.column_stack(
        [
            *(words.stem_hashes(example_positions, length) for length in _STEM_BYTES),
            unique_hashes,
        ]
    )
    pair_keys = np.sort(words.owners * len(unique_hashes) + vocab_indices)
    return ids.view(np.int64), *np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(unique_hashes)
    )


def _score_worst_words(
    text_indices: np.ndarray, lifts: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's largest word lifts in the log-odds of a bad label, padded with ``_LIFT_THRESHOLD``."""
    selected = np.flatnonzero(lifts > _LIFT_THRESHOLD)
    selected = selected[np.lexsort((-lifts[selected], text_indices[selected]))]
    ranks = np.arange(len(selected)) - np.searchsorted(
        text_indices[selected], text_indices[selected]
    )
    selected = selected[ranks < _NUM_WORST_WORDS]
    ranks = ranks[ranks < _NUM_WORST_WORDS]
    top_lifts = np.full((n_texts, _NUM_WORST_WORDS), _LIFT_THRESHOLD)
    top_lifts[text_indices[selected], ranks] = lifts[selected]
    return top_lifts


class Lexicon(NamedTuple):
    """Counts of bad and good documents per aspect for each word and stem, sorted by id."""

    ids: np.ndarray
    counts: np.ndarray
    bad_share: np.ndarray

    def _counts_of(self, ids: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self.ids, ids)
        is_known = np.append(self.ids, -1)[positions] == ids
        counts = np.zeros(ids.shape + self.counts.shape[1:], self.counts.dtype)
        counts[is_known] = self.counts[positions[is_known]]
        return counts

    def _lifts(self, counts: np.ndarray) -> np.ndarray:
        """Compute each word's lift in the log-odds of a bad label from its stem and full-word counts.

        Smoothing is hierarchical: a word's rate is shrunk towards that of the other words with its longest stem,
        and so on up to the sample's base rate. A frequent word's own counts therefore outweigh its stems'.
        """
        bad_counts, total_counts = counts[..., 0], counts[..., 0] + counts[..., 1]
        has_support = total_counts >= _MIN_DOCUMENTS_PER_WORD
        bad_counts, total_counts = (
            np.maximum(-np.diff(count * has_support, axis=1, append=0), 0)
            for count in (bad_counts, total_counts)
        )
        rate = self.bad_share
        for level in range(counts.shape[1]):
            rate = (bad_counts[:, level] + _SMOOTHING_PSEUDOCOUNT * rate) / (
                total_counts[:, level] + _SMOOTHING_PSEUDOCOUNT
            )
        return _logit(np.minimum(rate, _MAX_RATE)) - _logit(self.bad_share)

    def features(
        self, texts: list[bytes], one_hot_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one feature row per text. A training text's own labels are left out of the word counts."""
        words = _tokenize(texts)
        hashes = words.hashes()
        n_words = np.maximum(np.diff(words.bounds), 1)
        ids, text_indices, vocab_indices = _build_vocabulary(words, hashes)

        def sum_per_text(
            text_indices: np.ndarray, values: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(text_indices, values, len(texts))

        repeats_previous = (hashes[1:] == hashes[:-1]) & (np.diff(words.owners) == 0)
        sums = (
            sum_per_text(words.owners, words.ends - words.starts),
            sum_per_text(words.owners[1:], repeats_previous),
            sum_per_text(text_indices),
        )
        encoded_texts = [text.translate(_BYTE_TO_CHAR_CLASS) for text in texts]
        char_class_ratios = [
            [
                encoded.count(class_id) / max(len(encoded), 1)
                for class_id in range(len(_CHAR_CLASSES))
            ]
            for encoded in encoded_texts
        ]
        columns = [
            np.log(n_words),
            *(value / n_words for value in sums),
            np.sqrt(char_class_ratios),
        ]

        counts = self._counts_of(ids)
        if one_hot_labels is None:
            lifts = self._lifts(counts)[vocab_indices]
        else:
            lifts = self._lifts(
                counts[vocab_indices] - one_hot_labels[text_indices, None]
            )
        return np.column_stack(
            [
                *columns,
                *(
                    _score_worst_words(text_indices, lift, len(texts))
                    for lift in lifts.T
                ),
            ]
        )


def _build_design_matrix(
    features: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> np.ndarray:
    """Build an intercept plus a piecewise-linear basis for each standardised feature, with knots at -1 and 1."""
    z_scores = np.clip((features - mean) / std, -6, 6)
    return np.column_stack(
        [
            np.ones(len(z_scores)),
            z_scores,
            np.maximum(z_scores - 1, 0),
            np.maximum(-z_scores - 1, 0),
        ]
    )


def _fit_logistic(
    design: np.ndarray, is_good: np.ndarray, prior_log_odds: float
) -> np.ndarray:
    """Fit a ridge logistic regression with the prior as an offset. Weights are zero unless both classes occur."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS if 0 < is_good.sum() < len(is_good) else 0):
        probability = (1 + np.tanh((design @ weights + prior_log_odds) / 2)) / 2
        hessian = (
            design.T * (probability * (1 - probability))
        ) @ design + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (is_good - probability) - _RIDGE_PENALTY * weights
        )
        weights += step / max(np.linalg.norm(step), 1)
    return weights


class Classifier(NamedTuple):
    """A fitted classifier. Its size is bounded by the number of words in its lexicon."""

    aspects: tuple[str, ...]
    lexicon: Lexicon
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def prior_log_odds(self, aspect: str) -> float:
        """Return the log-odds of a good document in the labelled sample."""
        return -float(_logit(self.lexicon.bad_share[self.aspects.index(aspect)]))

    def evidence(self, text_bytes: Column) -> Column:
        """Return a struct column with the text's log-likelihood ratio of good to bad for each aspect."""

        @F.arrow_udf(", ".join(f"`{aspect}` double" for aspect in self.aspects))
        def score_texts(texts: pa.Array) -> pa.Array:
            features = np.vstack(
                [
                    self.lexicon.features(texts[chunk].to_pylist())
                    for chunk in iter_chunk_slices(texts)
                ]
            )
            log_ratios = np.einsum(
                "tf,fa->at",
                _build_design_matrix(features, self.centre, self.spread),
                self.weights,
            )
            return pa.StructArray.from_arrays(list(log_ratios), self.aspects)

        return score_texts(text_bytes)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, aspects: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` texts, with each aspect's label one-hot encoded as (bad, good) in ``votes``."""
    matched_labels = labels.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    indicators = (
        F.every(aspect).eqNullSafe(is_good).cast("int")
        for aspect in aspects
        for is_good in (False, True)
    )
    encoded_labels = matched_labels.groupBy("doc_id").agg(
        F.array(*indicators).alias("votes")
    )
    sampled_labels = F.broadcast(
        encoded_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )
    texts = docs.select("doc_id", utf8_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "votes").agg(F.max("text").alias("text"))
    )


def _lists_to_ndarray(lists: pa.Array | pa.ChunkedArray, *row_shape: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), *row_shape)


def _chi_square(counts: Column, bad_share: np.ndarray) -> Column:
    """Return the chi-square statistic of a word's observed versus expected bad documents, summed over aspects."""
    terms = []
    for aspect_index, base_rate in enumerate(bad_share.tolist()):
        bad_count = counts[2 * aspect_index]
        total_count = counts[2 * aspect_index] + counts[2 * aspect_index + 1]
        terms.append(
            (bad_count - total_count * base_rate) ** 2
            / (F.greatest(total_count, F.lit(1)) * base_rate * (1 - base_rate))
        )
    return sum(terms)


def _build_lexicon(sample: DataFrame, n_aspects: int, max_words: int | None) -> Lexicon:
    @F.arrow_udf("array<bigint>")
    def extract_word_ids(texts: pa.Array) -> pa.Array:
        id_arrays = []
        for words in (
            _tokenize(texts[chunk].to_pylist()) for chunk in iter_chunk_slices(texts)
        ):
            ids, text_indices, vocab_indices = _build_vocabulary(words, words.hashes())
            offsets = (
                np.searchsorted(text_indices, np.arange(len(words.bounds)))
                * ids.shape[1]
            )
            id_arrays.append(
                pa.ListArray.from_arrays(offsets, ids[vocab_indices].ravel())
            )
        return pa.concat_arrays(id_arrays)

    counts = F.array(
        *(F.count_if(F.col("votes")[index] == 1) for index in range(2 * n_aspects))
    ).alias("counts")
    words = sample.select(
        "votes", F.explode(F.array_distinct(extract_word_ids("text"))).alias("id")
    ).groupBy("id")
    words = words.agg(counts, F.count("*").alias("documents")).filter(
        F.col("documents") >= _MIN_DOCUMENTS_PER_WORD
    )
    totals = np.reshape(sample.agg(counts).first()[0], (n_aspects, 2))
    bad_share = (totals[:, 0] + 0.5) / (totals.sum(axis=1) + 1)
    if max_words is not None:
        chi_square = _chi_square(F.col("counts"), bad_share)
        words = words.orderBy(chi_square.desc(), F.desc("documents"), "id").limit(
            max_words
        )
    words = words.select("id", "counts").toArrow().sort_by("id")
    return Lexicon(
        words["id"].to_numpy(),
        _lists_to_ndarray(words["counts"], n_aspects, 2).astype(np.int32),
        bad_share,
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    aspects: Sequence[str],
    max_rows: int = 20_000,
    max_words: int | None = None,
) -> Classifier:
    """Fit a classifier on at most ``max_rows`` labelled documents, sampled by the hash of their id.

    ``labels`` has ``doc_id`` and one boolean column per aspect that is true for a good document. Null labels
    are ignored, and conflicting labels resolve to bad. The lexicon holds every word and stem that occurs in at
    least three sampled documents, limited to the top ``max_words`` by chi-square score if that is given. An
    aspect without examples of both classes gets a log-likelihood ratio of zero.
    """
    sample = _sample_labelled_docs(docs, labels, aspects, max_rows)
    lexicon = _build_lexicon(sample, len(aspects), max_words)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, label_lists: pa.Array) -> pa.Array:
        one_hot_labels = _lists_to_ndarray(label_lists, len(aspects), 2)
        rows = (
            row
            for chunk in iter_chunk_slices(texts)
            for row in lexicon.features(texts[chunk].to_pylist(), one_hot_labels[chunk])
        )
        return pa.array(rows, pa.list_(pa.float64()))

    training_table = (
        sample.select(
            "doc_id", "votes", extract_features("text", "votes").alias("features")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    release_materialized(sample)
    empty_text_features = lexicon.features([b""])
    features = _lists_to_ndarray(training_table["features"], empty_text_features.size)
    one_hot_labels = _lists_to_ndarray(training_table["votes"], len(aspects), 2)
    scaling_features = features if len(features) else empty_text_features
    mean = scaling_features.mean(axis=0)
    std = np.maximum(scaling_features.std(axis=0), 0.01)
    design = _build_design_matrix(features, mean, std)
    weights = [
        _fit_logistic(
            design[aspect_labels.any(axis=1)],
            aspect_labels[aspect_labels.any(axis=1), 1],
            -_logit(bad_share),
        )
        for aspect_labels, bad_share in zip(
            one_hot_labels.swapaxes(0, 1), lexicon.bad_share
        )
    ]
    return Classifier(tuple(aspects), lexicon, mean, std, np.column_stack(weights))
