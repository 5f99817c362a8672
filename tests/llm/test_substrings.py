import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quayside.llm.jobs import repeated_passages
from quayside.llm.recompression import recompress, find_window_anchors
from quayside.llm.substrings import remove_repeated_substrings
from quayside.llm.words import VERBATIM_BYTE_MAP, TokenizedTexts, mix64
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    run_reference_sql,
    documents,
    generate_text,
    split,
)
from tests.support import assert_tables_equal, physical_plan


def brute_force(rows, window):
    texts = [tuple(split(text)) for _, text in rows]
    window_counts = Counter(
        words[start : start + window]
        for words in texts
        for start in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, texts):
        repeated_starts = [
            start
            for start in range(len(words))
            if window_counts[words[start : start + window]] > 1
        ]
        removed_positions = {
            i for start in repeated_starts for i in range(start, start + window)
        }
        yield doc_id, " ".join(
            w for i, w in enumerate(words) if i not in removed_positions
        ), len(words), len(removed_positions)


def generate_repetitive_sequence(seed, vocab_size, min_length):
    """Generate token IDs containing runs, periodic patterns and copies of earlier spans."""
    rng, words = random.Random(seed), []
    while len(words) < min_length:
        start = rng.randrange(len(words) + 1)
        pattern = rng.choices(range(vocab_size), k=rng.randint(1, 4))
        random_words = rng.choices(range(vocab_size), k=rng.randint(1, 40))
        words += rng.choice(
            [
                random_words,
                random_words,
                pattern * rng.randint(2, 30),
                words[start : start + rng.randint(5, 60)],
            ]
        )
    return words


def test_word_hashes_are_deterministic_and_distinct():
    words = [
        b"a",
        b"\x00a",
        b"a\x00",
        b"abcdefgh",
        b"abcdefghi",
        b"abcdefgh12345678",
        b"12345678abcdefgh",
    ]
    hashes = (
        TokenizedTexts([b" ".join(words), b"", b"\t".join(words)], VERBATIM_BYTE_MAP)
        .hashes()
        .tolist()
    )
    assert hashes[:7] == hashes[7:] and len(set(hashes)) == 7


def test_symbol_expands_to_same_words_in_every_text():
    expansions_by_symbol = defaultdict(set)
    for words in (generate_repetitive_sequence(seed, 3, 500) for seed in range(5)):
        for level in recompress(mix64(np.array(words) + 1), 10):
            assert (
                level.start[0] == 0
                and (level.start[1:] == level.stop[:-1]).all()
                and level.stop[-1] == len(words)
            )
            for symbol, start, stop in zip(level.name, level.start, level.stop):
                expansions_by_symbol[symbol].add(tuple(words[start:stop]))
        assert len(level.name) < len(words) / 10
    assert all(len(expansions) == 1 for expansions in expansions_by_symbol.values())


@pytest.mark.parametrize("vocabulary", [2, 3, 10, 1000])
@pytest.mark.parametrize("window, min_words", [(35, 6), (12, 2), (60, 12)])
def test_equal_windows_share_anchor_regardless_of_context(
    vocabulary, window, min_words
):
    sequence = generate_repetitive_sequence(window, vocabulary, 6000)
    symbols_by_window = defaultdict(set)
    for words in (
        sequence,
        *(sequence[start : start + window] for start in range(0, 5000, 50)),
    ):
        symbols, anchors = find_window_anchors(
            mix64(np.array(words) + 1), window, min_words
        )
        for start, anchor in enumerate(anchors[: len(words) - window + 1]):
            symbols_by_window[tuple(words[start : start + window])].add(
                symbols[anchor] if anchor >= 0 else None
            )
    assert all(len(symbols) == 1 for symbols in symbols_by_window.values())


def test_sparse_anchors_cover_nearly_all_prose_windows():
    _, anchors = find_window_anchors(
        TokenizedTexts([generate_text(1, 20_000).encode()], VERBATIM_BYTE_MAP).hashes(),
        35,
        6,
    )
    assert (anchors < 0).mean() < 0.03 and len(set(anchors)) < len(anchors) / 12


@pytest.mark.parametrize("window", [35, 3])
def test_removal_matches_brute_force(spark, many_partitions, window):
    words = [
        f"w{token_id}"
        for token_id in generate_repetitive_sequence(1, 4, 4000)
        + generate_repetitive_sequence(2, 500, 4000)
    ]
    rows = [
        (start, "\n ".join(words[start : start + 200]))
        for start in range(0, len(words), 200)
    ]
    rows += [
        (1, generate_text("copy", 50)),
        (2, generate_text("copy", 50)),
        (None, generate_text("twice", 40)),
        (None, generate_text("twice", 40)),
    ]
    rows += [
        (3, generate_text("spaced", 40)),
        (3, generate_text("spaced", 40).replace(" ", "\t")),
        (3, generate_text("single", 40)),
    ]
    rows += [
        (4, f"{generate_text('long', 150_000)} {generate_text('long', 35)}"),
        (5, "again " * 35),
        (6, "more " * 36),
    ]
    rows += EDGE_CASE_DOCUMENTS
    result_df = remove_repeated_substrings(documents(spark, rows), window)
    assert row_counts(result_df, "doc_id", "text", "n_words", "n_removed") == Counter(
        brute_force(rows, window)
    )


def test_reports_removed_spans_and_shuffles_texts_once(spark):
    rows = [(1, "a b c d x a b c y b c d z"), (2, "b c")]
    result_df = remove_repeated_substrings(documents(spark, rows), window=3)
    actual = {row.doc_id: (row.text, row.removed) for row in result_df.collect()}
    assert actual == {1: ("x y z", [(0, 4), (5, 8), (9, 12)]), 2: ("b c", [])}
    assert "ReusedExchange [doc_id" in physical_plan(result_df)


def test_job_matches_reference_sql(spark, odd_corpus):
    assert_tables_equal(
        repeated_passages(spark, odd_corpus),
        run_reference_sql("repeated_passages", odd_corpus),
    )


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_result_is_correct_after_executor_loss(
    spark, many_partitions, executors_keep_dying
):
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {generate_text(n % 7, 10 + n)} {generate_text(-n, 20)}",
        )
        for n in range(60)
    ]
    result_df = remove_repeated_substrings(documents(spark, rows), window=12)
    assert row_counts(result_df, "doc_id", "text", "n_words", "n_removed") == Counter(
        brute_force(rows, 12)
    )
