import random
import unicodedata
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.decontamination import find_closest_passage, drop_leaks, find_leaks
from quayside.llm.jobs import benchmark_leaks
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", rows))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_word != target_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = str(rng.getrandbits(60))
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=6),
    st.lists(st.sampled_from("abcd"), max_size=9),
)
def test_closest_passage_minimizes_edit_distance(item, text):
    edits, start, stop = find_closest_passage(item, text)
    spans = (
        (first, last) for last in range(len(text) + 1) for first in range(last + 1)
    )
    assert (
        edits
        == edit_distance(item, text[start:stop])
        == min(edit_distance(item, text[a:b]) for a, b in spans)
    )


def test_meets_recall_at_max_edit_distance_without_false_positives(
    spark, no_broadcasts
):
    rng = random.Random(5)
    items = [(n, generate_text(f"item {n}", 10 + 5 * (n % 12))) for n in range(60)]
    rows, expected_leaks = [], set()
    for doc_id in range(1500):
        item_id, item = items[doc_id % 60]
        max_edits = len(item.split()) // 5
        passage = apply_random_edits(
            item, max_edits if doc_id < 1200 else 2 * max_edits, rng
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 3, 50]))} {passage} {generate_text(-doc_id, doc_id % 7)}",
            )
        )
        expected_leaks |= {(doc_id, item_id)} if doc_id < 1200 else set()
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, items), recall=0.99
    ).collect()
    assert len(
        expected_leaks & {(row.doc_id, row.item_id) for row in leaks}
    ) >= 0.99 * len(expected_leaks)
    for row in leaks:
        passage = rows[row.doc_id][1].split()[row.start : row.stop]
        item = items[row.item_id][1].split()
        assert row.edits == edit_distance(item, passage) <= len(item) // 5


@pytest.mark.parametrize("share", [0.2, 0.5])
def test_finds_all_leaks_regardless_of_edit_positions(spark, share):
    items = [
        (length, generate_text(f"item {length}", length))
        for length in (5, 9, 10, 23, 40, 77, 128)
    ]
    rows, expected_leaks = [], set()
    for length, item in items:
        max_edits = int(length * share)
        one_run = [(length - max_edits) // 2 + n for n in range(max_edits)]
        two_runs = [
            length // 5 + n % 2 * (length // 2) + n // 2 for n in range(max_edits)
        ]
        evenly_spaced = [(n + 1) * length // (max_edits + 1) for n in range(max_edits)]
        for positions, edit_template, padding in product(
            [one_run, two_runs, evenly_spaced], ["", "0", "0 {}"], [0, 300]
        ):
            passage = " ".join(
                edit_template.format(word) if n in positions else word
                for n, word in enumerate(item.split())
            )
            expected_leaks.add((doc_id := len(rows), length))
            rows.append(
                (
                    doc_id,
                    f"{generate_text(doc_id, padding)} {passage} {generate_text(-doc_id, padding)}",
                )
            )
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, items), share)
    assert set(row_counts(leaks_df, "doc_id", "item_id")) == expected_leaks


def test_handles_edge_case_documents_and_items(spark):
    question = generate_text("question", 20)
    essay = generate_text("essay", 1000)
    items = [
        (1, question),
        (1, question),
        (2, essay),
        (None, "Second!"),
        (3, None),
        (4, "..."),
        (5, "no " * 30),
    ]
    contaminated_rows = [
        (1, f"({question.upper().replace(' ', ',\n')})"),
        (2, f"{generate_text('long', 150_000)} {essay}"),
        (None, f"{question} " * 50),
        *[(3, "no " * 2000)] * 2,
    ]
    partial_matches = [
        (4, " ".join(question.split()[:10])),
        (5, " ".join(question.split()[10:])),
    ]
    docs_df = documents(
        spark, [*contaminated_rows, *partial_matches, *EDGE_CASE_DOCUMENTS]
    )
    items = benchmark(spark, items)
    actual = row_counts(
        find_leaks(docs_df, items), "doc_id", "item_id", "edits", "start"
    )
    assert actual == Counter(
        [
            (1, 1, 0, 0),
            (2, 2, 0, 150_000),
            (None, 1, 0, 0),
            (3, 5, 0, 0),
            (9008, None, 0, 4),
        ]
    )
    clean_df = drop_leaks(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert row_counts(clean_df, "doc_id", "text") == Counter(
        row
        for row in [*partial_matches, *EDGE_CASE_DOCUMENTS]
        if "second" not in str(row)
    )


def test_matching_ignores_case_unicode_form_and_typography(spark):
    # The questions are synthetic test data.
    items = [
        (1, "Où l'élève a-t-il été créé?"),
        (2, "Wie groß ist die Straße für Züge?"),
        (3, "哪条河流经三个城市？"),
    ]
    rows = [
        (1, f"Voilà: {items[0][1].upper()}"),
        (2, unicodedata.normalize("NFD", items[0][1])),
        (3, "«\u00a0Où l’élè\u00adve a‑t‑il été créé\u202f?\u00a0»"),
        (4, items[1][1].upper()),
        (5, "请问哪条河流经三个城市呢。"),
        (6, "Ou l'eleve a-t-il ete cree? 三个城市"),
    ]
    actual = row_counts(
        find_leaks(documents(spark, rows), benchmark(spark, items)),
        "doc_id",
        "item_id",
        "edits",
        "start",
    )
    assert actual == Counter(
        [(1, 1, 0, 1), (2, 1, 0, 0), (3, 1, 0, 0), (4, 2, 0, 0), (5, 3, 0, 2)]
    )


def test_job_finds_exactly_the_verbatim_leaks(spark, odd_corpus):
    docs = read_sample_rows(odd_corpus, "documents", "doc_id", "text")
    items = [
        row
        for row in read_sample_rows(odd_corpus, "benchmark", "item_id", "text")
        if row[1]
    ]
    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in (text or "")
    }
    assert (
        verbatim_leaks
        and set(row_counts(benchmark_leaks(spark, odd_corpus), "doc_id", "item_id"))
        == verbatim_leaks
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "some item")]), ([(1, "some text")], [])]
)
def test_handles_empty_input(spark, docs, items):
    assert find_leaks(documents(spark, docs), benchmark(spark, items)).isEmpty()
