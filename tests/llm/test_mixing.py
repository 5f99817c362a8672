from collections import Counter, defaultdict
from itertools import cycle

import pytest

from quayside.llm.jobs import source_mix
from quayside.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    apply_mix_plan,
    with_copy_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    documents,
    generate_text,
    read_sample_rows,
    split,
    table,
)


def reference_allocation(sizes, weights, budget):
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source, target in targets.items()
        if target > 2 * sizes[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | reference_allocation(sizes, remaining_weights, budget - sum(capped.values()))
        if capped
        else targets
    )


def test_job_meets_redistributed_targets(spark, odd_corpus):
    rows_by_id = {row.doc_id: row for row in source_mix(spark, odd_corpus).collect()}
    rows_by_source = defaultdict(list)
    for doc_id, text, source in read_sample_rows(
        odd_corpus, "documents", "doc_id", "text", "source"
    ):
        assert rows_by_id[doc_id].size == len(split(text))
        rows_by_source[source].append(rows_by_id[doc_id])
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = dict(
        zip(
            sorted(rows_by_source, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    for source, target in reference_allocation(
        sizes, weights, 1.5 * sum(sizes.values())
    ).items():
        rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 0.5
        )


def test_samples_are_nested_and_meet_budgets_with_skewed_sources(spark, no_broadcasts):
    docs_df = documents(
        spark, [(n, "word", "hot" if n % 4 else None) for n in range(20_000)]
    )
    weights_df = table(
        spark, "source string, weight double", [("hot", 1.0), (None, 1.0)]
    )
    mixed_df = with_copy_counts(
        docs_df.repartition(5),
        plan_mix(docs_df, weights_df, [0.1, 0.3, 1.2], max_passes=2),
    )
    sampled_words = Counter()
    copies_by_doc = defaultdict(dict)
    for doc_id, source, share, count in row_counts(
        mixed_df, "doc_id", "source", "mix.share", "mix.copies"
    ):
        sampled_words[source, share] += count
        copies_by_doc[doc_id][share] = count
    assert [sampled_words["hot", share] for share in (0.1, 0.3, 1.2)] == [
        1000,
        3000,
        14_000,
    ]
    assert [sampled_words[None, share] for share in (0.1, 0.3, 1.2)] == [
        1000,
        3000,
        10_000,
    ]
    assert all(
        copies[0.1] <= copies[0.3] <= copies[1.2] for copies in copies_by_doc.values()
    )


def test_heavily_duplicated_rows_are_partially_sampled(spark, no_broadcasts):
    rows = [
        (None, "two words", "hot") if n % 10 else (n, "two words", "hot")
        for n in range(3000)
    ]
    docs_df = documents(spark, [*rows, *[(7, "word", None)] * 6000])
    weights_df = table(
        spark, "source string, weight double", [("hot", 1.0), (None, 1.0)]
    )
    plan_df = plan_mix(docs_df, weights_df, [0.25, 0.5, 1.5], max_passes=2)
    mixed_counts = row_counts(
        with_copy_counts(docs_df, plan_df),
        "doc_id",
        "text",
        "source",
        "mix.share",
        "mix.copies",
    )
    sampled_words = Counter()
    for (_, text, source, share, copies), occurrences in mixed_counts.items():
        sampled_words[source, share] += len(split(text)) * copies * occurrences
    assert sampled_words == {
        (source, share): 6000 * share
        for source in ("hot", None)
        for share in (0.25, 0.5, 1.5)
    }
    assert mixed_counts.total() == 3 * 9000

    half_plan_df = plan_df.filter("share = 0.5")
    mixed_df = apply_mix_plan(docs_df, half_plan_df)
    rerun_df = apply_mix_plan(docs_df.repartition(5), half_plan_df)
    assert mixed_df.columns == docs_df.columns and Counter(
        mixed_df.collect()
    ) == Counter(rerun_df.collect())


def test_upsamples_edge_case_rows_and_excludes_unweighted_sources(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (1, generate_text(1, 9), "unweighted"),
            (2, "", "wordless"),
            (3, "a", "null"),
        ],
    )
    weights_df = table(
        spark,
        "source string, weight double",
        [(None, 1.0), ("wordless", 3.0), ("null", None)],
    )
    mixed_df = apply_mix_plan(docs_df, plan_mix(docs_df, weights_df, [5], max_passes=2))
    assert mixed_df.columns == docs_df.columns and row_counts(
        mixed_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_DOCUMENTS * 2)


def test_weights_follow_code_point_order(spark):
    sources = ["B", "a", "é", "～", "😀", None]
    weights_df = assign_cyclic_weights(
        documents(spark, [(1, "", source) for source in sources * 2]), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == dict(zip(sources, cycle((5, 2, 1))))


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert apply_mix_plan(
        docs_df, plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]))
    ).isEmpty()
