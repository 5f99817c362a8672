from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from quayside.llm.digest_index import DigestIndex, text_digest
from quayside.llm.jobs import exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    run_reference_sql,
    documents,
)
from tests.support import assert_tables_equal, data_file_mtimes, physical_plan

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_job_matches_reference_sql(spark, odd_corpus, no_python):
    assert_tables_equal(
        exact_duplicates(spark, odd_corpus),
        run_reference_sql("exact_duplicates", odd_corpus),
    )


def test_keeps_expected_row_per_duplicate_group(spark, tmp_path, no_broadcasts):
    rows = [
        (1, "ab"),
        (3, "a\tb"),
        (2, "a b"),
        (None, "a\nb"),
        (4, "a b"),
        (5, "AB"),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = row_counts(
        DigestIndex(spark, str(tmp_path)).add(documents(spark, rows)), *RESULT_COLUMNS
    )
    assert Counter(
        {row: count for row, count in actual.items() if row[2] > 1}
    ) == Counter(
        [(1, 2, 4, False), (2, 2, 4, True), (3, 2, 4, False), (None, 2, 4, False)]
        + [(9001, 9003, 3, False), (9002, 9003, 3, False), (9003, 9003, 3, True)]
        + [(9007, 9007, 2, True), (9007, 9007, 2, False)]
    )
    assert actual.total() == len(rows) and all(
        row == (row[0], row[0], 1, True) for row in actual if row[2] == 1
    )


def test_incremental_batches_are_deduplicated_with_bucketed_join(spark, tmp_path):
    path = tmp_path / "it's an index"
    with closing(DigestIndex(spark, str(path), buckets=4)) as index:
        index.add(documents(spark, [(5, "old"), (6, "older")]))
    mtimes_before = data_file_mtimes(path)

    index = DigestIndex(spark.newSession(), str(path))
    batch_df = documents(index.spark, [(1, "o l d"), (2, "new"), (2, "new")])
    for _ in range(2):
        assert row_counts(index.add(batch_df), *RESULT_COLUMNS) == Counter(
            [(1, 5, 1, False), (2, 2, 2, True), (2, 2, 2, False)]
        )
    new_docs_df = index.admit(batch_df)
    assert new_docs_df.columns == batch_df.columns and [
        row.text for row in new_docs_df.collect()
    ] == ["new"]
    assert (
        index.entries().count() == 3
        and mtimes_before.items() <= data_file_mtimes(path).items()
    )

    plan = physical_plan(index.unseen(batch_df.select(text_digest().alias("digest"))))
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    digests_by_file = (
        index.entries()
        .groupBy(F.input_file_name())
        .agg(F.collect_list("digest"))
        .collect()
    )
    assert all(digests == sorted(digests) for _, digests in digests_by_file)
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, str(path), buckets=8)


def test_absorb_compacts_and_rebuckets_index(spark, tmp_path):
    old_index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    new_index = DigestIndex(spark, str(tmp_path / "new"), 3)
    for start_id in (0, 30):
        old_index.add(
            documents(spark, [(n, f"text {n}") for n in range(start_id, start_id + 40)])
        )
    for _ in range(2):
        new_index.absorb(old_index)
    assert_tables_equal(new_index.entries(), old_index.entries())
    assert [len(data_file_mtimes(tmp_path / name)) for name in ("old", "new")] == [4, 3]
    assert set(
        row_counts(new_index.add(documents(spark, [(99, "text35")])), *RESULT_COLUMNS)
    ) == {(99, 35, 1, False)}


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        DigestIndex(spark, str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    assert DigestIndex(spark, str(tmp_path)).add(documents(spark, [])).isEmpty()
