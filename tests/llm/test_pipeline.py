from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.catalog import get_module_jobs
from quayside.cli import build_parser
from quayside.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    documents,
    read_sample_rows,
)


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus):
    rows = read_sample_rows(odd_corpus, "documents", "doc_id", "text", "source", "lang")
    labels = {
        doc_id: label
        for doc_id, *label in read_sample_rows(
            odd_corpus, "labels", "doc_id", "quality", "toxic"
        )
    }
    items = [
        text for (text,) in read_sample_rows(odd_corpus, "benchmark", "text") if text
    ]
    docs_df = input_df = documents(spark, [*rows, *rows[:50], *EDGE_CASE_DOCUMENTS])
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, odd_corpus))
        assert name == "sharding" or docs_df.dtypes == input_df.dtypes
        results.append(row_counts(docs_df, "doc_id", "text"))
    filtered, deduplicated, decontaminated, mixed, sharded = results

    def retention_rate(label):
        labelled_rows = [
            row[:2] for row in rows if labels.get(row[0]) == label and row[1]
        ]
        return sum(row in filtered for row in labelled_rows) / len(labelled_rows)

    assert retention_rate([1, 0]) > 0.97 and retention_rate([0, 0]) < 0.05
    assert set(deduplicated) < set(filtered) and len(
        {text for _, text in deduplicated}
    ) == deduplicated.total() > 0.85 * len(filtered)
    assert (
        set(decontaminated)
        == {row for row in deduplicated if not any(item in row[1] for item in items)}
        != set(deduplicated)
    )
    assert set(mixed) < set(decontaminated) and set(mixed.values()) == {1, 2}
    assert (
        sharded == mixed and len(row_counts(docs_df, "shard", "slot")) == mixed.total()
    )


def test_deduplicate_keeps_one_row_per_group_regardless_of_ids(spark):
    actual = row_counts(
        corpus_pipeline.deduplicate(
            spark, documents(spark, EDGE_CASE_DOCUMENTS * 2), ""
        ),
        "doc_id",
        "text",
    )
    assert actual == Counter(
        {row for row in EDGE_CASE_DOCUMENTS if row[0] not in (9002, 9003)}
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_preserves_extra_columns_across_shuffles(
    spark, odd_corpus, no_broadcasts, name
):
    rows = read_sample_rows(
        odd_corpus, "documents", "doc_id", "text", "source", "lang"
    )[:60]
    docs_df = documents(spark, rows).withColumn(
        "metadata", F.create_map(F.lit("crawl"), F.lit("extra"))
    )
    passthrough_values = (
        docs_df.drop("doc_id", "text", "source", "lang", "size", "slot")
        .first()
        .asDict()
    )
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, odd_corpus
    ).collect()
    assert output_rows and all(
        row[column] == value
        for row in output_rows
        for column, value in passthrough_values.items()
    )


def test_handles_empty_corpus(spark, odd_corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_corpus}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "text", "shard", "slot"} <= set(
        result_df.columns
    )


def test_every_corpus_job_has_cli_command():
    jobs = get_module_jobs("quayside.llm.jobs")
    options = build_parser(jobs).parse_args(
        ["balanced_shards", "--input-dir", "in", "--shards", "8"]
    )
    assert len(jobs) == 10 and (options.job, options.shards) == (
        jobs["balanced_shards"],
        8,
    )
