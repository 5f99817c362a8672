import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quayside.llm.jobs import balanced_shards
from quayside.llm.sharding import assign_shards, plan_shard_pieces, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import physical_plan


def assert_balanced(rows, num_shards, tolerance=0.001):
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max(
            max_row_size, tolerance * mean_shard_size
        )


def test_job_stores_every_text_in_balanced_shards(spark, odd_corpus, no_python):
    rows = balanced_shards(spark, odd_corpus).collect()
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in read_sample_rows(odd_corpus, "documents", "doc_id", "text")
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 16, zlib.crc32(text)) for n, text in texts.items()
    )
    assert_balanced(rows, 40)


def test_splits_only_hot_keys_and_shuffles_once(spark, many_partitions):
    rows = [
        (n, "hot text" if n % 3 == 0 else generate_text(n // 3, 1 + n // 3 % 4))
        for n in range(30_000)
    ]
    docs_df = documents(spark, [*rows, (-1, "x" * 300)])
    sharded_df = assign_shards(docs_df, 7, tolerance=0)
    sharded_rows = sharded_df.collect()
    shards_by_text = defaultdict(set)
    assert_balanced(sharded_rows, 7, tolerance=0)
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot text"
    ]
    assert (
        physical_plan(sharded_df).partition("== Initial Plan ==")[0].count("Exchange")
        == 1
    )
    assert Counter(
        assign_shards(docs_df.repartition(5), 7, tolerance=0).collect()
    ) == Counter(sharded_rows)


def test_heavily_duplicated_row_is_spread_across_shards_and_partitions(
    spark, many_partitions
):
    docs_df = documents(
        spark,
        [
            (None, "the same row") if n % 3 == 0 else (n, generate_text(n, 2))
            for n in range(9000)
        ],
    )
    sharded_rows = (
        assign_shards(docs_df, 10).withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(sharded_rows) == 9000 and {row["odd.name"] for row in sharded_rows} == {
        "extra"
    }
    assert_balanced(sharded_rows, 10)
    assert (
        max(Counter(row.task for row in sharded_rows if row.doc_id is None).values())
        < 1500
    )
    assert Counter(assign_shards(docs_df.repartition(5), 10).collect()) == Counter(
        row[:-1] for row in sharded_rows
    )


def test_shards_are_split_across_tasks_even_with_clustered_keys(spark):
    pieces, _ = plan_shard_pieces(
        spark.range(10_000).select(F.col("id").alias("key"), F.lit(20).alias("size")),
        2,
        0,
    )
    assert min(piece.low for piece in pieces if piece.shard == 1) == 5000
    assert len(pieces) >= 32 and all(
        piece.first_slot == piece.low % 5000 for piece in pieces
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    sharded_rows = assign_shards(documents(spark, EDGE_CASE_DOCUMENTS), 40).collect()
    assert Counter(row[:2] for row in sharded_rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert {(row.piece, row.sort_key, row["odd.name"]) for row in sharded_rows} == {
        ("extra",) * 3
    }
    assert_balanced(sharded_rows, 40)


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(
        assign_shards(documents(spark, []), 40), str(tmp_path / "shards")
    ).isEmpty()
