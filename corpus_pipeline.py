"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output and the corpus directory, from which it may
read labels or the benchmark. Every stage except the last preserves its input columns, regardless of their
names. Null ids, languages and sources are treated as regular values, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import jobs
from quayside.llm.corpus import read_corpus
from quayside.llm.decontamination import drop_leaks
from quayside.llm.mixing import apply_mix_plan
from quayside.llm.quality import drop_rejected
from quayside.llm.sharding import assign_shards
from quayside.llm.simhash import drop_near_duplicates
from quayside.sources.scratch import materialize, release_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are classified as junk or abuse, or whose text is null or blank."""
    return drop_rejected(
        docs, jobs.train_and_score_documents(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source, including null, meets its target word share."""
    return apply_mix_plan(docs, jobs.plan_production_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``size``, ``shard`` and ``slot`` columns on every row, including duplicates."""
    return assign_shards(docs, jobs.NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(*materialized)
        materialized = [docs]
    return docs
