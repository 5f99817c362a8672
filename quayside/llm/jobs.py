"""Jobs that run the corpus operators on whole tables with production settings."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    decontamination,
    mixing,
    quality,
    sharding,
    simhash,
    url_rules,
    warc,
)
from quayside.llm.captures import assemble_captures
from quayside.llm.classifier import train_classifier
from quayside.llm.corpus import read_corpus, utf8_bytes, word_count
from quayside.llm.digest_index import DigestIndex
from quayside.llm.licenses import BASE_PHRASES, scan_licenses
from quayside.llm.substrings import remove_repeated_substrings
from quayside.llm.url_rules import ALLOW, BLOCK
from quayside.operators.joins import salted_lookup_join
from quayside.sources.scratch import materialize
from quayside.sources.warehouse import Warehouse

NUM_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_PASSES = 2

# The crawl policy, as (verdict, host, path) rules.
SITE_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

# Blocklist of URLs with no useful training text: login forms, shopping carts, sessions, searches and gambling.
PATTERN_RULES = [
    (BLOCK, "/wp-login.php^"),
    (BLOCK, "/wp-admin/"),
    (BLOCK, "/login^"),
    (BLOCK, "/cart^"),
    (BLOCK, "/checkout^"),
    (BLOCK, "^phpsessid="),
    (BLOCK, "^jsessionid="),
    (BLOCK, "/search?*q="),
    (BLOCK, "^casino^"),
]


def near_duplicates(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus(spark, input_dir, "documents"), shingle_words, max_distance
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def repeated_passages(
    spark: SparkSession, input_dir: str, window: int = 35
) -> DataFrame:
    """Remove passages repeated in the corpus, and report each document's word counts and remaining text hash."""
    deduplicated = remove_repeated_substrings(
        read_corpus(spark, input_dir, "documents"), window
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def archived_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    revisit_from_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return each page's capture."""
    path = Warehouse(spark, output_dir).path("archives")
    warc.write_archives(
        read_corpus(spark, input_dir, "pages"), path, revisit_from_bytes
    )

    payload = F.col("payload")
    record_type = F.col("record_type")
    page_id = warc.header_value(payload.cast("string"), warc.PAGE_ID_FIELD).cast(
        "bigint"
    )
    records = warc.read_records(spark, path).select(
        *("record_type", "record_id", "concurrent_to", "refers_to"),
        F.when(record_type == "metadata", page_id).alias("page_id"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"),
        F.when(record_type == "response", warc.payload_digest(payload)).alias(
            "payload_digest"
        ),
    )
    payload_record = F.coalesce("original", "response")
    captures = assemble_captures(records).select(
        F.get("metadata", 0)["page_id"].alias("page_id"),
        *(
            payload_record[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ),
        "response.record_type",
        payload_record["record_id"].alias("holder"),
    )
    return _join_referenced_pages(materialize(captures))


def _join_referenced_pages(captures: DataFrame) -> DataFrame:
    is_revisit = F.col("record_type") == "revisit"
    original_pages = (
        captures.filter(~is_revisit)
        .select("holder", F.col("page_id").alias("refers_to"))
        .distinct()
    )
    revisits = salted_lookup_join(
        captures.filter(is_revisit), original_pages, "holder", "left"
    )
    return revisits.unionByName(
        captures.filter(~is_revisit), allowMissingColumns=True
    ).drop("holder")


def balanced_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write the documents to shards of nearly equal byte size, and return each document's shard and slot."""
    sharded = sharding.assign_shards(read_corpus(spark, input_dir, "documents"), shards)
    return sharding.write_shards(
        sharded, Warehouse(spark, output_dir).path("shards")
    ).select(
        "doc_id",
        "size",
        F.crc32(utf8_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(
    spark: SparkSession,
    input_dir: str,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
) -> DataFrame:
    """Return the documents that contain a benchmark item, verbatim or lightly edited, with the match positions."""
    docs, benchmark = (
        read_corpus(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark, max_edit_share, recall).drop(
        "row_key"
    )


def plan_production_mix(
    docs: DataFrame, share: float = MIX_SHARE, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Build the source mixing plan using the production ``SOURCE_WEIGHTS``."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), [share], max_passes
    )


def source_mix(
    spark: SparkSession,
    input_dir: str,
    share: float = MIX_SHARE,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Report how many words each document contributes when sources are mixed to their target weights."""
    docs = read_corpus(spark, input_dir, "documents")
    mixed = mixing.with_copy_counts(docs, plan_production_mix(docs, share, max_passes))
    with_sizes = mixed.select("doc_id", word_count().alias("size"), "mix.*")
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return with_sizes.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def exact_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the documents to the digest index, and map each one to its canonical document."""
    with closing(
        DigestIndex(spark, Warehouse(spark, output_dir).path("digest_index"))
    ) as index:
        indexed = index.add(read_corpus(spark, input_dir, "documents"))
    return indexed.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL according to the crawl policy and the URL blocklist."""
    site_rules = url_rules.compile_site_rules(
        _build_rules_df(spark, SITE_RULES, "verdict", "host", "path")
    )
    pattern_rules = url_rules.compile_pattern_rules(
        _build_rules_df(spark, PATTERN_RULES, "verdict", "pattern")
    )
    verdicts = url_rules.apply_url_rules(
        read_corpus(spark, input_dir, "pages"), site_rules.union(pattern_rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def _build_rules_df(
    spark: SparkSession, rules: list[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Build a DataFrame of rules from literals; ``createDataFrame`` would read them through Python workers."""
    rows = (
        F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, rule)))
        for rule in rules
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def train_and_score_documents(
    docs: DataFrame, labels: DataFrame, training_rows: int = 20_000
) -> DataFrame:
    """Train a classifier on the labels and score the documents for quality and civility.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    is_good = {"quality": F.col("quality") == 1, "civility": F.col("toxic") == 0}
    classifier = train_classifier(
        docs, labels.withColumns(is_good), list(is_good), training_rows
    )
    return quality.score_documents(
        docs, classifier, host=F.col("source"), path=F.col("lang")
    )


def quality_scores(
    spark: SparkSession, input_dir: str, training_rows: int = 20_000
) -> DataFrame:
    """Score each document by its text and site, and flag low-quality and toxic ones for removal."""
    docs, labels = (
        read_corpus(spark, input_dir, name) for name in ("documents", "labels")
    )
    scored = train_and_score_documents(docs, labels, training_rows)
    return scored.select(
        "doc_id", "keep", "quality.*", F.col("civility.score").alias("civility")
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the licences that each document mentions, and score how much they restrict its reuse."""
    scanned = scan_licenses(read_corpus(spark, input_dir, "documents")).select(
        "doc_id", "license.*"
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(
            F.sort_array(F.array_distinct(F.flatten("base.labels"))), ","
        ).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"),
    )
