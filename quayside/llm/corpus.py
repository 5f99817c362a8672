"""Corpus table definitions, and shared helpers for keying, filtering and deduplicating their rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.columns import quoted, unique_column_name
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import add_running_aggregates
from quayside.sources.scratch import materialize
from quayside.sources.tables import input_path, read_table

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
}

# Word delimiters (ASCII whitespace), for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"


def read_corpus(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one table from a corpus directory and validate its required columns."""
    return read_table(
        spark, input_path(input_dir, name), required=REQUIRED_COLUMNS[name]
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{ASCII_WHITESPACE}]+")).cast(
        "bigint"
    )


def row_key() -> Column:
    """Return a composite key of id and text hash, which identifies a document even if ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def add_index_within_group(
    df: DataFrame, group_key: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row index within each group, in arbitrary order, without sending a whole group to one task."""
    keyed_df = df.select(
        group_key.alias("key"),
        F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("id"),
    )
    ranked_df = add_running_aggregates(
        materialize(keyed_df), ["key"], ["id"], sums={"rank": F.lit(1)}
    )
    return ranked_df.select("row.*", F.col("rank").alias(output_col))


def drop_by_row_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys_to_drop``."""
    key_col = unique_column_name("row_key", docs)
    return lookup_join(
        docs.withColumn(key_col, row_key()),
        keys_to_drop.select("row_key").toDF(key_col),
        key_col,
        "left_anti",
    ).drop(key_col)


def keep_one_per_row_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys_to_keep``, deduplicated to one row per key.

    Duplicates are reduced map-side before a single shuffle, whose partitioning the join then reuses.
    """
    key_col = unique_column_name("row_key", docs)
    row_number_col = unique_column_name("number", docs)
    tiebreaker = F.struct(*map(quoted, docs.drop("text").columns)).cast("string")
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    deduplicated = (
        docs.withColumn(key_col, row_key())
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return deduplicated.join(
        keys_to_keep.select("row_key").toDF(key_col).hint("merge"), key_col, "left_semi"
    ).drop(key_col, row_number_col)
