"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.definitions import build_sql_definition
from quayside.sources.scratch import materialize

# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "number",
        "owner",
        "text_hash",
        "fingerprint",
        "digest",
        "kept",
        "keep",
        "site",
        "start",
        "votes",
    ),
    *(
        "size",
        "slot",
        "piece",
        "sort_key",
        "mix",
        "copies",
        "key",
        "host",
        "rule",
        "payload",
        "_salt",
        "odd.name",
    ),
    *("_salts", "_rows", "rank", "row", "id", "mix_key", "mix_plan", "mix_rank"),
)

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Ünï cödé ÉTÉ \x00 \x1c \x85 😀 İ"),
    (9006, "x" * 300_000),
    (None, "a document without an id"),
    (None, "another document that has no id"),
    (9007, "the same row twice over"),
    (9007, "the same row twice over"),
    (9008, "one id for two texts"),
    (9008, "and here is the second of them"),
    (-(2**63), "the lowest id there is"),
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic random text that is effectively unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` and materialize it across multiple files."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return materialize(spark.createDataFrame(arrow_table, spark_schema).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text[, source[, language]]) rows and add the conflicting columns."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, source string, lang string", rows)
    )


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a pages DataFrame from (id, URL, html) rows and add the conflicting columns."""
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def read_sample_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(build_sql_definition(name)).to_arrow_table()
