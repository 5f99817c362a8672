"""Group related WARC records into transactions, regardless of their location in the archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import salted_lookup_join, shuffle_lookup_join
from quayside.sources.scratch import materialize

_CAPTURE_TYPES = ("response", "resource", "revisit")
_COMPANION_TYPES = {"requests": "request", "metadata": "metadata"}


def _key(identifier: Column) -> Column:
    """Hash an identifier to a compact 16-byte join key, since keys make up most of the shuffled data."""
    return F.unhex(F.md5(identifier))


def _extract_record_links(
    records: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return distinct (record key, referenced key) pairs. Duplicates are reduced map-side, before the shuffle."""
    return (
        records.select("key", F.explode(F.transform("record.concurrent_to", _key)))
        .toDF(source_col, target_col)
        .distinct()
    )


def _map_companions_to_captures(
    captures: DataFrame, companions: DataFrame
) -> DataFrame:
    """Map each companion (request or metadata) ``key`` to its ``capture``.

    They are linked if either references the other, or if the companion references a directly linked record.
    """
    companion_links = _extract_record_links(companions, "key", "named")
    links_to_captures = shuffle_lookup_join(
        companion_links,
        captures.select("key").toDF("named").distinct(),
        "named",
        "left_semi",
    )
    direct_links = links_to_captures.select(
        F.col("named").alias("capture"), "key"
    ).union(_extract_record_links(captures, "capture", "key"))
    indirect_links = companion_links.join(
        direct_links.withColumnRenamed("key", "named").hint("merge"), "named"
    )
    return direct_links.union(indirect_links.select("capture", "key")).distinct()


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Attach the original record to each revisit. Only revisits are joined, to avoid shuffling other payloads."""
    is_revisit = F.col("record.record_type") == "revisit"
    revisits = captures.filter(is_revisit).withColumn(
        "named", _key(F.col("record.refers_to"))
    )
    originals = captures.filter(~is_revisit).select(
        F.col("key").alias("named"), F.col("record").alias("original")
    )
    referenced_df = salted_lookup_join(
        originals,
        materialize(revisits.select("named").distinct()),
        "named",
        "left_semi",
    )
    resolved_df = salted_lookup_join(
        revisits, materialize(referenced_df.dropDuplicates(["named"])), "named", "left"
    ).drop("named")
    return resolved_df.unionByName(
        captures.filter(~is_revisit), allowMissingColumns=True
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join request, response and metadata records on their concurrent-to identifiers.

    ``records`` must have ``record_type``, ``record_id``, ``concurrent_to`` and ``refers_to``, as returned by
    ``read_records``. Each input row is nested as a struct, so drop any unneeded columns first.

    Returns one row per response, resource or revisit record, with ``capture_id``, the record itself as
    ``response``, the ``original`` that a revisit refers to (if present in the input), and the deduplicated
    arrays ``requests`` and ``metadata``. A request or metadata record that matches no capture gets its own
    row with a null response. Records of any other type, or with a null type, are dropped.

    Duplicates of a record are spread across tasks to limit skew. The distinct request and metadata records
    of a capture are collected into one row, so they must fit in a single task's memory.
    """
    identifier = F.coalesce("record_id", F.struct("*").cast("string"))
    keyed_df = materialize(
        records.select(_key(identifier).alias("key"), F.struct("*").alias("record"))
    )
    record_type = F.col("record.record_type")
    captures = keyed_df.filter(record_type.isin(*_CAPTURE_TYPES))
    companions = keyed_df.filter(record_type.isin(*_COMPANION_TYPES.values()))

    linked_df = companions.dropDuplicates(["key"]).join(
        _map_companions_to_captures(captures, companions).hint("merge"), "key", "left"
    )
    agg_exprs = (
        F.collect_list(F.when(record_type == companion_type, F.col("record"))).alias(
            name
        )
        for name, companion_type in _COMPANION_TYPES.items()
    )
    group_keys = F.coalesce("capture", "key").alias("key"), F.col(
        "capture"
    ).isNull().alias("stray")
    grouped_df = materialize(linked_df.groupBy(*group_keys).agg(*agg_exprs))
    assembled_df = salted_lookup_join(
        _resolve_revisits(captures), grouped_df.filter(~F.col("stray")), "key", "left"
    )
    return assembled_df.unionByName(
        grouped_df.filter("stray"), allowMissingColumns=True
    ).select(
        F.col("record.record_id").alias("capture_id"),
        F.col("record").alias("response"),
        "original",
        *(
            F.coalesce(F.sort_array(name), F.array()).alias(name)
            for name in _COMPANION_TYPES
        ),
    )
