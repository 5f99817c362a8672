"""Helpers for starting streaming queries and backfilling them from stored tables."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.joins import lookup_join
from quayside.session import rebind_to_session, shuffle_partitions
from quayside.sources.tables import (
    fingerprint,
    input_path,
    read_in_small_splits,
    read_input,
    replacing,
)
from quayside.sources.warehouse import Warehouse

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "5 minutes"} to keep a stream running.
AVAILABLE_NOW: Trigger = {"availableNow": True}
REPLAY_STEPS = 3


def limit_state_partitions(stream: DataFrame, max_partitions: int) -> DataFrame:
    """Cap the stream's state store partitions, using a separate session so other jobs keep their settings."""
    shared_session = stream.sparkSession
    isolated_session = shared_session.newSession()
    isolated_session.conf.set(
        "spark.sql.shuffle.partitions",
        min(max_partitions, shuffle_partitions(shared_session)),
    )
    return rebind_to_session(isolated_session, stream)


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    sink: Callable[[DataFrame, int], None],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its epoch ID to ``sink``.

    Each batch is staged first, so it is computed once however often the sink reads it. This also lets the
    sink's queries run in the warehouse's session, with adaptive query execution and its skew handling.
    """

    def process_batch(batch: DataFrame, epoch: int) -> None:
        staging_table = f"staging/{name}/batch"
        staged_batch = warehouse.replace(staging_table, batch)
        sink(
            read_in_small_splits(
                warehouse.spark, warehouse.path(staging_table), staged_batch.schema
            ),
            epoch,
        )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{name}")
    ).start()


def with_replay_step(df: DataFrame, steps: int) -> DataFrame:
    """Add a ``step`` column that splits rows by download time into ``steps`` buckets of roughly equal size."""
    seconds = (F.col("saved_at") - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "bigint"
    )
    percentiles = [(step + 1) / steps for step in range(steps)]
    bounds = df.agg(F.percentile_approx(seconds, percentiles, 1000)).first()[0] or []
    return df.withColumn(
        "step", sum(((seconds > bound).cast("int") for bound in bounds[:-1]), F.lit(0))
    )


def replay(
    warehouse: Warehouse,
    input_dir: str,
    table: str,
    name: str,
    start: Callable[[DataFrame], StreamingQuery],
    steps: int,
) -> None:
    """Replay a report table into ``feeds/<name>`` in steps, running the stream to completion after each one.

    Each step is published atomically by renaming its directory. Rows already in the feed are skipped,
    so it is safe to rerun after an interruption or after the table has grown.
    """
    spark = warehouse.spark
    rows = read_input(warehouse.spark, input_dir, table)
    staging_dir = warehouse.root / f"staging/{name}/replay"
    feed_dir = (warehouse.root / f"feeds/{name}").make_folder()
    version = f"{fingerprint(spark, [input_path(input_dir, table)])}-{steps}"

    def stage_pending_rows() -> None:
        published = spark.read.schema(rows.schema).parquet(
            str(feed_dir), recursiveFileLookup=True
        )
        pending = with_replay_step(
            lookup_join(rows, published.select("src_order"), "src_order", "left_anti"),
            steps,
        )
        replacing(pending, str(staging_dir)).partitionBy("step").format(
            "parquet"
        ).save()

    warehouse.once(f"{name}.replay", version, stage_pending_rows)
    stream = spark.readStream.schema(rows.schema).parquet(
        str(feed_dir), recursiveFileLookup=True
    )
    for step in range(steps):
        step_dir = staging_dir / f"step={step}"
        if step_dir.exists():
            step_dir.move_to(feed_dir / f"{version}-{step:04d}")
        start(stream).awaitTermination()
