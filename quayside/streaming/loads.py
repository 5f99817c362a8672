"""Streaming ingestion of downloaded reports and incremental updates to the month store."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.jobs.quarantine import quarantine_rejected
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.reshape import union_all
from quayside.plans.history import filter_accepted_rows, validate_hs10
from quayside.plans.reports import select_report, valid_rows
from quayside.schemas import REPORT_CELLS
from quayside.session import concurrently
from quayside.sources import downloads
from quayside.sources.archive import restore_files
from quayside.sources.filesystem import Location
from quayside.sources.month_store import MONTH_STORE, MonthStore
from quayside.sources.scratch import materialize
from quayside.sources.sheets import DECODERS, Decoder
from quayside.sources.tables import read_input
from quayside.sources.warehouse import Warehouse
from quayside.streaming.running import (
    AVAILABLE_NOW,
    REPLAY_STEPS,
    Trigger,
    replay,
    start_stream,
    with_replay_step,
)
from quayside.vocabulary import REPORT_HEADERS

LANDING_ROWS_TABLE = "landing/watched_rows"
LANDING_FILES_TABLE = "landing/watched_files"

_ROWS_SCHEMA = "file_id bigint, row_no bigint, folder string, " + ", ".join(
    f"{c} string" for c in REPORT_HEADERS
)
_FILES_SCHEMA = "file_id bigint, folder string, file_name string, reason string"


def _land(warehouse: Warehouse, decoded: DataFrame, epoch: int) -> None:
    concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            f"{LANDING_ROWS_TABLE}/epoch={epoch}", downloads.report_rows(decoded)
        ),
        lambda: warehouse.replace(
            f"{LANDING_FILES_TABLE}/epoch={epoch}", downloads.build_file_log(decoded)
        ),
    )


def start_landing_stream(
    warehouse: Warehouse,
    downloads_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int = 100_000,
    decoders: Mapping[str, Decoder] = DECODERS,
) -> StreamingQuery:
    """Watch the five report folders, append each new file's rows to the landing table, and log every file.

    Each micro-batch overwrites its own partition of each table, so retries are idempotent.
    Files must appear atomically, for example by being renamed from ``.tmp``. Run ``land_skipped_files``
    periodically alongside a long-running stream.
    """
    layouts = downloads.report_layouts()
    files = downloads.watch_downloads(
        Location(warehouse.spark, downloads_dir), layouts, decoders, files_per_batch
    )
    decoded = downloads.decode_files(files, layouts, decoders)
    return start_stream(
        decoded, warehouse, "watched_files", partial(_land, warehouse), trigger
    )


def land_skipped_files(
    warehouse: Warehouse, downloads_dir: str, decoders: Mapping[str, Decoder] = DECODERS
) -> None:
    """Ingest new files that Spark's file stream source skips: empty files and those it treats as hidden.

    Each run writes its own partition, with a negative epoch to avoid colliding with micro-batches.
    """
    root = Location(warehouse.spark, downloads_dir)
    layouts = downloads.report_layouts()
    epoch = warehouse.recall("watched_files").get("swept", 0) - 1
    landed_files = warehouse.read_partitions(
        LANDING_FILES_TABLE, "file_id bigint, epoch bigint"
    ).filter(F.col("epoch") != epoch)
    is_hidden = F.col("name").rlike(r"\A(\.|_[^=]*\z)")
    skipped_files = downloads.list_downloads(root, layouts, decoders).filter(
        is_hidden | (F.col("size") == 0)
    )
    pending_files = skipped_files.join(landed_files, "file_id", "left_anti")
    decoded = materialize(
        downloads.decode_listed_files(pending_files, root, layouts, decoders)
    )
    if not decoded.isEmpty():
        _land(warehouse, decoded, epoch)
        warehouse.remember("watched_files", {"swept": epoch})


def landing_summary(warehouse: Warehouse) -> DataFrame:
    """Return the status, row counts and month range of each file processed by the landing stream."""
    rows = warehouse.read_partitions(LANDING_ROWS_TABLE, _ROWS_SCHEMA)
    files = warehouse.read_partitions(LANDING_FILES_TABLE, _FILES_SCHEMA)
    row_counts = rows.groupBy("file_id").agg(F.count("*").alias("rows_landed"))
    valid_stats = (
        union_all(
            valid_rows(select_report(rows, kind)).select("file_id", "month")
            for kind in REPORT_CELLS
        )
        .groupBy("file_id")
        .agg(
            F.count("*").alias("valid_rows"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    status = (
        F.when(F.col("reason").isNull(), "landed").otherwise("rejected").alias("status")
    )
    summary = (
        files.select("file_id", "folder", status)
        .join(row_counts, "file_id", "left")
        .join(valid_stats, "file_id", "left")
    )
    return summary.fillna(0, ["rows_landed", "valid_rows"])


def stream_report_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
    steps: int = REPLAY_STEPS,
    decoders: Mapping[str, Decoder] | None = None,
) -> DataFrame:
    """Ingest each report file exactly once and return the landing summary.

    Processes all new files in ``downloads_dir``. If it is omitted, replays the archived downloads in ``steps`` batches.
    """
    warehouse = Warehouse(spark, output_dir)
    decoders = {**DECODERS, **(decoders or {})}
    source_dir = downloads_dir or warehouse.path("feeds/downloads")
    if downloads_dir:
        start_landing_stream(
            warehouse, source_dir, decoders=decoders
        ).awaitTermination()
    else:
        archive = with_replay_step(read_input(spark, input_dir, "report_files"), steps)
        for step in range(steps):
            restore_files(
                archive.filter(F.col("step") == step),
                Location(spark, source_dir),
                list(REPORT_CELLS),
            )
            start_landing_stream(
                warehouse, source_dir, decoders=decoders
            ).awaitTermination()
    land_skipped_files(warehouse, source_dir, decoders)
    return landing_summary(warehouse)


def start_month_store(
    rows: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Update the month store from raw HS10 rows whose source batches may arrive split up or out of order.

    For each month in a micro-batch, keep the rows with the highest batch ID across stored and incoming data.
    """

    def process_batch(validated: DataFrame, epoch: int) -> None:
        concurrently(
            warehouse.spark,
            lambda: MonthStore(warehouse).extend(filter_accepted_rows(validated)),
            lambda: quarantine_rejected(
                warehouse, f"hs10_stream/epoch={epoch}", validated
            ),
        )

    return start_stream(
        validate_hs10(rows), warehouse, MONTH_STORE, process_batch, trigger
    )


def stream_hs10_month_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Stream the HS10 statistics into the month store and return its contents."""
    warehouse = Warehouse(spark, output_dir)
    start = partial(start_month_store, warehouse=warehouse)
    replay(warehouse, input_dir, "raw_hs10", MONTH_STORE, start, steps)
    return cast_decimals_to_double(MonthStore(warehouse).read())
