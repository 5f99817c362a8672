"""Tests for streaming jobs under restarts and late, duplicate or out-of-order input."""

from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.schemas import INPUT_SCHEMAS
from quayside.sources.month_store import MonthStore
from quayside.sources.warehouse import Warehouse
from quayside.streaming import journal, loads, monitors
from tests.files import PREAMBLE, build_csv, headers
from tests.support import (
    make_arrow_table,
    data_file_mtimes,
    report,
    sorted_rows,
    crash_on_call,
    write_inputs,
)

# Maps each stream to the last write of its second micro-batch, as (class, method name, call number).
LAST_WRITES = {
    loads.stream_hs10_month_store: (Warehouse, "merge", 2),
    monitors.stream_country_totals: (journal.Journal, "append", 2),
    monitors.stream_arrival_lags: (Warehouse, "merge", 2),
    monitors.stream_revision_alerts: (journal.Journal, "append", 2),
}


def append_and_run_stream(start_query, warehouse, source_dir, table, rows):
    """Write rows to a new Parquet file in the source directory and run the stream to completion."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )
    start_query(
        warehouse.spark.readStream.schema(INPUT_SCHEMAS[table]).parquet(
            str(source_dir)
        ),
        warehouse,
    ).awaitTermination()


def test_replay_after_append_processes_only_new_rows(spark, tmp_path):
    for row_count in (2, 5):
        rows = report(
            "country_category", [("2020.10", "A", "수출", "(a)", "1", "10")] * row_count
        )
        inputs = write_inputs(tmp_path / "in", raw_country_category=rows)
        lags_df = monitors.stream_arrival_lags(
            spark, inputs, str(tmp_path / "out"), steps=1
        )
        assert sorted_rows(lags_df.drop("saved_day")) == [
            (3, row_count, 10 * row_count)
        ]


def test_lag_monitor_limits_state_partitions_and_restores_session_config(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "500"})
    monitors.stream_arrival_lags(spark, awkward, str(tmp_path), steps=1)
    assert len(list(tmp_path.glob("checkpoints/arrival_lags/state/0/[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_month_store_handles_split_and_out_of_order_batches(warehouse, tmp_path):
    def ingest_batch(batch_id, *rows):
        cells = [
            (period, code, "x", "1", "1", amount, "1", "0")
            for period, code, amount in rows
        ]
        append_and_run_stream(
            loads.start_month_store,
            warehouse,
            tmp_path / "feed",
            "raw_hs10",
            report("hs10", cells, batch_id=batch_id),
        )

    ingest_batch(1, ("2020.01", "kept", "1"), ("2020.02", "replaced", "1"))
    january_mtimes = data_file_mtimes(tmp_path / "out/hs10_months/month=2020-01-01")
    ingest_batch(3, ("2020.02", "first half", "1,200"))
    ingest_batch(
        2,
        ("2020.02", "stale", "1"),
        ("2015.01", "old month", "1"),
        ("2020.01", "malformed", "-"),
    )
    ingest_batch(3, ("2020.02", "first half", "1200"), ("2020.02", "second half", "1"))
    stored_rows = sorted_rows(MonthStore(warehouse).read().select("hs10", "batch_id"))
    assert stored_rows == [
        ("first half", 3),
        ("kept", 1),
        ("old month", 2),
        ("second half", 3),
    ]
    assert (
        data_file_mtimes(tmp_path / "out/hs10_months/month=2020-01-01")
        == january_mtimes
    )
    assert sorted_rows(
        warehouse.read("quarantine/hs10_stream").select("product_code")
    ) == [("malformed",)]


def test_revision_alert_state_persists_across_restarts(warehouse, tmp_path):
    for day, amounts in enumerate([["1,200"], ["1200", None], ["0", "1200"]], 1):
        cells = [("2020.01", "수출", "(a)", "1", amount) for amount in amounts]
        rows = report("category", cells, day * 10, saved_at=datetime(2021, 1, day))
        append_and_run_stream(
            monitors.start_revision_alerts,
            warehouse,
            tmp_path / "feed",
            "raw_category",
            rows,
        )
    alerts_df = warehouse.read(monitors.REVISION_ALERTS).select(
        "src_order", "old_kusd", "new_kusd"
    )
    assert sorted_rows(alerts_df) == [(21, 1200, None), (30, None, 0), (31, 0, 1200)]


def test_country_totals_drop_late_duplicates_and_sum_revisions(
    spark, warehouse, tmp_path
):
    top_categories_df = spark.createDataFrame(
        [("a", "Food")], "leaf string, cat1 string"
    )
    start_query = partial(
        monitors.start_country_totals, top_categories=top_categories_df
    )
    row = ("2015.01", "A", "수출", "(a)", None, "5")
    for cells in (
        [row, row],
        [("2020.01", "A", "수입", "(b)", "1", "7")],
        [row, (*row[:5], "6")],
    ):
        append_and_run_stream(
            start_query,
            warehouse,
            tmp_path / "feed",
            "raw_country_category",
            report("country_category", cells),
        )
    totals_df = warehouse.read(monitors.COUNTRY_TOTALS_TABLE).drop("month", "country")
    assert sorted_rows(totals_df) == [("Food", 2, 11, 0), ("unmapped", 1, 0, 7)]


def test_restart_ingests_files_added_during_downtime_without_duplicates(
    spark, empty, tmp_path, monkeypatch
):
    category_dir = tmp_path / "downloads/category"
    category_dir.mkdir(parents=True)
    run_stream = partial(
        loads.stream_report_files,
        spark,
        empty,
        str(tmp_path / "out"),
        str(category_dir.parent),
    )
    content = build_csv(
        [*PREAMBLE, headers("category"), ["2020.10", "수출", "(a)", "1", "2"]]
    )

    (category_dir / "first.csv").write_bytes(content)
    crash_on_call(monkeypatch, loads, "concurrently", after=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    (category_dir / "copy.csv").write_bytes(content)
    (category_dir / "error.csv").write_bytes(b"<html>later</html>")
    run_stream()
    (category_dir / "empty.csv").write_bytes(b"")
    assert (
        sorted_rows(run_stream().select("status", "rows_landed"))
        == [("landed", 1)] * 2 + [("rejected", 0)] * 2
    )


def test_hidden_files_are_ingested_once_and_numeric_prefixes_do_not_collide(
    spark, empty, tmp_path
):
    category_dir = tmp_path / "downloads/category"
    category_dir.mkdir(parents=True)
    for name in (
        "_late.csv",
        ".dot.csv",
        "_a=b.csv",
        "_metadata.csv",
        "2020__export.csv",
        "2020__import.csv",
    ):
        (category_dir / name).write_bytes(
            build_csv(
                [*PREAMBLE, headers("category"), ["2020.10", "수출", "(a)", "1", "2"]]
            )
        )
    for _ in range(2):
        summary_df = loads.stream_report_files(
            spark, empty, str(tmp_path / "out"), str(category_dir.parent)
        )
        assert (
            sorted_rows(summary_df.select("status", "rows_landed"))
            == [("landed", 1)] * 6
        )


def test_state_journal_is_append_only_until_compaction(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "APPENDS_PER_COMPACTION", 2)
    snapshots = []
    for day, period in enumerate(["2020.01", "2020.02", "2020.02", "2020.02"], 1):
        rows = report(
            "category",
            [(period, "수출", "(a)", "1", str(day))],
            day,
            saved_at=datetime(2021, 1, day),
        )
        append_and_run_stream(
            monitors.start_revision_alerts,
            warehouse,
            tmp_path / "feed",
            "raw_category",
            rows,
        )
        snapshots.append(
            data_file_mtimes(tmp_path / "out" / monitors.LAST_SEEN).items()
        )
    assert (
        list(map(len, snapshots)) == [1, 2, 2, 3]
        and snapshots[0] <= snapshots[2] <= snapshots[3]
    )
    assert sorted_rows(
        warehouse.read(monitors.REVISION_ALERTS).select("old_kusd", "new_kusd")
    ) == [(2, 3), (3, 4)]
