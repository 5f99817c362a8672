"""Tests for table storage, published outputs and scratch space."""

from datetime import UTC, date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.errors import SchemaError, ScratchSpaceError
from quayside.sources import scratch, serving, tables
from quayside.sources import warehouse as warehouse_module
from quayside.sources.filesystem import Location
from quayside.sources.warehouse import partition_filter, partition_values
from tests.support import (
    Stopped,
    assert_tables_equal,
    data_file_mtimes,
    physical_plan,
    sorted_rows,
    crash_on_call,
)

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


def monthly(spark, *rows):
    return spark.createDataFrame(list(rows), "month date, code string")


def test_read_input_reports_missing_columns(spark, tmp_path):
    pq.write_table(pa.table({"hsc": ["010121"]}), tmp_path / "industry_hs.parquet")
    with pytest.raises(SchemaError, match="lacks the required columns isc5"):
        tables.read_input(spark, str(tmp_path), "industry_hs")


def test_read_input_rejects_numeric_code_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"hsc": [10121], "isc5": ["11"]}), tmp_path / "industry_hs.parquet"
    )
    with pytest.raises(SchemaError, match="hsc as bigint"):
        tables.read_input(spark, str(tmp_path), "industry_hs")


def test_read_input_accepts_narrow_integers_and_timezone_aware_timestamps(
    spark, tmp_path
):
    saved_at = datetime(2021, 1, 1, 0, 30)
    page = {
        "page_id": pa.array([7], pa.int32()),
        "hs4": ["0101"],
        "saved_at": [saved_at.replace(tzinfo=UTC)],
        "html": [""],
    }
    pq.write_table(pa.table(page), tmp_path / "hs6_pages.parquet")
    assert sorted_rows(tables.read_input(spark, str(tmp_path), "hs6_pages")) == [
        (7, "0101", saved_at, "")
    ]


def test_read_input_keeps_extra_columns_only_when_requested(spark, tmp_path):
    pq.write_table(
        pa.table({"note": ["n"], "isc5": ["11"], "hsc": ["01"]}),
        tmp_path / "industry_hs.parquet",
    )
    assert sorted_rows(tables.read_input(spark, str(tmp_path), "industry_hs")) == [
        ("01", "11")
    ]
    assert sorted_rows(
        tables.read_input(spark, str(tmp_path), "industry_hs", keep_other_columns=True)
    ) == [("01", "11", "n")]


@pytest.mark.parametrize("in_catalog", [False, True])
def test_write_table_overwrites_existing_table(spark, tmp_path, in_catalog):
    location = "catalog:replaced_table" if in_catalog else str(tmp_path / "table")
    tables.write_table(monthly(spark, (JANUARY, "old")), location)
    tables.write_table(monthly(spark, (MARCH, "007")), location)
    assert sorted_rows(tables.read_table(spark, location)) == [(MARCH, "007")]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="other than a table"):
        tables.write_table(monthly(spark, (MARCH, "a")), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_months_overwrites_only_partitions_in_batch(spark, tmp_path):
    initial = monthly(spark, (JANUARY, "a"), (FEBRUARY, "a"), (FEBRUARY, "b"))
    tables.write_months(initial, str(tmp_path))
    january_mtimes = data_file_mtimes(tmp_path / "month=2020-01-01")
    for _ in range(2):
        tables.write_months(
            monthly(spark, (FEBRUARY, "c"), (MARCH, "c")), str(tmp_path)
        )
    assert sorted_rows(tables.read_months(spark, str(tmp_path), initial.schema)) == [
        (JANUARY, "a"),
        (FEBRUARY, "c"),
        (MARCH, "c"),
    ]
    assert (
        january_mtimes
        and data_file_mtimes(tmp_path / "month=2020-01-01") == january_mtimes
    )


@given(st.lists(st.none() | st.text('a가 ,"\\\n\r\t#'), min_size=30))
@example(
    [
        "",
        None,
        " ",
        '"',
        '""',
        "\\N",
        "null",
        "\r",
        "a\r\nb",
        "\n",
        '\\"',
        "#x",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
    ]
)
def test_publish_round_trip_is_lossless(spark, texts):
    df = spark.createDataFrame(
        [(text, JANUARY, 0.1 + 0.2, text) for text in texts],
        "cat1 string, month date, export_kusd double, cat2 string",
    )
    folder = scratch.create_scratch_folder(spark)
    targets = [
        serving.Target(str(folder / fmt), df.columns, fmt, korean_headers=True)
        for fmt in ("parquet", "csv")
    ]
    serving.publish(df, targets)
    assert spark.read.parquet(targets[0].location).columns == [
        "대분류",
        "날짜",
        "수출금액 (천$)",
        "중분류",
    ]
    for target in targets:
        assert_tables_equal(serving.read_published(spark, target, df.schema), df)


def _fake_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(
            _fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert scratch.get_checkpoint_dir(_fake_session("local[2]", {}))
    with pytest.raises(ScratchSpaceError):
        scratch.get_checkpoint_dir(_fake_session("yarn", {}))


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make_temporary_folder()


def test_step_reruns_only_for_new_inputs_or_after_failure(warehouse):
    runs = []

    def simulate_crash():
        raise Stopped

    for version in ("a", "a", "b"):
        warehouse.once("step", version, lambda: runs.append(1))
    with pytest.raises(Stopped):
        warehouse.once("step", "c", simulate_crash)
    warehouse.once("step", "b", lambda: runs.append(1))
    assert len(runs) == 3


def test_merge_recovers_from_crash_during_partition_swap(
    spark, warehouse, tmp_path, monkeypatch
):
    def merge(*rows):
        warehouse.merge(
            "table",
            monthly(spark, *rows),
            lambda stored, new: stored.unionByName(new).distinct(),
            "month",
        )

    merge((JANUARY, "old"), (FEBRUARY, "old"))
    crash_on_call(monkeypatch, warehouse_module, "write_partitions")
    with pytest.raises(Stopped):
        merge((FEBRUARY, "new"))
    # Simulate the worst-case crash: the old partition is deleted but its replacement is not yet committed.
    for path in (tmp_path / "out/table/month=2020-02-01").iterdir():
        path.unlink()
    merge((FEBRUARY, "new"))
    assert sorted_rows(warehouse.read("table").select("month", "code")) == [
        (JANUARY, "old"),
        (FEBRUARY, "new"),
        (FEBRUARY, "old"),
    ]


def test_merge_reads_only_affected_partitions_for_extreme_dates(spark, warehouse):
    def make_df(*months):
        raw = spark.createDataFrame(
            [("a", month) for month in months], "code string, month string"
        )
        return raw.withColumn("month", F.to_date("month"))

    extreme_months = ("0000-01-01", "0202-01-01", "9999-12-01")
    for months in ((*extreme_months, "2020-01-01"), extreme_months):
        warehouse.merge(
            "table",
            make_df(*months),
            lambda stored, new: stored.unionByName(new).distinct(),
            "month",
        )
    months = partition_values(make_df(*extreme_months), "month")
    affected = warehouse.read_partitions("table", make_df().schema).filter(
        partition_filter("month", months)
    )
    assert (warehouse.read("table").count(), affected.count()) == (4, 3)
    assert "PartitionFilters: [cast(month" in physical_plan(affected)
