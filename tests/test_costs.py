"""Test shuffle counts and per-task data volume. All test data is synthetic."""

import re
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.analytics import rollups, trends
from quayside.jobs import downloads as download_jobs
from quayside.jobs import extracts, merges
from quayside.models import forecasting
from quayside.operators import partitioning
from quayside.plans import facts
from quayside.plans.classifications import category_short
from quayside.quality import repairs
from quayside.quality import rows as audits
from quayside.sources import month_store, tables
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input, read_inputs
from quayside.stages import cleaning, storing
from quayside.streaming import monitors, running
from quayside.streaming.journal import Journal
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_tables_equal,
    run_reference_sql,
    make_input_df,
    month,
    physical_plan,
    report,
    sorted_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", physical_plan(df)))


def capture_first_argument(monkeypatch, target, name, job):
    """Run ``job`` until it first calls the named function on ``target``, and return that call's first argument."""

    def intercept(df, *_, **__):
        raise Stopped(df)

    with monkeypatch.context() as patch, pytest.raises(Stopped) as exc_info:
        patch.setattr(target, name, intercept)
        job()
    return exc_info.value.args[0]


def test_value_comparison_is_limited_to_files_overlapping_duplicate_candidates(
    spark, monkeypatch
):
    entries = [
        ("(a)", "1"),
        ("( a )", "2"),
        ("(a)", "1"),
        ("(a)", "1"),
        ("(b)", "1"),
        ("(b)", "2"),
    ]
    rows = []
    for day, (label, amount) in enumerate(entries, 1):
        file_metadata = {"file_id": day, "saved_at": datetime(2021, 1, day)}
        rows += report(
            "category", [("2020.01", "수출", label, "1", amount)], day, **file_metadata
        )
    raw_df = make_input_df(spark, "raw_category", rows)
    duplicates_df = (
        repairs.find_duplicate_files(raw_df).dropna().select("file_id", "duplicate_of")
    )
    assert sorted_rows(duplicates_df) == [(4, 1)]
    compared_df = capture_first_argument(
        monkeypatch, repairs, "spread", lambda: repairs.find_duplicate_files(raw_df)
    )
    assert sorted_rows(compared_df.select("file_id")) == [(1,), (2,), (3,), (4,)]


def test_industry_rollup_partition_count_scales_with_input_size(
    spark, awkward, monkeypatch
):
    def count_partitions(task_bytes):
        monkeypatch.setattr(partitioning, "TASK_BYTES", task_bytes)
        plan = physical_plan(rollups.flows_by_industry(spark, awkward))
        return int(
            re.search(
                r"hashpartitioning\(month#\d+, hs6#\d+, (\d+)\), REPARTITION_BY_NUM",
                plan,
            )[1]
        )

    assert count_partitions(10) == pytest.approx(2 * count_partitions(20), abs=1)


def test_month_store_load_shuffles_once_and_writes_zstd(
    spark, awkward, warehouse, tmp_path, monkeypatch
):
    store = month_store.MonthStore(warehouse)
    raw_df = read_input(spark, awkward, "raw_hs10")
    assert (
        count_shuffles(
            capture_first_argument(
                monkeypatch, tables, "replacing", lambda: store.load(raw_df)
            )
        )
        == 1
    )
    store.load(raw_df)
    files = (tmp_path / "out" / month_store.MONTH_STORE).rglob("part-*")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_file_audit_scans_and_shuffles_rows_once(spark, awkward):
    plan = physical_plan(
        audits.audit_files(read_input(spark, awkward, "raw_country_category"))
    )
    assert (
        len(re.findall(r"Exchange hashpartitioning\(.*period", plan)) == 1
        and plan.count("FileScan") == 1
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_journal_deduplicates_against_seen_rows_in_one_shuffle(
    spark, warehouse, configure, settings
):
    def make_batch(*names):
        return materialize(
            spark.createDataFrame(
                [(name, month(0)) for name in names], "name string, month date"
            )
        )

    configure(settings)
    journal = Journal(warehouse, "seen", lambda df: df)
    months = [str(month(0))]
    journal.append(make_batch("a", "a", "b", None), months)
    unseen_df = journal.unseen(make_batch("a", "c", "c", None), months)
    assert count_shuffles(unseen_df) == 1 and sorted_rows(unseen_df) == [
        ("c", month(0))
    ]


def test_forecast_input_is_cleaned_and_aggregated_in_one_shuffle(
    spark, awkward, monkeypatch
):
    job = partial(forecasting.coherent_category_forecast, spark, awkward)
    assert (
        count_shuffles(
            capture_first_argument(monkeypatch, forecasting, "materialize", job)
        )
        == 1
    )


def test_downloaded_rows_limits_arrow_batch_size(spark, awkward, monkeypatch):
    job = partial(storing.downloaded_rows, spark, awkward)
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    files_df = capture_first_argument(
        monkeypatch, type(spark.range(0)), "mapInArrow", job
    )
    assert (
        int(files_df.sparkSession.conf.get(batch_size_key))
        < 100
        < int(spark.conf.get(batch_size_key))
    )
    assert physical_plan(job()).count("MapInArrow") == 1


@pytest.fixture
def long_report(tmp_path, monkeypatch, configure):
    """Write a report that spans many input splits, although Spark would read it in one task by default."""
    cells = [
        ("2020.01", f"c{n % 7}", "수출", f"(leaf {n})", str(n), str(3 * n))
        for n in range(3000)
    ]
    table = make_arrow_table(
        "raw_country_category", report("country_category", cells * 2)
    )
    pq.write_table(table, tmp_path / "raw_country_category.parquet", row_group_size=200)
    monkeypatch.setattr(partitioning, "SPLIT_BYTES", 1024)
    configure({"spark.sql.adaptive.enabled": "false"})
    return str(tmp_path)


def count_scan_partitions(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .inputRDD()
        .getNumPartitions()
    )


def test_direction_pivot_scans_small_splits(spark, long_report, monkeypatch):
    job = partial(cleaning.direction_columns, spark, long_report)
    original_conf = spark.conf.getAll
    assert (
        count_scan_partitions(
            capture_first_argument(monkeypatch, cleaning, "materialize", job)
        )
        > 30
    )
    assert spark.conf.getAll == original_conf


def test_flows_by_any_direction_scans_small_splits(spark, long_report, monkeypatch):
    job = partial(extracts.flows_by_any_direction, spark, long_report)
    assert (
        count_scan_partitions(
            capture_first_argument(monkeypatch, extracts, "materialize", job)
        )
        > 30
    )


def test_direction_sums_are_correct_with_small_splits(spark, long_report):
    sums_df = cleaning.direction_sums(spark, long_report)
    assert count_scan_partitions(sums_df) > 30 and sum(
        row.weight for row in sums_df.collect()
    ) == sum(range(3000))


def test_facts_are_shuffled_once_without_broadcast_join(spark, awkward, configure):
    configure(NO_BROADCAST)
    raw_df, concordance_df = read_inputs(
        spark, awkward, "raw_country_category", "concordance"
    )
    facts_df = facts.by_country_category(
        raw_df, materialize(category_short(concordance_df))
    )
    assert count_shuffles(facts_df) == 2, "one of the facts and one of the categories"
    assert_tables_equal(
        facts_df, run_reference_sql("flows_by_country_category", awkward)
    )


def test_export_margins_scans_small_splits(spark, long_report, monkeypatch):
    job = partial(trends.export_margins, spark, long_report)
    assert (
        count_scan_partitions(
            capture_first_argument(monkeypatch, trends, "materialize", job)
        )
        > 30
    )


def test_growth_contributions_scans_small_splits(spark, long_report, monkeypatch):
    job = partial(trends.growth_contributions, spark, long_report)
    assert (
        count_scan_partitions(
            capture_first_argument(monkeypatch, trends, "materialize", job)
        )
        > 30
    )


def test_deduplicates_across_small_splits(spark, long_report):
    deduped_df = cleaning.deduplicated_rows(spark, long_report)
    assert count_scan_partitions(deduped_df) > 30 and sorted(
        row.src_order for row in deduped_df.collect()
    ) == list(range(1, 3001))


def test_stream_replay_batching_scans_small_splits(spark, long_report, monkeypatch):
    job = partial(monitors.stream_arrival_lags, spark, long_report)
    assert (
        count_scan_partitions(
            capture_first_argument(monkeypatch, running, "replacing", job)
        )
        > 30
    )


def test_revision_audit_uses_one_shuffle_sized_by_input(spark, awkward):
    revisions_df = audits.revised_figures(spark, awkward)
    assert count_shuffles(revisions_df) == 1 and "REPARTITION_BY_NUM" in physical_plan(
        revisions_df
    )


def test_load_reads_and_decodes_files_in_one_map_in_arrow(spark, awkward, monkeypatch):
    job = partial(download_jobs.hs10_load_from_files, spark, awkward)
    assert (
        physical_plan(
            capture_first_argument(monkeypatch, download_jobs, "materialize", job)
        ).count("MapInArrow")
        == 1
    )


def test_upsert_selects_latest_values_from_small_splits(
    spark, long_report, monkeypatch
):
    job = partial(merges.country_category_upsert, spark, long_report)
    assert (
        count_scan_partitions(
            capture_first_argument(monkeypatch, merges, "newest_figures", job)
        )
        > 30
    )


@pytest.fixture
def many_tasks(spark, awkward, monkeypatch):
    """Lower ``TASK_BYTES`` so the ``awkward`` partner report needs more tasks than the default; return that count."""
    num_tasks = 3 * max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    size_bytes = Path(awkward, "raw_country_category.parquet").stat().st_size
    monkeypatch.setattr(partitioning, "TASK_BYTES", size_bytes // num_tasks)
    return num_tasks


def shuffle_partition_counts(df):
    """Return the partition count of each shuffle, ordered from the scan onwards."""
    return [
        int(count)
        for count in re.findall(r", (\d+)\), [A-Z_]+, \[plan_id", physical_plan(df))
    ][::-1]


def test_flows_by_any_direction_partition_count_scales_with_input_size(
    spark, awkward, many_tasks, monkeypatch
):
    job = partial(extracts.flows_by_any_direction, spark, awkward)
    assert (
        shuffle_partition_counts(
            capture_first_argument(monkeypatch, extracts, "materialize", job)
        )[0]
        >= many_tasks
    )
    assert_tables_equal(job(), run_reference_sql("flows_by_any_direction", awkward))


def test_direction_sums_partition_count_scales_with_input_size(
    spark, awkward, many_tasks
):
    sums_df = cleaning.direction_sums(spark, awkward)
    assert (
        count_shuffles(sums_df) == 2
        and shuffle_partition_counts(sums_df)[0] >= many_tasks
    )
    assert_tables_equal(sums_df, run_reference_sql("direction_sums", awkward))


def test_export_margins_reuses_cleaning_partitions_to_aggregate_and_compare_years(
    spark, awkward, many_tasks, monkeypatch
):
    job = partial(trends.export_margins, spark, awkward)
    markets_df = capture_first_argument(monkeypatch, trends, "materialize", job)
    assert (
        count_shuffles(markets_df) == 2
    ), "one of the report and one of the totals per year and market"
    assert shuffle_partition_counts(markets_df)[0] >= many_tasks
    assert_tables_equal(job(), run_reference_sql("export_margins", awkward))


def test_growth_contributions_colocates_rows_by_month_and_leaf(
    spark, awkward, many_tasks, monkeypatch
):
    job = partial(trends.growth_contributions, spark, awkward)
    entries_df = capture_first_argument(
        monkeypatch, trends, "contributions_to_growth", job
    )
    assert shuffle_partition_counts(entries_df)[0] >= many_tasks
    key_partitions = set(
        sorted_rows(
            entries_df.selectExpr("string(month)", "leaf", "spark_partition_id()")
        )
    )
    assert len(key_partitions) == len({row[:2] for row in key_partitions})
    assert_tables_equal(job(), run_reference_sql("growth_contributions", awkward))
