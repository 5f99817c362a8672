"""Test job outputs, rerun idempotency and crash recovery."""

import csv
import re
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quayside import cli
from quayside.errors import MalformedRowsError, SchemaError
from quayside.jobs import classifications, extracts, facts, history, merges, refresh
from quayside.quality.rows import report_rejects
from quayside.schemas import HS6_NAME_COLUMNS
from quayside.sources import month_store
from quayside.stages.cleaning import direction_columns
from quayside.vocabulary import CLASSIFICATION_SHEETS
from tests.support import (
    Stopped,
    assert_tables_equal,
    run_reference_sql,
    data_file_mtimes,
    make_input_df,
    report,
    sorted_rows,
    sample_dir,
    crash_on_call,
    write_inputs,
)

DASHBOARD_HEADERS = "날짜,대분류,중분류,소분류,세분류,세세분류,설명,수출중량 (ton),수입중량 (ton),수입금액 (천$),수출금액 (천$),무역수지 (천$),무역규모 (천$)"


def make_hs10_batches(*batches):
    """Build raw HS10 rows from one list of (period, code, export amount) tuples per batch."""
    return [
        row
        for batch_id, rows in enumerate(batches, 1)
        for row in report(
            "hs10",
            [(p, code, "x", "1", "1", kusd, "0", "0") for p, code, kusd in rows],
            batch_id * 100,
            batch_id=batch_id,
        )
    ]


def test_category_job_stores_publishes_and_quarantines_idempotently(
    spark, awkward, tmp_path
):
    for _ in range(2):
        flows_df = facts.flows_by_category(spark, awkward, str(tmp_path))
    assert_tables_equal(
        pq.read_table(tmp_path / "flows_by_category"),
        run_reference_sql("flows_by_category", awkward),
    )
    serving = pq.read_table(tmp_path / "serving/category")
    assert (",".join(serving.column_names), serving.num_rows) == (
        DASHBOARD_HEADERS,
        flows_df.count(),
    )
    assert (
        next((tmp_path / "serving/category_dashboard").glob("*.csv"))
        .read_text("utf-8")
        .startswith(DASHBOARD_HEADERS)
    )

    malformed_ids = {
        row[1]
        for row in sorted_rows(run_reference_sql("report_rejects", awkward))
        if row[0] == "raw_category"
    }
    expected = [
        row
        for row in sorted_rows(pq.read_table(f"{awkward}/raw_category.parquet"))
        if row[0] in malformed_ids
    ]
    assert (
        expected
        and sorted_rows(pq.read_table(tmp_path / "quarantine/raw_category")) == expected
    )


def test_report_rejects_is_idempotent(spark, awkward, tmp_path):
    first_run = report_rejects(spark, awkward, str(tmp_path)).toArrow()
    assert_tables_equal(report_rejects(spark, awkward, str(tmp_path)), first_run)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "job", [classifications.hs_bridge, classifications.industry_ksic]
)
def test_tables_are_sorted_by_position_across_files(spark, sample, tmp_path, job):
    job(spark, sample, str(tmp_path))
    files = sorted(data_file_mtimes(tmp_path / job.__name__))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == sorted(positions)


def test_bridge_uses_rebuilt_hs6_names(spark, awkward, tmp_path):
    names = classifications.hs6_names_from_pages(
        spark, awkward, str(tmp_path)
    ).toArrow()
    bridge_df = classifications.hs_bridge(spark, awkward, str(tmp_path))
    assert_tables_equal(
        bridge_df, run_reference_sql("hs_bridge", awkward, hs6_names=names)
    )


def test_unknown_industry_sheet_columns_pass_through(spark, tmp_path):
    row = {
        "src_order": 1,
        "grc_code": "G",
        "industry_name": "x",
        "istans_codes": "11",
        "ksic_codes": "A",
        "rev. 10": "n",
    }
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "industry_source.parquet")
    assert classifications.industry_ksic(spark, str(tmp_path)).first()["rev. 10"] == "n"


def test_reports_headings_without_names_and_invalid_requests(spark, tmp_path):
    requests = [
        ("0101", "2020.01", "0"),
        ("01", "2020.01", "0"),
        ("0101", None, "0"),
        ("0101", "2020.01", "soon"),
    ]
    inputs = write_inputs(
        tmp_path / "in",
        concordance=[
            {"src_order": 1, "hs10": "0101210000"},
            {"src_order": 2, "hs10": "0102210000"},
        ],
        hs6_pages=[{"page_id": 1, "hs4": "0101", "html": "<p>no result</p>"}],
        hs_watchlist=[
            dict(zip(("request_id", "hs_code", "start_period", "end_period"), (n, *r)))
            for n, r in enumerate(requests)
        ],
    )
    classifications.hs6_names_from_pages(spark, inputs, str(tmp_path))
    extracts.hs10_watchlist_extract(spark, inputs, str(tmp_path))
    assert sorted_rows(pq.read_table(tmp_path / "reports/headings_without_names")) == [
        ("0101", 1),
        ("0102", 0),
    ]
    invalid_fields = {
        row[0]: row[-1].split()[0]
        for row in sorted_rows(pq.read_table(tmp_path / "reports/unusable_requests"))
    }
    assert invalid_fields == {1: "hs_code", 2: "start_period", 3: "end_period"}


def test_extract_filters_by_month_range_and_rerun_overwrites_both_datasets(
    spark, tmp_path
):
    rows = [
        ("2017.12", "수출", "(a)", "1", "1"),
        ("2018.01", "수출", "(a)", "1", "2"),
        ("2018.02", "수입", "(a)", "1", "3"),
    ]
    inputs = write_inputs(tmp_path / "in", raw_category=report("category", rows))

    def run_extract(end):
        return sorted_rows(
            extracts.category_report_extract(
                spark, inputs, str(tmp_path), "2018.01", end
            ).select("dataset", "kusd")
        )

    assert run_extract(None) == [
        ("신성질별 수입실적_2018", 3),
        ("신성질별 수출실적_2018", 2),
    ]
    assert run_extract("2018.01") == [("신성질별 수출실적_2018", 2)]
    assert len(list((tmp_path / "extracts").iterdir())) == 2


def test_wide_table_has_two_columns_per_direction(spark, sample, tmp_path):
    extracts.flows_by_any_direction(spark, sample, str(tmp_path))
    wide_table = pq.read_table(tmp_path / "flows_by_any_direction")
    headers = [
        direction + measure
        for direction in ("수입", "수출", "재수입", "재수출")
        for measure in ("중량 (ton)", "금액 (천$)")
    ]
    assert wide_table.column_names == ["month", "country", *headers]
    assert_tables_equal(direction_columns(spark, sample), wide_table)


@pytest.mark.parametrize("after_writing", [False, True])
def test_month_store_load_resumes_after_crash(
    spark, tmp_path, monkeypatch, after_writing
):
    raw_rows = make_hs10_batches(
        [("2020.01", "a", "1"), ("2020.02", "a", "1")],
        [("2020.02", "b", "2"), (None, "b", "2")],
        [("2020.03", "c", "3")],
    )
    inputs = write_inputs(tmp_path / "in", raw_hs10=raw_rows)
    crash_on_call(monkeypatch, month_store, "write_months", 2, after_writing)
    with pytest.raises(Stopped):
        history.hs10_month_store_load(spark, inputs, str(tmp_path))
    january_mtimes = data_file_mtimes(tmp_path / "hs10_months/month=2020-01-01")
    assert_tables_equal(
        history.hs10_month_store_load(spark, inputs, str(tmp_path)),
        run_reference_sql("hs10_month_store_load", inputs),
    )
    assert (
        january_mtimes
        and data_file_mtimes(tmp_path / "hs10_months/month=2020-01-01")
        == january_mtimes
    )
    assert pq.read_table(tmp_path / "quarantine/raw_hs10")["src_order"].to_pylist() == [
        201
    ]


def test_incremental_totals_overwrite_only_affected_year_partitions(spark, tmp_path):
    batches = [
        [
            ("2018.01", "a", "1"),
            ("2019.01", "a", "2"),
            ("2020.01", "a", "4"),
            ("2020.02", "b", "8"),
        ]
    ]
    history.hs6_totals_incremental(
        spark,
        write_inputs(tmp_path / "first", raw_hs10=make_hs10_batches(*batches)),
        str(tmp_path),
    )
    mtimes_before = data_file_mtimes(tmp_path / "hs6_yearly_totals/year=2018")
    updated_inputs = write_inputs(
        tmp_path / "later",
        raw_hs10=make_hs10_batches(
            *batches, [("2019.01", None, "5"), ("2020.02", "a", "16")]
        ),
    )
    for _ in range(2):
        totals_df = history.hs6_totals_incremental(spark, updated_inputs, str(tmp_path))
        assert sorted_rows(
            totals_df.select("year", "hs6", "months", "export_kusd")
        ) == [(2018, "a", 1, 1), (2020, "a", 2, 20)]
    assert (
        mtimes_before
        and data_file_mtimes(tmp_path / "hs6_yearly_totals/year=2018") == mtimes_before
    )


def test_merge_figures_is_idempotent_and_order_independent(spark, warehouse):
    def make_download_df(day, *amounts):
        rows = [
            ("2020.01", "A", "수출", f"({leaf})", "1", amount)
            for leaf, amount in zip("ab", amounts)
        ]
        return make_input_df(
            spark,
            "raw_country_category",
            report(
                "country_category", rows, -day * 10, saved_at=datetime(2021, 1, day)
            ),
        )

    for raw_df in (
        make_download_df(2, None),
        make_download_df(1, "5", "6"),
        make_download_df(1, "5", "6"),
    ):
        merges.merge_figures(warehouse, raw_df)
    assert sorted_rows(
        warehouse.read(merges.CURRENT_FIGURES_TABLE).select("leaf", "kusd")
    ) == [("a", None), ("b", 6)]


def test_hs6_names_upsert_is_idempotent(spark, awkward, tmp_path):
    first_run = merges.hs6_names_upsert(spark, awkward, str(tmp_path)).toArrow()
    second_run = merges.hs6_names_upsert(spark, awkward, str(tmp_path)).toArrow()
    assert_tables_equal(
        second_run.select(HS6_NAME_COLUMNS), first_run.select(HS6_NAME_COLUMNS)
    )
    assert set(second_run["status"].to_pylist()) == {"unchanged", "kept"}


def assert_refreshed(summary_df, inputs, output_dir):
    names = run_reference_sql("hs6_names_from_pages", inputs)
    rows = summary_df.collect()
    assert len(rows) == 12
    for row in rows:
        expected = run_reference_sql(row.table_name, inputs, hs6_names=names)
        assert_tables_equal(pq.read_table(output_dir / row.table_name), expected)
        assert row.row_count == expected.num_rows
        for amount_column in ("export_kusd", "import_kusd"):
            values = (
                expected[amount_column].drop_null().to_pylist()
                if amount_column in expected.column_names
                else []
            )
            assert row[amount_column] == (
                pytest.approx(sum(values), rel=1e-12) if values else None
            )


def test_full_refresh_builds_all_twelve_tables(spark, inputs, tmp_path):
    assert_refreshed(
        refresh.full_refresh(spark, inputs, str(tmp_path)), inputs, tmp_path
    )


def test_resumed_refresh_skips_completed_tables_and_rebuilds_incomplete_ones(
    spark, tmp_path, monkeypatch
):
    inputs = sample_dir("sf0.001")
    crash_on_call(monkeypatch, classifications, "store_bridge", after=True)
    with pytest.raises(Stopped):
        refresh.full_refresh(spark, inputs, str(tmp_path))
    (tmp_path / "flows_by_product/_SUCCESS").unlink()
    mtimes_before = {
        name: data_file_mtimes(tmp_path / name)
        for name in ("category_long", "hs10_months", "hs_bridge", "flows_by_product")
    }
    assert_refreshed(
        refresh.full_refresh(spark, inputs, str(tmp_path)), inputs, tmp_path
    )
    assert [
        name
        for name, mtimes in mtimes_before.items()
        if data_file_mtimes(tmp_path / name) != mtimes
    ] == ["hs_bridge", "flows_by_product"]


def test_refresh_detects_changed_input(spark, tmp_path):
    for amount in ("1", "22"):
        inputs = write_inputs(
            tmp_path / "in",
            raw_country=report(
                "country", [("2020.01", "A", "1", "1", amount, "0", "0")]
            ),
        )
        summary_df = refresh.full_refresh(
            spark, inputs, str(tmp_path / "out"), strict=True
        )
    assert summary_df.filter("table_name = 'all_flows'").first().export_kusd == 22


def test_strict_refresh_fails_before_overwriting_any_table(spark, awkward, tmp_path):
    with pytest.raises(MalformedRowsError, match="in raw_category"):
        refresh.full_refresh(spark, awkward, str(tmp_path), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["quarantine"]


def test_refresh_validates_all_input_schemas_before_writing(spark, tmp_path):
    inputs = write_inputs(tmp_path / "in")
    pq.write_table(pa.table({"hsc": ["01"]}), tmp_path / "in/industry_hs.parquet")
    with pytest.raises(SchemaError, match="isc5"):
        refresh.full_refresh(spark, inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_passes_options_to_job(spark, sample, tmp_path):
    cli.main(
        [
            "category_report_extract",
            "--input-dir",
            sample,
            "--start",
            "2020.12",
            "--save-as",
            str(tmp_path / "r"),
        ]
    )
    assert {str(month) for month in pq.read_table(tmp_path / "r")["month"]} == {
        "2020-12-01"
    }


def test_cli_exits_with_error_message_on_validation_failure(spark, awkward):
    with pytest.raises(SystemExit, match="full_refresh: malformed rows"):
        cli.main(["full_refresh", "--input-dir", awkward, "--strict"])


def test_upserted_names_propagate_to_bridge_mapping_and_history(
    spark, awkward, tmp_path
):
    summary = merges.bridge_name_refresh(spark, awkward, str(tmp_path)).toArrow()
    names = run_reference_sql("hs6_names_upsert", awkward).select(HS6_NAME_COLUMNS)
    expected = {"old_bridge_rows": run_reference_sql("hs_bridge", awkward)}
    for kind, table in {
        "bridge": "hs_bridge",
        "mapping": "hs_industry_map",
        "history": "flows_by_hs10",
    }.items():
        expected[f"{kind}_rows"] = run_reference_sql(table, awkward, hs6_names=names)
        assert_tables_equal(pq.read_table(tmp_path / table), expected[f"{kind}_rows"])
    for column, table in expected.items():
        row_counts = {
            row[:2]: row[2]
            for row in sorted_rows(summary.select(["hs6", "hs6_name", column]))
            if row[2]
        }
        assert row_counts == Counter(sorted_rows(table.select(["hs6", "hs6_name"])))
    assert summary["old_bridge_rows"] != summary["bridge_rows"]
    assert_tables_equal(
        classifications.hs_bridge(spark, awkward, str(tmp_path)),
        expected["bridge_rows"],
    )


def test_published_classification_tables_round_trip_with_korean_headers(
    spark, inputs, tmp_path
):
    published = classifications.publish_classification_tables(
        spark, inputs, str(tmp_path)
    ).toArrow()
    names = run_reference_sql("hs6_names_from_pages", inputs)
    for table, sheet in CLASSIFICATION_SHEETS.items():
        expected = run_reference_sql(table, inputs, hs6_names=names)
        columns = [name for name in expected.column_names if name != "position"]
        actual = published.filter(pc.field("sheet") == sheet).select(
            [re.sub(r"(cat\d)_name", r"\1", c) for c in columns]
        )
        assert sorted_rows(actual) == sorted_rows(expected.select(columns))
    assert (
        "GRC Code|industry_name|ISTANS Code|10차 KSIC"
        in published["headers"].to_pylist()
    )
    part_files = sorted((tmp_path / "serving/sheets/istans_ksic").glob("*.csv"))
    grc_codes = [
        row["GRC Code"]
        for file in part_files
        for row in csv.DictReader(file.read_text("utf-8").splitlines(True))
    ]
    assert list(filter(None, grc_codes)) == sorted(filter(None, grc_codes))
