"""Tests that rerunning a job on corrected, appended or late-arriving input matches a clean run."""

from datetime import datetime

import pyarrow.parquet as pq

from quayside.jobs import history, merges
from quayside.plans.flows import read_code_flows
from quayside.plans.history import prepare_hs10
from quayside.sources.month_store import MonthStore
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    data_file_mtimes,
    make_input_df,
    report,
    sorted_rows,
    write_inputs,
)


def make_hs10_rows(*rows):
    """Build raw HS10 rows from (batch ID, period, code, export amount) tuples."""
    return [
        report(
            "hs10",
            [(period, code, "x", "1", "1", kusd, "0", "0")],
            i,
            batch_id=batch_id,
        )[0]
        for i, (batch_id, period, code, kusd) in enumerate(rows)
    ]


UNCHANGED_ROWS = [
    (1, "2017.01", "a", "1"),
    (1, "2018.01", "a", "5"),
    (1, "2020.04", "a", "4"),
    (3, "2020.02", "a", "3"),
]
INITIAL_ROWS = [
    *UNCHANGED_ROWS,
    (1, "2018.01", "b", "12*"),
    (3, "2020.04", "b", "7"),
    (3, "2002.01", "c", "9"),
]
CORRECTED_ROWS = [
    (1, "2018.01", "b", "12"),
    (3, "2020.05", "b", "7"),
    (3, "2020.01", "c", "9"),
]
APPENDED_ROWS = [(3, "2020.02", "d", "8")]
LATE_ROWS = [(2, "2020.02", "e", "2"), (2, "2020.03", "e", "2")]


def test_month_store_and_totals_reflect_corrected_appended_and_late_rows(
    spark, tmp_path
):
    mtimes_2017 = []
    for run_index, rows in enumerate(
        [INITIAL_ROWS, [*UNCHANGED_ROWS, *CORRECTED_ROWS, *APPENDED_ROWS, *LATE_ROWS]]
    ):
        inputs = write_inputs(tmp_path / "in", raw_hs10=make_hs10_rows(*rows))
        for job in (history.hs10_month_store_load, history.hs6_totals_incremental):
            assert_tables_equal(
                job(spark, inputs, str(tmp_path)),
                run_reference_sql(job.__name__, inputs),
            )
        assert pq.read_table(tmp_path / "quarantine/raw_hs10").num_rows == 1 - run_index
        mtimes_2017.append(
            {
                name: mtime
                for name, mtime in data_file_mtimes(tmp_path).items()
                if "=2017" in name
            }
        )
    assert len(mtimes_2017[0]) == 2 and mtimes_2017[0] == mtimes_2017[1]
    assert_tables_equal(
        read_code_flows(spark, str(tmp_path)), read_code_flows(spark, inputs)
    )


def test_reload_reports_changes_and_is_idempotent(spark, warehouse, tmp_path):
    def reload(kusd):
        raw = make_input_df(
            spark,
            "raw_hs10",
            make_hs10_rows((1, "2020.01", "a", "1"), (1, "2020.01", "b", kusd)),
        )
        return sorted_rows(
            history.reload_history(warehouse, raw).select(
                "hs10", "status", "export_kusd"
            )
        )

    reload("2")
    assert reload(None) == [("a", "kept", 1), ("b", "added", None), ("b", "removed", 2)]
    mtimes = data_file_mtimes(tmp_path / "out/hs10_months")
    assert reload(None) == [("a", "kept", 1), ("b", "kept", None)]
    assert data_file_mtimes(tmp_path / "out/hs10_months") == mtimes


def test_table_stream_and_file_loads_never_overwrite_newer_data(spark, warehouse):
    store = MonthStore(warehouse)

    def load_and_read(source, batch_id, code):
        raw = make_input_df(
            spark, "raw_hs10", make_hs10_rows((batch_id, "2020.01", code, "1"))
        )
        if source == "stream":
            store.extend(prepare_hs10(raw))
        else:
            history.load_history(warehouse, raw, from_files=source == "files")
        return [row.hs10 for row in store.read().collect()]

    assert (
        load_and_read("stream", 5, "streamed")
        == load_and_read("table", 1, "old")
        == ["streamed"]
    )
    assert (
        load_and_read("files", 5, "filed")
        == load_and_read("table", 5, "old")
        == load_and_read("stream", 5, "old")
        == ["filed"]
    )
    assert load_and_read("table", 6, "next") == ["next"]


def test_upsert_applies_late_downloads_and_corrected_rows(spark, tmp_path):
    def make_row(index, saved_year, period, country, kusd):
        cells = [(period, country, "수출", "(a)", "1", kusd)]
        return report(
            "country_category", cells, index, saved_at=datetime(saved_year, 12, 30)
        )[0]

    unchanged = [
        make_row(1, 2019, "2019.01", "A", "1"),
        make_row(2, 2019, "2019.02", "A", "2"),
    ]
    initial = [
        make_row(3, 2021, "2019.02", "A", "3"),
        make_row(4, 2021, "2020.01", "A", "4"),
        make_row(5, 2021, "2002.01", "A", "5"),
    ]
    corrected = [
        make_row(3, 2021, "2019.02", "B", "3"),
        make_row(4, 2021, "2020.01", "A", "40"),
        make_row(5, 2021, "2020.02", "A", "5"),
    ]
    january_mtimes = []
    for rows in (initial, [*corrected, make_row(6, 2020, "2020.11", "A", "6")]):
        inputs = write_inputs(tmp_path / "in", raw_country_category=[*unchanged, *rows])
        current = merges.country_category_upsert(spark, inputs, str(tmp_path))
        assert_tables_equal(
            current, run_reference_sql("country_category_upsert", inputs)
        )
        january_mtimes.append(
            data_file_mtimes(
                tmp_path / merges.CURRENT_FIGURES_TABLE / "month=2019-01-01"
            )
        )
    assert january_mtimes[0] and january_mtimes[0] == january_mtimes[1]
