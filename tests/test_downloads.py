"""Test file ingestion jobs against a reference reader. The corrupted files are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quayside.cli import build_parser
from quayside.errors import MalformedRowsError, UnreadableFileError
from quayside.jobs import downloads as jobs
from quayside.quality.changes import concordance_edition_changes
from quayside.schemas import CATEGORY_NAME_COLUMNS, REPORT_CELLS
from quayside.sources import downloads, sheets
from quayside.stages.storing import downloaded_rows, workbook_sheet_rows
from quayside.streaming.loads import stream_report_files
from tests.files import (
    PREAMBLE,
    build_csv,
    expected_classification_rows,
    expected_reports,
    headers,
    build_workbook_from_xml,
    build_xlsx,
)
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_tables_equal,
    run_reference_sql,
    concordance,
    data_file_mtimes,
    sorted_rows,
    crash_on_call,
    write_inputs,
)

ROW = ["2020.10", "수출", '(a, "b"\nc)', " 007 ", "1,200"]


def read_archive(inputs):
    return pq.read_table(f"{inputs}/report_files.parquet").to_pylist()


def expected_ingested_rows(inputs):
    return [
        row
        for rows in expected_reports(read_archive(inputs)).values()
        for row in rows or []
    ]


def expected_raw_tables(inputs):
    """Build replacements for the five raw tables from the rows in the downloaded files."""
    rows = [
        {**row, "src_order": src_order, "batch_id": 10**6}
        for src_order, row in enumerate(expected_ingested_rows(inputs), 10**15)
    ]
    return {
        f"raw_{kind}": make_arrow_table(
            f"raw_{kind}", (r for r in rows if r["folder"] == kind)
        )
        for kind in REPORT_CELLS
    }


def assert_rows(result, expected):
    table = result.toArrow()
    assert table.num_rows
    assert_tables_equal(table, pa.Table.from_pylist(expected, table.schema))


def place(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


@pytest.mark.parametrize("job", [jobs.read_report_files, downloaded_rows])
def test_report_rows_match_reference_reader(spark, inputs, job):
    assert_rows(job(spark, inputs), expected_ingested_rows(inputs))


@pytest.mark.parametrize("job", [jobs.read_concordance_workbooks, workbook_sheet_rows])
def test_workbook_rows_match_reference_reader(spark, inputs, job):
    assert_rows(job(spark, inputs), expected_classification_rows(read_archive(inputs)))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.all_flows_from_files, "all_flows"),
        (jobs.country_category_from_files, "flows_by_country_category"),
    ],
)
def test_facts_from_files_equal_facts_from_tables(spark, inputs, job, table):
    assert_tables_equal(
        job(spark, inputs),
        run_reference_sql(table, inputs, **expected_raw_tables(inputs)),
    )


def test_downloads_load_as_latest_batch_and_enrichment_resumes_after_crash(
    spark, inputs, tmp_path, monkeypatch
):
    history = make_arrow_table(
        "raw_hs10", pq.read_table(f"{inputs}/raw_hs10.parquet").to_pylist()
    )
    expected = run_reference_sql(
        "flows_by_hs10",
        inputs,
        raw_hs10=pa.concat_tables([history, expected_raw_tables(inputs)["raw_hs10"]]),
    )
    crash_on_call(monkeypatch, jobs, "store_enriched_history")
    with pytest.raises(Stopped):
        jobs.hs10_load_from_files(spark, inputs, str(tmp_path))
    mtimes_before = data_file_mtimes(tmp_path / "hs10_months")
    assert_tables_equal(
        jobs.hs10_load_from_files(spark, inputs, str(tmp_path)), expected
    )
    assert data_file_mtimes(tmp_path / "hs10_months") == mtimes_before


def test_classifications_from_workbooks_match_those_from_concordance(spark, inputs):
    edition = make_arrow_table(
        "concordance", expected_classification_rows(read_archive(inputs))
    )
    bridge, category_short, category_long = (
        run_reference_sql(name, inputs, concordance=edition)
        for name in ("hs_bridge", "category_short", "category_long")
    )
    descriptions = {row[:5]: row[5] for row in sorted_rows(category_short)}
    hs6_lists = {row[:5]: row[6] for row in sorted_rows(category_long)}
    expected = [
        {
            **row,
            "description": descriptions.get(category_path := tuple(row.values())[:5]),
            "hs6_list": hs6_lists.get(category_path),
        }
        for row in bridge.to_pylist()
    ]
    assert_rows(jobs.classifications_from_workbooks(spark, inputs), expected)


def test_detects_concordance_edition_changes(spark, inputs):
    def get_first_row_per_code(rows):
        return {
            row["hs10"]: row
            for row in sorted(rows, key=lambda row: -row["src_order"])
            if row["hs10"] is not None
        }

    current = get_first_row_per_code(
        pq.read_table(f"{inputs}/concordance.parquet").to_pylist()
    )
    incoming = get_first_row_per_code(
        expected_classification_rows(read_archive(inputs))
    )
    flows = run_reference_sql("code_flows", inputs).to_pylist()
    expected = []
    for code in current.keys() | incoming.keys():
        old, new = current.get(code, {}), incoming.get(code, {})
        change_flags = {
            "added": not old,
            "retired": not new,
            "moved": any(old.get(n) != new.get(n) for n in CATEGORY_NAME_COLUMNS),
        }
        change_flags["renamed"] = old.get("hs10_name") != new.get("hs10_name")
        if any(change_flags.values()):
            volume = sum(
                flow["export_kusd"] + flow["import_kusd"]
                for flow in flows
                if flow["hs10"] == code
            )
            change = {
                "hs10": code,
                "change_type": max(change_flags, key=change_flags.get),
                "volume_kusd": float(volume),
            }
            for prefix, row in (("old", old), ("new", new)):
                change |= {
                    f"{prefix}_leaf": row.get("cat5_name"),
                    f"{prefix}_name": row.get("hs10_name"),
                }
            expected.append(change)
    assert_rows(concordance_edition_changes(spark, inputs), expected)


def test_file_stream_reports_status_of_every_file(spark, inputs):
    reports = expected_reports(read_archive(inputs))
    valid_rows = [
        row
        for row in run_reference_sql(
            "report_rows", inputs, **expected_raw_tables(inputs)
        ).to_pylist()
        if row["kind"] == "valid"
    ]
    expected = []
    for file in (file for file in read_archive(inputs) if file["file_id"] in reports):
        rows = reports[file["file_id"]]
        months = [
            row["month"] for row in valid_rows if row["file_id"] == file["file_id"]
        ]
        month_range = {
            "first_month": min(filter(None, months), default=None),
            "last_month": max(filter(None, months), default=None),
        }
        status = "rejected" if rows is None else "landed"
        expected.append(
            {
                **file,
                "status": status,
                "rows_landed": len(rows or []),
                "valid_rows": len(months),
                **month_range,
            }
        )
    assert_rows(stream_report_files(spark, inputs), expected)


def test_reads_download_folder_in_place_and_quarantines_bad_files(
    spark, empty, tmp_path
):
    grid = [*PREAMBLE, headers("category"), ROW]
    files = {
        "good.csv": build_csv(grid),
        "good (1).xlsx": build_xlsx([row[::-1] for row in grid]),
        "ignored.tmp": b"x",
    }
    files |= {
        "empty.csv": b"",
        "cut.xlsx": build_xlsx(grid)[:99],
        "narrow.csv": build_csv([row[:4] for row in grid]),
    }
    root = place(
        tmp_path / "my downloads",
        {f"category/{name}": content for name, content in files.items()},
    )
    reports_df = jobs.read_report_files(spark, empty, str(tmp_path / "out"), root)
    assert (
        sorted_rows(reports_df.select("row_no", *REPORT_CELLS["category"]))
        == [(6, *ROW)] * 2
    )
    assert reports_df.select("file_id").distinct().count() == 2
    reasons = dict(
        sorted_rows(
            spark.read.parquet(str(tmp_path / "out/quarantine/files/reports")).select(
                "file_name", "reason"
            )
        )
    )
    assert reasons.keys() == {"empty.csv", "cut.xlsx", "narrow.csv"}
    assert (
        "empty" in reasons["empty.csv"]
        and "workbook" in reasons["cut.xlsx"]
        and "금액" in reasons["narrow.csv"]
    )


def test_missing_download_folder_raises_before_writing(spark, empty, tmp_path):
    with pytest.raises(FileNotFoundError, match="download folders"):
        jobs.all_flows_from_files(
            spark, empty, str(tmp_path / "out"), str(tmp_path / "absent")
        )
    assert not (tmp_path / "out").exists()


def test_reads_new_format_with_custom_decoder(spark, tmp_path):
    def decode_tab_separated(content):
        return [
            (row_no, dict(enumerate(line.split("\t"))))
            for row_no, line in enumerate(content.decode().split("|"), 1)
        ]

    root = place(
        tmp_path,
        {
            "category/old.xls": "|".join(
                map("\t".join, [["title"], headers("category"), ROW])
            ).encode()
        },
    )
    reports_df = downloads.read_reports(
        spark, root, skip_rows=1, decoders={"xls": decode_tab_separated}
    )
    assert sorted_rows(reports_df.select("row_no", *REPORT_CELLS["category"])) == [
        (3, *ROW)
    ]


def test_strict_read_error_identifies_file_without_decoder(spark, tmp_path):
    root = place(
        tmp_path,
        {"category/good.csv": build_csv([*PREAMBLE, headers("category"), ROW])},
    )
    assert downloads.read_reports(spark, root, strict=True).count() == 1
    place(tmp_path, {"category/old.xls": b"binary"})
    assert downloads.read_reports(spark, root).count() == 1
    with pytest.raises(UnreadableFileError, match="category/old.xls: no decoder"):
        downloads.read_reports(spark, root, strict=True)


def test_decode_xlsx_handles_mixed_cell_types():
    shared_strings_xml = (
        "<si><r><t>a</t></r><r><t>b_x000D_</t></r><rPh><t>guide</t></rPh></si>"
    )
    rows_xml = '<row><c t="s"><v>0</v></c><c><v>12</v></c></row>'
    rows_xml += '<row r="4"><c r="AB4" t="str"><v>x</v></c><c r="AC4"/></row>'
    workbook = build_workbook_from_xml(
        rows_xml, shared_strings_xml, sheet="worksheets/other.xml"
    )
    assert list(sheets.decode_xlsx(workbook)) == [
        (1, {0: "ab\r", 1: "12"}),
        (4, {27: "x"}),
    ]


def test_decode_xlsx_reads_all_rows_across_chunks():
    grid = [[f"행 {i}", None, "x" * (i % 90 + 1)] for i in range(5000)]
    expected = [(row_no, {0: row[0], 2: row[2]}) for row_no, row in enumerate(grid, 1)]
    assert (
        list(sheets.decode_xlsx(build_xlsx(grid)))
        == list(sheets.decode_xlsx(build_xlsx(grid, True)))
        == expected
    )


def test_corrupted_workbook_raises_or_decodes_without_data_loss():
    workbook = build_xlsx([ROW] * 3)
    expected = list(sheets.decode_xlsx(workbook))
    for offset in range(len(workbook)):
        flipped = (
            workbook[:offset]
            + bytes([workbook[offset] ^ 0xFF])
            + workbook[offset + 1 :]
        )
        for corrupted in (workbook[:offset], flipped):
            try:
                rows = list(sheets.decode_xlsx(corrupted))
            except ValueError:
                continue
            assert rows == expected


def test_files_with_special_names_are_read_with_unique_ids(spark, tmp_path):
    content = build_csv([*PREAMBLE, headers("category"), ROW])
    names = (
        "_late.csv",
        ".dot.csv",
        "2020__export.csv",
        "2020__import.csv",
        "50% [a]+{b}.csv",
    )
    rows = downloads.read_reports(
        spark, place(tmp_path, {f"category/{name}": content for name in names})
    ).collect()
    assert len(rows) == len({row.file_id for row in rows}) == len(names)


def test_rejected_load_preserves_tables_and_records_reason(spark, tmp_path):
    def load_file(name, *amounts, **options):
        rows = [
            ["2020.10", "0101210000", "x", "1", "1", amount, "0", "0"]
            for amount in amounts
        ]
        root = place(
            tmp_path / name,
            {f"hs10/{name}": build_csv([*PREAMBLE, headers("hs10"), *rows])},
        )
        return jobs.hs10_load_from_files(
            spark, inputs, str(tmp_path / "out"), root, **options
        )

    def get_table_mtimes():
        return data_file_mtimes(tmp_path / "out/hs10_months") | data_file_mtimes(
            tmp_path / "out/flows_by_hs10"
        )

    inputs = write_inputs(
        tmp_path / "in", concordance=concordance([("0101210000", "x", "ABCDE")])
    )
    assert (
        load_file("good.xls", "5", decoders={"xls": sheets.decode_csv}, strict=True)
        .first()
        .export_kusd
        == 5
    )
    mtimes_before = get_table_mtimes()
    with pytest.raises(UnreadableFileError, match="hs10 has no readable file"):
        load_file("other.xls", "6")
    assert (
        "no decoder"
        in pq.read_table(tmp_path / "out/quarantine/files/hs10")["reason"][0].as_py()
    )
    with pytest.raises(MalformedRowsError):
        load_file("starred.csv", "6", "12*", strict=True)
    assert pq.read_table(tmp_path / "out/quarantine/rows/hs10")[
        "reason"
    ].to_pylist() == ["unreadable export_amount"]
    assert get_table_mtimes() == mtimes_before


def test_cli_resolves_decoders_by_import_path():
    arguments = [
        "read_report_files",
        "--input-dir",
        "in",
        "--decoders",
        "txt=quayside.sources.sheets:decode_csv",
    ]
    assert build_parser().parse_args(arguments).decoders == {"txt": sheets.decode_csv}
