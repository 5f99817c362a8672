"""Helpers for building small inputs and comparing tables."""

import itertools
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.definitions import build_sql_definition
from quayside.schemas import INPUT_SCHEMAS, REPORT_CELLS


def sample_dir(name: str) -> str:
    """Return the path to a sample dataset such as ``sf0.01``, or skip the test if it is missing."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not (Path(root) / name).is_dir():
        pytest.skip(f"TEST_DATA_DIR does not name a folder with the sample {name}")
    return str(Path(root) / name)


def report(
    kind: str, rows: Iterable[Sequence], first: int = 1, **file_metadata: object
) -> list[dict]:
    """Build raw report rows for a single download from cell values, with ``src_order`` starting at ``first``."""
    file_metadata = {
        "file_id": 1,
        "saved_at": datetime(2021, 1, 1),
        "batch_id": 1,
        **file_metadata,
    }
    return [
        {
            "src_order": src_order,
            **file_metadata,
            **dict(zip(REPORT_CELLS[kind], cells, strict=True)),
        }
        for src_order, cells in enumerate(rows, first)
    ]


def concordance(rows: Iterable[Sequence]) -> list[dict]:
    """Build concordance rows from (code, product name, path). A path is five category names or a five-letter string."""
    return [
        {
            "src_order": src_order,
            "hs10": code,
            "hs10_name": name,
            **{f"cat{level}_name": category for level, category in enumerate(path, 1)},
        }
        for src_order, (code, name, path) in enumerate(rows, 1)
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def month(offset: int) -> date:
    """Return the first day of the month ``offset`` months after January 2015."""
    return date(2015 + offset // 12, offset % 12 + 1, 1)


def make_flows_df(
    spark: SparkSession,
    keys: Sequence[str],
    measures: Sequence[str],
    rows: Iterable[Sequence],
) -> DataFrame:
    """Build a flows DataFrame from rows containing a month, string keys and numeric measures."""
    fields = [
        "month date",
        *(f"{key} string" for key in keys),
        *(f"{name} decimal(18,3)" for name in measures),
    ]
    measure_start = 1 + len(keys)
    typed_rows = [
        (
            *row[:measure_start],
            *(Decimal(f"{value:.3f}") for value in row[measure_start:]),
        )
        for row in rows
    ]
    return spark.createDataFrame(typed_rows, ", ".join(fields))


def run_reference_sql(name: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL definition in DuckDB on the inputs in ``folder``, substituting any tables in ``overrides``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows of a table in an order that does not depend on floating-point noise."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_key = repr(
            [value for value, is_float in zip(row, float_mask) if not is_float]
        )
        floats = (value for value, is_float in zip(row, float_mask) if is_float)
        return exact_key, [
            math.inf if value is None else float(f"{value:.9g}") for value in floats
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles must agree to nine significant digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def data_file_mtimes(folder: Path) -> dict[str, int]:
    """Map each data file under ``folder`` to its modification time, for detecting rewrites."""
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised by tests to simulate a crash."""


def crash_on_call(
    monkeypatch, target: object, name: str, call_number: int = 1, after: bool = False
) -> None:
    """Patch a function to raise ``Stopped`` on its nth call, running the original first if ``after`` is set."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, name, wrapper)
