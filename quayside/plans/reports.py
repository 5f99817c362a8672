"""Validate, deduplicate and cast raw report rows for aggregation.

A report row is a *total* (the file's grand total), a *subtotal* (a heading above leaf categories),
*malformed* (an unparseable period or measure) or *valid*. The functions here accept any of the five
report types and adapt to the columns present.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.months import cast_month, is_bad_period
from quayside.functions.numbers import cast_number, is_bad_number
from quayside.functions.text import is_leaf_label, unwrap_label
from quayside.operators.aggregates import dedupe, split_by_direction
from quayside.operators.columns import transform_matching_columns, matching_columns
from quayside.operators.filters import (
    drop_null_codes,
    drop_totals,
    filter_direction,
    filter_leaf_rows,
)
from quayside.operators.joins import SALT_COLUMN, salt_bucket
from quayside.operators.partitioning import spread
from quayside.schemas import FLOW_MEASURES, REPORT_CELLS
from quayside.vocabulary import EXPORT, GRAND_TOTAL, IMPORT, REPORT_HEADERS

_DECIMAL_CELLS = ("weight", "amount", "balance")
_INTEGER_CELLS = ("_count",)

# Maps each raw measure column to the unit-suffixed name used after casting.
MEASURE_RENAMES = {
    "weight": "ton",
    "amount": "kusd",
    "export_weight": "export_ton",
    "import_weight": "import_ton",
    "export_amount": "export_kusd",
    "import_amount": "import_kusd",
    "balance": "balance_kusd",
}

# Each (leaf, country) pair has only a few rows per month regardless of report size, so these keys avoid partition skew.
SERIES_KEYS = ("leaf", "country")


def select_report(landed_df: DataFrame, report_type: str) -> DataFrame:
    """Select the landed rows of one report type, with its report columns and lineage columns."""
    return landed_df.filter(F.col("folder") == report_type).select(
        "file_id", "row_no", *REPORT_CELLS[report_type]
    )


def get_report_columns(report: DataFrame) -> list[str]:
    """Return the names of the source report's columns, excluding lineage columns."""
    return [name for name in report.columns if name in REPORT_HEADERS]


def invalid_cell_flags(report: DataFrame) -> dict[str, Column]:
    """Map the period and each measure column to a predicate that is true when its value cannot be parsed."""
    data_df = report.select(*get_report_columns(report))
    return {
        "period": is_bad_period("period"),
        **{
            name: is_bad_number(name, whole=True)
            for name in matching_columns(data_df, _INTEGER_CELLS)
        },
        **{
            name: is_bad_number(name)
            for name in matching_columns(data_df, _DECIMAL_CELLS)
        },
    }


def _is_malformed(report: DataFrame) -> Column:
    return reduce(or_, invalid_cell_flags(report).values())


def classify_row(report: DataFrame) -> Column:
    """Classify each row as 'total', 'subtotal', 'malformed' or 'valid', in that order of precedence."""
    row_type = F.when(F.col("period") == GRAND_TOTAL, "total")
    if "label" in report.columns:
        row_type = row_type.when(~is_leaf_label("label"), "subtotal")
    return row_type.when(_is_malformed(report), "malformed").otherwise("valid")


def _filter_detail_rows(report: DataFrame) -> DataFrame:
    df = drop_totals(report)
    return filter_leaf_rows(df) if "label" in report.columns else df


def malformed_rows(report: DataFrame) -> DataFrame:
    """Return the detail rows that contain an unparseable value, unchanged."""
    return _filter_detail_rows(report).filter(_is_malformed(report))


def is_unloadable(report: DataFrame) -> Column:
    """Return a predicate that is true when a detail row is malformed or has a null period."""
    return _is_malformed(report) | F.col("period").isNull()


def rejection_reason(report: DataFrame) -> Column:
    """Build an error message listing the unparseable columns of a malformed row."""
    invalid_cols = (
        F.when(is_invalid, name)
        for name, is_invalid in invalid_cell_flags(report).items()
    )
    return F.concat(F.lit("unreadable "), F.concat_ws(", ", *invalid_cols))


def filter_valid_rows(report: DataFrame, *required_cols: str) -> DataFrame:
    """Return the valid rows with non-null ``required_cols``, leaving values as strings."""
    return drop_null_codes(_filter_detail_rows(report), *required_cols).filter(
        ~_is_malformed(report)
    )


def cast_report_columns(df: DataFrame) -> DataFrame:
    """Cast ``filter_valid_rows`` output: numeric measures, ``period`` to ``month``, and ``leaf`` from any ``label``."""
    df = transform_matching_columns(df, _DECIMAL_CELLS, cast_number)
    df = transform_matching_columns(
        df, _INTEGER_CELLS, partial(cast_number, whole=True)
    )
    if "label" in df.columns:
        df = df.withColumn("leaf", unwrap_label("label"))
    return df.withColumn("month", cast_month("period")).drop("period")


def valid_rows(report: DataFrame, *required_cols: str) -> DataFrame:
    """Return the valid rows with non-null ``required_cols``, with ``month``, ``leaf`` and numeric measures."""
    return cast_report_columns(filter_valid_rows(report, *required_cols))


def _repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition raw rows by ``keys``, adding derived key columns afterwards to reduce shuffle size."""
    derived_keys = {"leaf": unwrap_label("label"), SALT_COLUMN: salt_bucket("period")}
    added_cols = {key: derived_keys[key] for key in keys if key in derived_keys}
    return spread(df, *(derived_keys.get(key, key) for key in keys)).withColumns(
        added_cols
    )


def clean_rows(
    report: DataFrame,
    *required_cols: str,
    keep_order: bool = False,
    together: Sequence[str] = ()
) -> DataFrame:
    """Return ``valid_rows`` with duplicates from repeated downloads removed.

    Rows are compared as raw strings, so both an original value and its revision are kept. With ``keep_order``,
    each row retains the ``src_order`` of its first occurrence. ``together`` lists the partition keys: report
    columns, ``leaf`` or ``SALT_COLUMN`` (derived from the period). Deduplication shuffles on these keys, so later
    aggregations that include them reuse the partitioning. With or without them, parallelism scales with report size.
    """
    order_cols = ["src_order"] if keep_order else []
    df = filter_valid_rows(report, *required_cols).select(
        *get_report_columns(report), *order_cols
    )
    return cast_report_columns(
        dedupe(
            _repartition_by_keys(df, together) if together else df,
            *order_cols,
            few_repeats=not together
        )
    )


def build_leaf_entries(
    report: DataFrame, *directions: str, together: Sequence[str] = ()
) -> DataFrame:
    """Convert a category report's cleaned export and import rows to additive rows of the four flow measures.

    Rows are left unaggregated, so an analysis can aggregate to the grain it needs in one shuffle. Pass a
    single direction to filter out the other at the scan.
    """
    partner_cols = ["country"] if "country" in report.columns else []
    filtered_df = filter_direction(report, *(directions or (EXPORT, IMPORT)))
    cleaned_df = clean_rows(filtered_df, "period", *partner_cols, together=together)
    return split_by_direction(cleaned_df).select(
        "month", *partner_cols, "leaf", *FLOW_MEASURES
    )
