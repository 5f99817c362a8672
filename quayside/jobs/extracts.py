"""Jobs that filter or reshape the reports into extracts for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.months import parse_period
from quayside.operators.aggregates import pivot_dynamic, pivot_values, sum_by
from quayside.operators.columns import (
    cast_decimals_to_double,
    project_view,
    quoted,
    rename_columns,
)
from quayside.operators.filters import filter_direction, filter_months
from quayside.operators.joins import filter_hs_codes
from quayside.operators.reshape import union_tagged
from quayside.plans.history import validate_watchlist, build_store_snapshot
from quayside.plans.reports import SERIES_KEYS, MEASURE_RENAMES, clean_rows
from quayside.session import concurrently
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input, read_inputs
from quayside.sources.warehouse import Warehouse
from quayside.vocabulary import EXPORT, EXTRACT_DATASET, IMPORT


def hs10_watchlist_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the 10-digit history matching the watchlist's codes and months, and report invalid requests."""
    watchlist, raw_df = read_inputs(spark, input_dir, "hs_watchlist", "raw_hs10")
    warehouse = Warehouse(spark, output_dir)
    requests = validate_watchlist(watchlist)
    invalid_requests = requests.filter(F.col("problem").isNotNull()).select(
        *watchlist.columns, "problem"
    )
    matched_df = filter_hs_codes(
        build_store_snapshot(raw_df), requests.filter(F.col("problem").isNull())
    )
    extract, _ = concurrently(
        spark,
        lambda: warehouse.replace(
            "extracts/hs10_watchlist", project_view(matched_df, "hs10_history")
        ),
        lambda: warehouse.replace("reports/unusable_requests", invalid_requests),
    )
    return extract


def category_report_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: str = "2019.01",
    end: str | None = None,
) -> DataFrame:
    """Write the category report from ``start`` through ``end`` as separate export and import datasets."""
    df = filter_months(
        clean_rows(read_input(spark, input_dir, "raw_category"), "period"), start, end
    )
    df = cast_decimals_to_double(
        rename_columns(df, MEASURE_RENAMES).select(
            "month", "direction", "label", "ton", "kusd"
        )
    )
    warehouse = Warehouse(spark, output_dir)
    year = parse_period(start).year
    names = {
        direction: EXTRACT_DATASET.format(direction=direction, year=year)
        for direction in (EXPORT, IMPORT)
    }
    write_tasks = (
        partial(warehouse.replace, f"extracts/{name}", filter_direction(df, direction))
        for direction, name in names.items()
    )
    return union_tagged(dict(zip(names.values(), concurrently(spark, *write_tasks))))


def flows_by_any_direction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write partner totals pivoted to a weight and an amount column per direction, including re-exports.

    The pivoted table's schema depends on the data, so the result is returned in long format.
    """
    keys = ["month", "country"]
    df = clean_rows(
        read_input(spark, input_dir, "raw_country_category"),
        "period",
        together=SERIES_KEYS,
    )
    totals = materialize(
        cast_decimals_to_double(sum_by(df, [*keys, "direction"], ["weight", "amount"]))
    )
    directions = pivot_values(totals, "direction")
    pivoted_df = pivot_dynamic(totals, keys, "direction", directions)
    pivoted_df = Warehouse(spark, output_dir).replace(
        "flows_by_any_direction", pivoted_df
    )
    if not directions:
        return rename_columns(totals, MEASURE_RENAMES)
    measure_columns = pivoted_df.columns[len(keys) :]
    direction_structs = (
        F.struct(
            F.lit(direction).alias("direction"),
            quoted(ton_col).alias("ton"),
            quoted(kusd_col).alias("kusd"),
        )
        for direction, ton_col, kusd_col in zip(
            directions, measure_columns[::2], measure_columns[1::2]
        )
    )
    return pivoted_df.select(*keys, F.inline(F.array(*direction_structs)))
