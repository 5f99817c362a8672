"""Readers that load trade flows from the input tables for audits, analyses and models.

A flow has ``export_ton``, ``import_ton``, ``export_kusd`` and ``import_kusd`` as exact decimals, with
nulls replaced by 0. No classification is joined, so unmapped leaf categories and codes are included.
The readers return unaggregated, additive rows; each analysis aggregates them to its own grain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.aggregates import sum_by
from quayside.plans.history import build_code_entries, build_store_snapshot
from quayside.plans.reports import SERIES_KEYS, build_leaf_entries
from quayside.sources.filesystem import Location
from quayside.sources.month_store import MonthStore
from quayside.sources.tables import input_path, read_input
from quayside.sources.warehouse import Warehouse


def read_leaf_flows(spark: SparkSession, input_dir: str, *directions: str) -> DataFrame:
    """Read flows by ``month`` and ``leaf`` from the category reports."""
    return build_leaf_entries(read_input(spark, input_dir, "raw_category"), *directions)


def read_partner_flows(
    spark: SparkSession,
    input_dir: str,
    *directions: str,
    together: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Read flows by ``month``, ``country`` and ``leaf`` from the country-by-category reports.

    Rows are repartitioned by the keys in ``together``, so aggregations that include those keys reuse the
    same small partitions.
    """
    return build_leaf_entries(
        read_input(spark, input_dir, "raw_country_category"),
        *directions,
        together=together
    )


def read_code_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read flows by ``month``, ``hs10`` and ``hs6`` from the latest batch of each month.

    If ``input_dir`` has a month store and no ``raw_hs10`` (e.g. a warehouse), read the store and skip cleaning.
    """
    store = MonthStore(Warehouse(spark, input_dir))
    if (
        store.exists()
        and not Location(spark, input_path(input_dir, "raw_hs10")).exists()
    ):
        return build_code_entries(store.read())
    return build_code_entries(
        build_store_snapshot(read_input(spark, input_dir, "raw_hs10"))
    )


def with_year(flows_df: DataFrame) -> DataFrame:
    """Add a calendar ``year`` column derived from ``month``."""
    return flows_df.withColumn("year", F.year("month"))


def sum_positive_totals(
    flows_df: DataFrame, keys: list[str], measure: str
) -> DataFrame:
    """Sum ``measure`` by ``keys`` and keep only the groups with a positive total."""
    return sum_by(flows_df, keys, [measure]).filter(F.col(measure) > 0)
