"""Jobs that maintain the 10-digit HS history, partitioned by month, and the tables derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import total
from quayside.jobs.classifications import bridge_rows, get_current_names
from quayside.jobs.quarantine import quarantine_rejected
from quayside.operators.columns import cast_decimals_to_double, project_view
from quayside.operators.filters import drop_null_codes
from quayside.operators.reshape import union_tagged
from quayside.plans import facts
from quayside.plans.history import validate_hs10
from quayside.schemas import FLOW_MEASURES, VIEWS
from quayside.session import concurrently
from quayside.sources.month_store import MonthStore
from quayside.sources.scratch import materialize, release_materialized
from quayside.sources.tables import (
    truncate_partitions,
    read_input,
    read_inputs,
    write_partitions,
)
from quayside.sources.warehouse import Warehouse, partition_filter, partition_values

YEARLY_TOTALS_TABLE = "hs6_yearly_totals"


def load_history(
    warehouse: Warehouse, raw_df: DataFrame, commits: int = 1, from_files: bool = False
) -> MonthStore:
    """Validate the rows once, load the valid ones into the month store and quarantine the rest."""
    store = MonthStore(warehouse)
    validated_df = materialize(validate_hs10(raw_df))
    concurrently(
        warehouse.spark,
        lambda: store.load_screened(validated_df, commits, from_files),
        lambda: quarantine_rejected(
            warehouse, "hs10_files" if from_files else "raw_hs10", validated_df
        ),
    )
    release_materialized(validated_df)
    return store


def reload_history(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Run ``load_history`` and return a diff of the store, with each row's ``status``: kept, removed or added."""
    before_df = materialize(MonthStore(warehouse).read())
    snapshots = union_tagged(
        {"removed": before_df, "added": load_history(warehouse, raw_df).read()},
        "status",
    )
    status = F.when(F.count("*") > 1, "kept").otherwise(F.min("status")).alias("status")
    return cast_decimals_to_double(
        snapshots.groupBy(*VIEWS["hs10_history"]).agg(status)
    )


def store_enriched_history(warehouse: Warehouse, bridge: DataFrame) -> DataFrame:
    """Overwrite ``flows_by_hs10`` with the full month store joined to the bridge table, and return it."""
    return warehouse.replace(
        "flows_by_hs10", facts.build_hs10_facts(MonthStore(warehouse).read(), bridge)
    )


def compute_yearly_totals(history: DataFrame) -> DataFrame:
    """Sum the flow measures by year and HS6 code, excluding rows without a code."""
    sums = (total(measure).alias(measure) for measure in FLOW_MEASURES)
    grouped = drop_null_codes(history, "hs6").groupBy(
        F.year("month").alias("year"), "hs6"
    )
    return grouped.agg(F.countDistinct("month").alias("months"), *sums)


def refresh_yearly_totals(warehouse: Warehouse) -> None:
    """Recompute the totals for years that changed in the month store, regardless of which job changed them."""
    store = MonthStore(warehouse)
    path = warehouse.path(YEARLY_TOTALS_TABLE)
    fingerprints = store.year_fingerprints()
    last_fingerprints = warehouse.recall(YEARLY_TOTALS_TABLE)
    if changed_years := {
        year
        for year in fingerprints
        if fingerprints[year] != last_fingerprints.get(year)
    }:
        totals = materialize(
            compute_yearly_totals(store.read()).filter(
                partition_filter("year", changed_years)
            )
        )
        write_partitions(totals, path, "year")
        truncate_partitions(
            totals, path, "year", changed_years - set(partition_values(totals, "year"))
        )
        warehouse.remember(YEARLY_TOTALS_TABLE, fingerprints)
        release_materialized(totals)


def hs10_month_store_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, commits: int = 3
) -> DataFrame:
    """Load new and corrected batches of 10-digit statistics into the month store and return its full contents."""
    store = load_history(
        Warehouse(spark, output_dir), read_input(spark, input_dir, "raw_hs10"), commits
    )
    return project_view(store.read(), "hs10_history")


def flows_by_hs10(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the month store and rebuild the full history with categories, HS names and values per ton."""
    raw_df, concordance, names = read_inputs(
        spark, input_dir, "raw_hs10", "concordance", "hs6_names"
    )
    warehouse = Warehouse(spark, output_dir)
    _, bridge = concurrently(
        spark,
        lambda: load_history(warehouse, raw_df),
        lambda: bridge_rows(concordance, get_current_names(warehouse, names)),
    )
    return store_enriched_history(warehouse, bridge)


def hs6_totals_incremental(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update yearly totals per 6-digit code, rewriting only the years affected by a new batch.

    Any backlog is applied first, then the latest batch as a separate step.
    """
    raw_df = read_input(spark, input_dir, "raw_hs10")
    warehouse = Warehouse(spark, output_dir)
    store = MonthStore(warehouse)
    validated_df = materialize(validate_hs10(raw_df))
    batch_id = F.col("batch_id")
    latest_batch_id = validated_df.agg(F.max(batch_id)).first()[0]
    for batches_df in (
        validated_df.filter(batch_id < F.lit(latest_batch_id)),
        validated_df,
    ):
        store.load_screened(batches_df)
        refresh_yearly_totals(warehouse)
    release_materialized(validated_df)
    return cast_decimals_to_double(
        warehouse.read_partitions(
            YEARLY_TOTALS_TABLE, compute_yearly_totals(store.read()).schema
        )
    )
