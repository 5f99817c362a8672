"""Jobs that upsert newer records into an existing table instead of rebuilding it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import total
from quayside.jobs import classifications
from quayside.jobs.classifications import CURRENT_NAMES_TABLE
from quayside.jobs.history import load_history, store_enriched_history
from quayside.jobs.quarantine import quarantine
from quayside.operators.aggregates import content_digest
from quayside.operators.columns import cast_decimals_to_double, rename_columns
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import first_per_key
from quayside.operators.reshape import union_tagged
from quayside.plans.classifications import get_distinct_headings, extract_page_records
from quayside.plans.reports import MEASURE_RENAMES, valid_rows
from quayside.schemas import AMOUNT_COLUMNS, HS6_NAME_COLUMNS
from quayside.session import concurrently
from quayside.sources.scratch import materialize, release_materialized
from quayside.sources.tables import read_input, read_inputs, write_months
from quayside.sources.warehouse import Warehouse, partition_filter

CURRENT_FIGURES_TABLE = "country_category_current"

_VERSION_COLUMNS = ["saved_at", "src_order"]
_FIGURE_KEY_COLUMNS = ["month", "country", "direction", "leaf"]


def newest_figures(df: DataFrame) -> DataFrame:
    """Deduplicate figures by key, keeping the most recently downloaded version."""
    return first_per_key(
        df, _FIGURE_KEY_COLUMNS, [F.desc("saved_at"), F.desc("src_order")]
    )


def extract_figure_versions(raw_df: DataFrame) -> DataFrame:
    """Return the valid country-by-category rows that have a complete key, with their download timestamps."""
    valid_df = rename_columns(
        valid_rows(raw_df, "period", "country", "direction"), MEASURE_RENAMES
    )
    return valid_df.select(*_FIGURE_KEY_COLUMNS, "ton", "kusd", "src_order", "saved_at")


def _merge_latest_figures(stored: DataFrame, new: DataFrame) -> DataFrame:
    return newest_figures(stored.unionByName(new))


def _create_figures_table(warehouse: Warehouse, versions: DataFrame) -> None:
    """Bulk load the rows downloaded in prior years, then merge in those from the latest year."""
    is_prior_year = (
        F.year("saved_at") < versions.agg(F.max(F.year("saved_at"))).first()[0]
    )
    write_months(
        newest_figures(versions.filter(is_prior_year)),
        warehouse.path(CURRENT_FIGURES_TABLE),
    )
    warehouse.merge(
        CURRENT_FIGURES_TABLE,
        versions.filter(~is_prior_year),
        _merge_latest_figures,
        "month",
    )


def merge_figures(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Upsert report rows into the current figures, rewriting only months whose input changed since the last merge.

    Each stored row keeps its download timestamp and source position, so replayed, late and out-of-order rows
    are safe to merge. A corrected row replaces its previous version, even if its key has changed.
    """
    warehouse.finish_merge(CURRENT_FIGURES_TABLE)
    versions = materialize(extract_figure_versions(raw_df), small_splits=True)
    last_digests = warehouse.recall(CURRENT_FIGURES_TABLE)
    digests = dict(
        versions.groupBy(F.col("month").cast("string"))
        .agg(content_digest(versions.columns))
        .collect()
    )

    def apply_corrections(stored: DataFrame, new: DataFrame) -> DataFrame:
        return _merge_latest_figures(
            stored.join(raw_df.hint("merge"), _VERSION_COLUMNS, "left_anti"), new
        )

    if changed_months := {
        month
        for month in last_digests | digests
        if last_digests.get(month) != digests.get(month)
    }:
        warehouse.remember(
            CURRENT_FIGURES_TABLE,
            last_digests | dict.fromkeys(changed_months, "unfinished"),
        )
        if (warehouse.root / CURRENT_FIGURES_TABLE).exists():
            updates = versions.filter(partition_filter("month", changed_months))
            warehouse.merge(
                CURRENT_FIGURES_TABLE,
                updates,
                apply_corrections,
                "month",
                changed_months,
            )
        elif digests:
            _create_figures_table(warehouse, versions)
        warehouse.remember(CURRENT_FIGURES_TABLE, digests)
    release_materialized(versions)


def country_category_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest figure per month, partner, direction and leaf category, so revisions replace old values."""
    raw_df = read_input(spark, input_dir, "raw_country_category")
    warehouse = Warehouse(spark, output_dir)
    concurrently(
        spark,
        lambda: merge_figures(warehouse, raw_df),
        lambda: quarantine(warehouse, "raw_country_category", raw_df),
    )
    current_df = warehouse.read_partitions(
        CURRENT_FIGURES_TABLE, extract_figure_versions(raw_df).schema
    )
    return cast_decimals_to_double(
        current_df.select(*_FIGURE_KEY_COLUMNS, "ton", "kusd", "src_order")
    )


def get_latest_names(records: DataFrame) -> DataFrame:
    """Return the latest record with a non-empty name for each HS6 code, by save time, page and record number."""
    valid_df = records.filter((F.col("hs6") != "") & (F.col("hs6_name") != ""))
    latest_df = first_per_key(
        valid_df, ["hs6"], [F.desc("saved_at"), F.desc("page_id"), F.desc("record_no")]
    )
    return latest_df.select(*HS6_NAME_COLUMNS)


def merged_names(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming records, replacing all stored rows with the same code, and record the outcome in ``status``."""
    stored = stored.select(*HS6_NAME_COLUMNS).distinct()
    incoming = incoming.select(*HS6_NAME_COLUMNS)
    record = F.struct(*HS6_NAME_COLUMNS)
    stored_by_code = stored.groupBy("hs6").agg(
        F.count("*").alias("variants"), F.min(record).alias("record")
    )
    status = (
        F.when(F.col("variants").isNull(), "inserted")
        .when((F.col("variants") == 1) & (F.col("record") == record), "unchanged")
        .otherwise("updated")
    )
    upserted_df = incoming.join(stored_by_code, "hs6", "left").select(
        *HS6_NAME_COLUMNS, status.alias("status")
    )
    unmatched_df = lookup_join(
        stored, incoming.select("hs6"), "hs6", "left_anti"
    ).withColumn("status", F.lit("kept"))
    return upserted_df.unionByName(unmatched_df)


def merge_page_names(
    warehouse: Warehouse, concordance: DataFrame, pages: DataFrame
) -> DataFrame:
    """Upsert the latest names from the scraped pages into the name table, and return the updated table."""
    incoming = materialize(
        get_latest_names(
            extract_page_records(get_distinct_headings(concordance), pages)
        )
    )
    warehouse.merge(
        CURRENT_NAMES_TABLE,
        classifications.to_name_table_columns(incoming),
        merged_names,
    )
    return warehouse.read(CURRENT_NAMES_TABLE)


def hs6_names_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest scraped 6-digit names into the name table and flag each row's change status."""
    names, pages, concordance = read_inputs(
        spark, input_dir, "hs6_names", "hs6_pages", "concordance"
    )
    warehouse = Warehouse(spark, output_dir)
    classifications.seed_names(warehouse, names)
    return merge_page_names(warehouse, concordance, pages)


def bridge_name_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate newly scraped 6-digit names to the bridge table, the industry map and the enriched history.

    Returns, per code and name, the row counts in the previous bridge and in the three refreshed tables,
    along with the total amounts.
    """
    input_tables = (
        "hs6_names",
        "hs6_pages",
        "concordance",
        "raw_hs10",
        "industry_source",
        "industry_hs",
    )
    names, pages, concordance, raw_df, industry_source, industry_hs = read_inputs(
        spark, input_dir, *input_tables
    )
    warehouse = Warehouse(spark, output_dir)
    key_columns = ["hs6", "hs6_name"]

    def refresh_bridge() -> tuple[DataFrame, DataFrame]:
        stored_df = classifications.store_bridge(
            warehouse, concordance, classifications.seed_names(warehouse, names)
        )
        before_df = materialize(stored_df.select(*key_columns))
        updated_names = merge_page_names(warehouse, concordance, pages)
        return before_df, classifications.store_bridge(
            warehouse, concordance, updated_names
        )

    (old_bridge, bridge), _, _ = concurrently(
        spark,
        refresh_bridge,
        lambda: load_history(warehouse, raw_df),
        lambda: classifications.store_industries(warehouse, industry_source),
    )
    mapping, history = concurrently(
        spark,
        lambda: classifications.store_industry_map(warehouse, industry_hs),
        lambda: store_enriched_history(warehouse, bridge),
    )
    tables = {
        "old_bridge_rows": old_bridge,
        "bridge_rows": bridge,
        "mapping_rows": mapping,
        "history_rows": history,
    }
    counts = (F.count_if(F.col("table") == name).alias(name) for name in tables)
    sums = (
        total(F.col(name).cast("decimal(28,3)")).alias(name) for name in AMOUNT_COLUMNS
    )
    return cast_decimals_to_double(
        union_tagged(tables, "table").groupBy(*key_columns).agg(*counts, *sums)
    )
