"""Full refresh job that rebuilds every classification and fact table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import MalformedRowsError
from quayside.jobs import classifications
from quayside.jobs.facts import COMBINED_KINDS, store_facts
from quayside.jobs.history import load_history, store_enriched_history
from quayside.jobs.quarantine import quarantine
from quayside.operators.reshape import union_tagged
from quayside.plans import facts
from quayside.schemas import AMOUNT_COLUMNS, REPORT_TABLES
from quayside.session import concurrently
from quayside.sources.month_store import MONTH_STORE
from quayside.sources.tables import fingerprint, input_path, read_input
from quayside.sources.warehouse import Warehouse

INPUT_TABLES = [
    *REPORT_TABLES,
    "concordance",
    "hs6_pages",
    "industry_source",
    "industry_hs",
]

TableBuilders = dict[str, Callable[[], object]]


def _fail_on_malformed_rows(warehouse: Warehouse, inputs: dict[str, DataFrame]) -> None:
    def quarantine_and_count(name: str) -> int:
        return quarantine(warehouse, name, inputs[name]).count()

    counts = concurrently(
        warehouse.spark,
        *(partial(quarantine_and_count, name) for name in REPORT_TABLES),
    )
    if any(counts):
        summary = ", ".join(
            f"{count} in {name}" for name, count in zip(REPORT_TABLES, counts) if count
        )
        raise MalformedRowsError(
            f"malformed rows: {summary}; they are in {warehouse.path('quarantine')}"
        )


def _plan_build_layers(
    warehouse: Warehouse, inputs: dict[str, DataFrame]
) -> list[TableBuilders]:
    """Group the table builders by dependency layer. Each layer reads only inputs and tables from earlier layers."""
    concordance = inputs["concordance"]
    pages = inputs["hs6_pages"]
    industry_source = inputs["industry_source"]
    read_table = warehouse.read

    def build_fact_table(
        kind: str, transform: Callable[..., DataFrame], *dimensions: str
    ) -> DataFrame:
        raw_df = inputs[f"raw_{kind}"]
        return store_facts(
            warehouse, kind, raw_df, transform(raw_df, *map(read_table, dimensions))
        )

    def build_industry_map() -> DataFrame:
        classifications.store_industries(warehouse, industry_source)
        return classifications.store_industry_map(warehouse, inputs["industry_hs"])

    def build_all_flows() -> DataFrame:
        return warehouse.replace(
            "all_flows",
            facts.all_flows(
                *(read_table(f"flows_by_{kind}") for kind in COMBINED_KINDS)
            ),
        )

    return [
        {
            "category_short": lambda: classifications.store_category_short(
                warehouse, concordance
            ),
            "category_long": lambda: classifications.store_category_long(
                warehouse, concordance
            ),
            "hs6_names_from_pages": lambda: classifications.store_page_names(
                warehouse, concordance, pages
            ),
            "industry_ksic": lambda: classifications.store_industry_ksic(
                warehouse, industry_source
            ),
            "flows_by_product": lambda: build_fact_table("product", facts.by_product),
            "flows_by_country": lambda: build_fact_table("country", facts.by_country),
            MONTH_STORE: lambda: load_history(warehouse, inputs["raw_hs10"]),
        },
        {
            "hs_bridge": lambda: classifications.store_bridge(
                warehouse, concordance, read_table("hs6_names_from_pages")
            ),
            "flows_by_category": lambda: build_fact_table(
                "category", facts.by_category, "category_short"
            ),
            "flows_by_country_category": lambda: build_fact_table(
                "country_category", facts.by_country_category, "category_short"
            ),
        },
        {
            "hs_industry_map": build_industry_map,
            "all_flows": build_all_flows,
            "flows_by_hs10": lambda: store_enriched_history(
                warehouse, read_table("hs_bridge")
            ),
        },
    ]


def _compute_table_metrics(df: DataFrame) -> DataFrame:
    sums = (
        (
            F.sum(F.col(name).cast("decimal(28,3)"))
            if name in df.columns
            else F.lit(None)
        )
        .cast("double")
        .alias(name)
        for name in AMOUNT_COLUMNS
    )
    return df.agg(F.count("*").alias("row_count"), *sums)


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all twelve tables in dependency order and return the row count and totals of each.

    Tables already built from the same input files are skipped, so an interrupted run resumes where it
    left off. A ``strict`` run fails on malformed rows before overwriting any table.
    """
    read_tasks = (
        partial(read_input, spark, input_dir, name, name == "industry_source")
        for name in INPUT_TABLES
    )
    inputs = dict(zip(INPUT_TABLES, concurrently(spark, *read_tasks)))
    warehouse = Warehouse(spark, output_dir)
    if strict:
        _fail_on_malformed_rows(warehouse, inputs)

    input_fingerprint = fingerprint(
        spark, [input_path(input_dir, name) for name in INPUT_TABLES]
    )
    layers = _plan_build_layers(warehouse, inputs)

    def build_if_stale(name: str, builder: Callable[[], object]) -> None:
        warehouse.once(
            name, input_fingerprint, builder, [] if name == MONTH_STORE else [name]
        )

    for layer in layers:
        concurrently(
            spark,
            *(
                partial(build_if_stale, name, builder)
                for name, builder in layer.items()
            ),
        )

    table_names = [name for layer in layers for name in layer if name != MONTH_STORE]
    tables = concurrently(
        spark, *(partial(warehouse.read, name) for name in table_names)
    )
    return union_tagged(
        {name: _compute_table_metrics(df) for name, df in zip(table_names, tables)},
        "table_name",
    )
