"""Jobs that build and publish fact tables from the category, product and country reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.classifications import store_category_short
from quayside.jobs.quarantine import quarantine
from quayside.plans import facts
from quayside.schemas import VIEWS
from quayside.session import concurrently
from quayside.sources.serving import Target, publish, read_published
from quayside.sources.tables import read_input, read_inputs
from quayside.sources.warehouse import Warehouse

COMBINED_KINDS = ("category", "product", "country")


def get_serving_targets(warehouse: Warehouse, kind: str) -> list[Target]:
    """Return a fact table's serving targets, if any: a Parquet table and, for some kinds, a dashboard CSV."""
    table_target = partial(
        Target, warehouse.path(f"serving/{kind}"), korean_headers=True
    )
    dashboard_target = partial(
        Target,
        warehouse.path(f"serving/{kind}_dashboard"),
        format="csv",
        korean_headers=True,
    )
    return {
        "category": [
            table_target(VIEWS["category_serving"]),
            dashboard_target(VIEWS["category_serving"]),
        ],
        "product": [table_target(VIEWS["product_serving"])],
        "country": [table_target(VIEWS["country"]), dashboard_target(VIEWS["country"])],
        "country_category": [],
    }[kind]


def store_facts(
    warehouse: Warehouse, kind: str, raw_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Write and publish the fact table for one report kind, and quarantine the report's malformed rows."""
    stored_df, _ = concurrently(
        warehouse.spark,
        lambda: warehouse.replace(f"flows_by_{kind}", fact_df),
        lambda: quarantine(warehouse, f"raw_{kind}", raw_df),
    )
    publish(stored_df, get_serving_targets(warehouse, kind))
    return stored_df


def store_all_flows(
    warehouse: Warehouse, reports: dict[str, DataFrame], concordance: DataFrame
) -> DataFrame:
    """Write the category, product and country fact tables, then write their union as ``all_flows``."""
    raw_category, raw_product, raw_country = (reports[kind] for kind in COMBINED_KINDS)

    def store_category() -> DataFrame:
        category_paths = store_category_short(warehouse, concordance)
        return store_facts(
            warehouse,
            "category",
            raw_category,
            facts.by_category(raw_category, category_paths),
        )

    fact_tables = concurrently(
        warehouse.spark,
        store_category,
        lambda: store_facts(
            warehouse, "product", raw_product, facts.by_product(raw_product)
        ),
        lambda: store_facts(
            warehouse, "country", raw_country, facts.by_country(raw_country)
        ),
    )
    return warehouse.replace("all_flows", facts.all_flows(*fact_tables))


def flows_by_category(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build monthly exports and imports per leaf category from the category reports, with hierarchy and measures."""
    raw_df, concordance = read_inputs(spark, input_dir, "raw_category", "concordance")
    warehouse = Warehouse(spark, output_dir)
    return store_facts(
        warehouse,
        "category",
        raw_df,
        facts.by_category(raw_df, store_category_short(warehouse, concordance)),
    )


def flows_by_product(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build monthly exports and imports per product from the product reports, with values per ton."""
    raw_df = read_input(spark, input_dir, "raw_product")
    return store_facts(
        Warehouse(spark, output_dir), "product", raw_df, facts.by_product(raw_df)
    )


def flows_by_country(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build monthly exports and imports per partner from the country reports, with values per case."""
    raw_df = read_input(spark, input_dir, "raw_country")
    return store_facts(
        Warehouse(spark, output_dir), "country", raw_df, facts.by_country(raw_df)
    )


def flows_by_country_category(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build monthly exports and imports per partner and leaf category from the country-by-category reports."""
    raw_df, concordance = read_inputs(
        spark, input_dir, "raw_country_category", "concordance"
    )
    warehouse = Warehouse(spark, output_dir)
    fact_df = facts.by_country_category(
        raw_df, store_category_short(warehouse, concordance)
    )
    return store_facts(warehouse, "country_category", raw_df, fact_df)


def all_flows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and union the category, product and country tables, tagging each row with its dataset."""
    reports = {
        kind: read_input(spark, input_dir, f"raw_{kind}") for kind in COMBINED_KINDS
    }
    return store_all_flows(
        Warehouse(spark, output_dir),
        reports,
        read_input(spark, input_dir, "concordance"),
    )


def publish_category_dashboard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the short category view with Korean headers, and return the contents of the dashboard CSV."""
    warehouse = Warehouse(spark, output_dir)
    stored_df = flows_by_category(spark, input_dir, str(warehouse.root))
    _, dashboard_target = get_serving_targets(warehouse, "category")
    return read_published(spark, dashboard_target, stored_df.schema)
