"""Jobs that rebuild the category, HS and industry tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import strip_name_suffix
from quayside.operators.ordering import sort_rows, with_global_rank
from quayside.operators.reshape import union_tagged
from quayside.plans import classifications as plans
from quayside.schemas import HS6_NAME_COLUMNS, VIEWS
from quayside.session import concurrently
from quayside.sources.scratch import materialize
from quayside.sources.serving import Target, publish, read_published
from quayside.sources.tables import read_input, read_inputs
from quayside.sources.warehouse import Warehouse
from quayside.vocabulary import CLASSIFICATION_SHEETS

PAGE_NAMES_TABLE = "hs6_names_from_pages"

# Source of truth for the 6-digit names used to build bridges. Written by both the name rebuild and the name merge.
CURRENT_NAMES_TABLE = "hs6_names_current"


def _sort_with_position(df: DataFrame, keys: list[str]) -> DataFrame:
    return sort_rows(with_global_rank(df, keys), ["position"])


def to_name_table_columns(names: DataFrame) -> DataFrame:
    """Project name records onto the name table's schema. ``status`` is null until a merge sets it."""
    return names.select(*HS6_NAME_COLUMNS, F.lit(None).cast("string").alias("status"))


def get_current_names(warehouse: Warehouse, input_names: DataFrame) -> DataFrame:
    """Return the warehouse's name table, falling back to ``input_names`` if it has not been written yet."""
    warehouse.finish_merge(CURRENT_NAMES_TABLE)
    return (
        warehouse.read(CURRENT_NAMES_TABLE)
        if warehouse.is_complete(CURRENT_NAMES_TABLE)
        else input_names
    )


def seed_names(warehouse: Warehouse, input_names: DataFrame) -> DataFrame:
    """Return the warehouse's name table, initialising it from ``input_names`` if it has not been written yet."""
    names = get_current_names(warehouse, input_names)
    return (
        warehouse.replace(CURRENT_NAMES_TABLE, to_name_table_columns(input_names))
        if names is input_names
        else names
    )


def store_category_short(warehouse: Warehouse, concordance: DataFrame) -> DataFrame:
    """Overwrite the ``category_short`` table and return it."""
    return warehouse.replace("category_short", plans.category_short(concordance))


def store_category_long(warehouse: Warehouse, concordance: DataFrame) -> DataFrame:
    """Overwrite the ``category_long`` table and return it."""
    return warehouse.replace("category_long", plans.category_long(concordance))


def bridge_rows(concordance: DataFrame, hs6_names: DataFrame) -> DataFrame:
    """Build the unsorted bridge table and materialize it for reuse in joins."""
    return materialize(plans.hs_bridge(concordance, hs6_names))


def store_bridge(
    warehouse: Warehouse, concordance: DataFrame, hs6_names: DataFrame
) -> DataFrame:
    """Overwrite the ``hs_bridge`` table, sorted and with a ``position`` column, and return it."""
    bridge = bridge_rows(concordance, hs6_names)
    return warehouse.replace(
        "hs_bridge", _sort_with_position(bridge, plans.BRIDGE_ORDER)
    )


def store_industry_ksic(warehouse: Warehouse, industry_source: DataFrame) -> DataFrame:
    """Overwrite the ``industry_ksic`` table, sorted and with a ``position`` column, and return it."""
    pairs = materialize(plans.industry_ksic(industry_source))
    return warehouse.replace(
        "industry_ksic", _sort_with_position(pairs, plans.INDUSTRY_ORDER)
    )


def store_industries(warehouse: Warehouse, industry_source: DataFrame) -> DataFrame:
    """Overwrite the ``industries`` table of named industries and return it."""
    return warehouse.replace("industries", plans.industries(industry_source))


def store_industry_map(warehouse: Warehouse, industry_hs: DataFrame) -> DataFrame:
    """Overwrite ``hs_industry_map`` using the ``hs_bridge`` and ``industries`` tables already in the warehouse."""
    bridge = warehouse.read("hs_bridge", required=VIEWS["bridge"])
    industries = warehouse.read("industries", required=["industry_name", "istans_code"])
    return warehouse.replace(
        "hs_industry_map", plans.hs_industry_map(bridge, industry_hs, industries)
    )


def store_page_names(
    warehouse: Warehouse, concordance: DataFrame, pages: DataFrame
) -> DataFrame:
    """Parse the pages once, overwrite the name tables, and report headings with no names."""
    headings = materialize(plans.get_distinct_headings(concordance))
    records = materialize(plans.extract_page_records(headings, pages))
    unnamed_headings = plans.headings_without_names(headings, pages, records)
    warehouse.finish_merge(CURRENT_NAMES_TABLE)
    names, _, _ = concurrently(
        warehouse.spark,
        lambda: warehouse.replace(PAGE_NAMES_TABLE, plans.dedupe_name_records(records)),
        lambda: warehouse.replace(
            CURRENT_NAMES_TABLE,
            to_name_table_columns(plans.dedupe_name_records(records)),
        ),
        lambda: warehouse.replace("reports/headings_without_names", unnamed_headings),
    )
    return names


def category_short(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the category dimension, describing each path by the first two product names of its leaf."""
    return store_category_short(
        Warehouse(spark, output_dir), read_input(spark, input_dir, "concordance")
    )


def category_long(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the table that lists the products and HS codes in each category."""
    return store_category_long(
        Warehouse(spark, output_dir), read_input(spark, input_dir, "concordance")
    )


def hs_bridge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the bridge from 10-digit codes to their HS ancestors and categories, in publishing order."""
    concordance, names = read_inputs(spark, input_dir, "concordance", "hs6_names")
    warehouse = Warehouse(spark, output_dir)
    return store_bridge(warehouse, concordance, get_current_names(warehouse, names))


def industry_ksic(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mapping from industry codes to standard industry classes (KSIC) listed in the industry sheet."""
    industry_source = read_input(
        spark, input_dir, "industry_source", keep_other_columns=True
    )
    return store_industry_ksic(Warehouse(spark, output_dir), industry_source)


def hs_industry_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mapping from every 10-digit code to its 2-, 3- and 4-digit industries."""
    input_tables = ("concordance", "hs6_names", "industry_source", "industry_hs")
    concordance, names, industry_source, industry_hs = read_inputs(
        spark, input_dir, *input_tables
    )
    warehouse = Warehouse(spark, output_dir)
    concurrently(
        spark,
        lambda: store_bridge(
            warehouse, concordance, get_current_names(warehouse, names)
        ),
        lambda: store_industries(warehouse, industry_source),
    )
    return store_industry_map(warehouse, industry_hs)


def hs6_names_from_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the 6-digit HS names from saved lookup pages, and report headings with no names."""
    concordance, pages = read_inputs(spark, input_dir, "concordance", "hs6_pages")
    return store_page_names(Warehouse(spark, output_dir), concordance, pages)


def publish_sheet(warehouse: Warehouse, table: str) -> DataFrame:
    """Overwrite the CSV export of a classification table, and read it back with a ``headers`` column."""
    table_df = warehouse.read(table)
    output_path = warehouse.path(f"serving/sheets/{CLASSIFICATION_SHEETS[table]}")
    target = Target(
        output_path, table_df.drop("position").columns, "csv", korean_headers=True
    )
    publish(
        (
            sort_rows(table_df, ["position"])
            if "position" in table_df.columns
            else table_df
        ),
        [target],
    )
    headers = "|".join(target.labels.get(name, name) for name in target.columns)
    return read_published(warehouse.spark, target, table_df.schema).withColumn(
        "headers", F.lit(headers)
    )


def publish_classification_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the six classification tables and publish them as CSV with Korean sheet names and headers.

    Returns the union of all six exports, read back from CSV and tagged with a ``sheet`` column.
    """
    input_tables = ("concordance", "hs6_pages", "industry_source", "industry_hs")
    concordance, pages, industry_source, industry_hs = read_inputs(
        spark, input_dir, *input_tables
    )
    warehouse = Warehouse(spark, output_dir)
    concurrently(
        spark,
        lambda: store_bridge(
            warehouse, concordance, store_page_names(warehouse, concordance, pages)
        ),
        lambda: store_category_short(warehouse, concordance),
        lambda: store_category_long(warehouse, concordance),
        lambda: store_industry_ksic(warehouse, industry_source),
        lambda: store_industries(warehouse, industry_source),
    )
    store_industry_map(warehouse, industry_hs)
    published_dfs = concurrently(
        spark,
        *(partial(publish_sheet, warehouse, table) for table in CLASSIFICATION_SHEETS),
    )
    sheets = dict(
        zip(CLASSIFICATION_SHEETS.values(), map(strip_name_suffix, published_dfs))
    )
    return union_tagged(sheets, "sheet").select("sheet", "headers", *VIEWS["sheets"])
