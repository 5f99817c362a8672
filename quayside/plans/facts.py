"""Monthly fact tables. Facts are aggregated before being joined to any classification table."""

from pyspark.sql import DataFrame

from quayside.operators.aggregates import pivot_direction
from quayside.operators.columns import project_view, rename_columns
from quayside.operators.joins import SALT_COLUMN, attach_category, attach_hs
from quayside.operators.measures import add_measures, add_per_ton, scale_amounts
from quayside.operators.reshape import union_tagged
from quayside.plans.reports import MEASURE_RENAMES, clean_rows
from quayside.vocabulary import CATEGORY_DATASET, COUNTRY_DATASET, PRODUCT_DATASET

# Partitioning by these keys lets deduplication, aggregation and the category join share one shuffle.
_LEAF_PARTITION_KEYS = ["leaf", SALT_COLUMN]


def by_category(raw: DataFrame, category_short: DataFrame) -> DataFrame:
    """Aggregate exports and imports by month and leaf label, and add the leaf's category path.

    Grouping uses the raw label, so differently padded labels of one leaf stay separate. Revised figures are summed.
    """
    flows = pivot_direction(
        clean_rows(raw, "period", together=_LEAF_PARTITION_KEYS),
        ["month", "label", *_LEAF_PARTITION_KEYS],
    )
    return project_view(
        add_measures(attach_category(flows, category_short)), "category"
    )


def by_country_category(raw: DataFrame, category_short: DataFrame) -> DataFrame:
    """Like ``by_category``, per partner country. A group with only re-exports or re-imports gets a row of zeros."""
    cleaned = clean_rows(raw, "period", together=_LEAF_PARTITION_KEYS)
    flows = pivot_direction(
        cleaned,
        ["month", "country", "label", *_LEAF_PARTITION_KEYS],
        keep_other_directions=True,
    )
    return project_view(
        add_measures(attach_category(flows, category_short)), "country_category"
    )


def by_product(raw: DataFrame) -> DataFrame:
    """Return the cleaned product rows without aggregation, with the product name as ``cat1``."""
    cleaned = rename_columns(
        clean_rows(raw), {**MEASURE_RENAMES, "product_name": "cat1"}
    )
    return project_view(add_measures(cleaned), "product")


def by_country(raw: DataFrame) -> DataFrame:
    """Return the cleaned country rows without aggregation, with values per customs case."""
    return project_view(
        add_measures(rename_columns(clean_rows(raw), MEASURE_RENAMES)), "country"
    )


def all_flows(category: DataFrame, product: DataFrame, country: DataFrame) -> DataFrame:
    """Union the three fact tables, tagged by dataset. They describe the same flows, so never sum across datasets."""
    dfs_by_tag = {
        CATEGORY_DATASET: category,
        PRODUCT_DATASET: product,
        COUNTRY_DATASET: country,
    }
    return project_view(union_tagged(dfs_by_tag), "combined")


def build_hs10_facts(history: DataFrame, hs_bridge: DataFrame) -> DataFrame:
    """Enrich the stored history with category paths and HS names. The reported balance is not recomputed."""
    return project_view(
        add_per_ton(scale_amounts(attach_hs(history, hs_bridge))), "hs10"
    )
