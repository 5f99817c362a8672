"""Stages that build the classification tables and join them to the fact tables."""

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.codes import code_level, code_prefix, split_codes
from quayside.functions.markup import extract_table_cells
from quayside.functions.text import fill_null, format_name_with_code, tidy_examples
from quayside.operators import aggregates, columns, filters, joins, ordering, reshape
from quayside.operators.columns import cast_decimals_to_double
from quayside.plans import classifications
from quayside.plans.history import build_store_snapshot
from quayside.schemas import (
    CATEGORY_COLUMNS,
    CATEGORY_NAME_COLUMNS,
    FLOW_MEASURES,
    HS6_NAME_COLUMNS,
)
from quayside.sources.tables import read_input, read_inputs
from quayside.stages.cleaning import unclassified_flows
from quayside.vocabulary import LOOKUP_TABLE_ID

_PRODUCT_COLUMNS = ["src_order", "cat5_name", "hs10", "hs10_name"]


def concordance_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop the concordance's category code columns, which the bridge table does not use."""
    return columns.drop_matching_columns(
        read_input(spark, input_dir, "concordance"), "_code"
    )


def concordance_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rename the category level columns of ``concordance_names`` to match the fact tables."""
    return columns.strip_name_suffix(concordance_names(spark, input_dir))


def category_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the five category codes of each concordance row into one row per code."""
    code_cols = [f"{level}_code" for level in CATEGORY_COLUMNS]
    return reshape.unpivot_codes(
        read_input(spark, input_dir, "concordance"), ["src_order", "hs10"], code_cols
    )


def code_ancestors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the HS chapter, heading and subheading of each concordance row."""
    ancestor_cols = (
        code_prefix("hs10", level).alias(f"hs{level}") for level in (2, 4, 6)
    )
    return read_input(spark, input_dir, "concordance").select(
        "src_order", "hs10", *ancestor_cols
    )


def sorted_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort ``code_ancestors`` by HS10 code and add each row's global rank."""
    codes_df = code_ancestors(spark, input_dir)
    return ordering.sort_rows(ordering.with_global_rank(codes_df, ["hs10"]), ["hs10"])


def representative_products(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first two products of each leaf category in source order, after deduplicating the concordance."""
    deduped_df = aggregates.dedupe(
        read_input(spark, input_dir, "concordance"), "src_order"
    )
    return ordering.top_n_per_group(
        deduped_df.select(*_PRODUCT_COLUMNS), ["cat5_name"], ["src_order"], 2
    )


def product_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each concordance row as a ``name(code)`` list entry."""
    entry_col = format_name_with_code("hs10_name", "hs10").alias("entry")
    return read_input(spark, input_dir, "concordance").select(
        *_PRODUCT_COLUMNS, entry_col
    )


def product_entry_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate the ``product_entries`` of each leaf category in source order, keeping duplicates."""
    return aggregates.concat_ordered(
        product_entries(spark, input_dir), ["cat5_name"], "entry", "src_order"
    )


def product_name_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate the product names of each leaf category in source order, deduplicated per category path."""
    concordance_df = read_input(spark, input_dir, "concordance")
    return aggregates.concat_distinct(
        concordance_df, ["cat5_name"], "hs10_name", CATEGORY_NAME_COLUMNS, "src_order"
    )


def example_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the example text derived from each list in ``product_name_lists``."""
    return product_name_lists(spark, input_dir).withColumn(
        "examples", tidy_examples("hs10_name")
    )


def paths_with_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each category path to the three lists of its leaf category, before the names are cleaned."""
    concordance_df = read_input(spark, input_dir, "concordance")
    paths_df = concordance_df.select(*CATEGORY_NAME_COLUMNS).distinct()
    return joins.join_summaries(
        paths_df, [classifications.build_leaf_lists(concordance_df)]
    )


def stored_hs6_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join each concordance row to all stored names of its HS6 subheading."""
    concordance_df, names_df = read_inputs(spark, input_dir, "concordance", "hs6_names")
    return joins.attach_hs6_names(
        concordance_df.select(*_PRODUCT_COLUMNS, code_prefix("hs10", 6).alias("hs6")),
        names_df,
    )


def filled_hs6_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill null subheading names in ``stored_hs6_names`` with the HS10 product name."""
    return stored_hs6_names(spark, input_dir).withColumn(
        "hs6_name", fill_null("hs6_name", "hs10_name")
    )


def referenced_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the saved lookup pages for the headings referenced by the concordance."""
    pages_df, concordance_df = read_inputs(spark, input_dir, "hs6_pages", "concordance")
    return joins.filter_pages_by_heading(
        pages_df, classifications.get_distinct_headings(concordance_df)
    ).drop("saved_at")


def _extract_cell_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    cells_col = extract_table_cells("html", LOOKUP_TABLE_ID).alias("cells")
    return referenced_pages(spark, input_dir).select("page_id", "hs4", cells_col)


def page_cell_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the result tables of ``referenced_pages`` into one row per cell, with its 0-based index."""
    return _extract_cell_lists(spark, input_dir).selectExpr(
        "page_id", "hs4", "posexplode(cells) AS (cell_no, cell)"
    )


def page_name_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the name records from ``referenced_pages``, keeping the source page of each."""
    return reshape.cells_to_rows(
        _extract_cell_lists(spark, input_dir), "cells", HS6_NAME_COLUMNS
    )


def industry_list_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each industry code list with its first token and token count, including empty tokens."""
    lists_df = read_input(spark, input_dir, "industry_source").withColumn(
        "parts", split_codes("istans_codes")
    )
    return lists_df.selectExpr(
        "src_order",
        "istans_codes",
        "get(parts, 0) AS first_code",
        "array_size(parts) AS tokens",
    )


def industry_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each industry code list into one row per token, with its position in the list."""
    entries_df = read_input(spark, input_dir, "industry_source").select(
        "src_order", "industry_name", "istans_codes"
    )
    return reshape.explode_codes(entries_df, "istans_codes", "istans_code", "place")


def industry_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the hierarchy level of each code in ``industry_tokens``."""
    return industry_tokens(spark, input_dir).withColumn(
        "level", code_level("istans_code")
    )


def mappable_industries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter ``industry_tokens`` to the hierarchy levels that HS codes are mapped to."""
    return filters.filter_code_level(
        industry_tokens(spark, input_dir), "istans_code", *joins.INDUSTRY_LEVELS
    )


def industry_name_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate ``mappable_industries`` by code, keeping the lowest list position, then the earliest source row."""
    return ordering.first_per_key(
        mappable_industries(spark, input_dir), ["istans_code"], ["place", "src_order"]
    )


def non_null_industry_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the HS-to-industry mappings in which both codes are non-null."""
    return filters.drop_null_codes(
        read_input(spark, input_dir, "industry_hs"), "hsc", "isc5"
    )


def linked_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each concordance row to the 5-digit industries mapped to its subheading."""
    return joins.attach_industry(
        code_ancestors(spark, input_dir), non_null_industry_links(spark, input_dir)
    )


def industry_link_ancestors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each HS-to-industry mapping to the known 2-, 3- and 4-digit ancestors of its 5-digit industry."""
    industries_df = classifications.industries(
        read_input(spark, input_dir, "industry_source")
    )
    return joins.prefix_join(non_null_industry_links(spark, input_dir), industries_df)


def classified_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join ``unclassified_flows`` to their category paths, before any measures are derived."""
    paths_df = classifications.category_short(
        read_input(spark, input_dir, "concordance")
    )
    classified_df = joins.attach_category(
        unclassified_flows(spark, input_dir), paths_df
    )
    return classified_df.select(
        *CATEGORY_COLUMNS, "description", "month", *FLOW_MEASURES
    )


def classified_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich the HS10 history with the bridge table's name and category path, keeping the reported product name."""
    raw_df, concordance_df, names_df = read_inputs(
        spark, input_dir, "raw_hs10", "concordance", "hs6_names"
    )
    classified_df = joins.attach_hs(
        build_store_snapshot(raw_df),
        classifications.hs_bridge(concordance_df, names_df),
    )
    return cast_decimals_to_double(
        classified_df.select(
            "month",
            "hs10",
            "product_name",
            "hs10_name",
            *CATEGORY_COLUMNS,
            *FLOW_MEASURES,
        )
    )


def watchlist_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the HS10 history to rows under any watchlist code, ignoring the requested month ranges."""
    raw_df, watchlist_df = read_inputs(spark, input_dir, "raw_hs10", "hs_watchlist")
    return cast_decimals_to_double(
        joins.filter_hs_codes(build_store_snapshot(raw_df), watchlist_df)
    )
