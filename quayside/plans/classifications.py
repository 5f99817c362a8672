"""Mapping tables that link HS codes to goods categories and to industries.

"First" always means first by ``src_order``, the position in the source sheet, never by physical order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import code_prefix
from quayside.functions.markup import extract_raw_cells, clean_cells
from quayside.functions.text import fill_null, format_name_with_code, tidy_examples
from quayside.operators.aggregates import concat_ordered, dedupe, distinct_values
from quayside.operators.columns import (
    drop_matching_columns,
    project_view,
    strip_name_suffix,
)
from quayside.operators.filters import drop_null_codes, filter_code_level
from quayside.operators.joins import (
    INDUSTRY_LEVELS,
    attach_hs6_names,
    attach_industry,
    join_summaries,
    lookup_join,
    filter_pages_by_heading,
    prefix_join,
)
from quayside.operators.ordering import first_per_key, top_n_per_group, with_global_rank
from quayside.operators.reshape import cells_to_rows, explode_codes
from quayside.schemas import (
    CATEGORY_COLUMNS,
    CATEGORY_NAME_COLUMNS,
    CONCORDANCE_CELLS,
    HS6_NAME_COLUMNS,
    VIEWS,
)
from quayside.vocabulary import LOOKUP_TABLE_ID

# Fallback label for unclassified flows in results that must preserve their totals.
UNMAPPED = "unmapped"

BRIDGE_ORDER = ["hs2", *CATEGORY_COLUMNS, "hs4", "hs6", "hs10"]
INDUSTRY_ORDER = ["grc_code", "istans_code"]


def _dedupe_concordance(concordance: DataFrame) -> DataFrame:
    return dedupe(concordance.select("src_order", *CONCORDANCE_CELLS), "src_order")


def category_short(concordance: DataFrame) -> DataFrame:
    """Return the complete category paths in each leaf's first two rows, described by those rows' product names."""
    samples = top_n_per_group(
        _dedupe_concordance(concordance), ["cat5_name"], ["src_order"], 2
    )
    complete_paths = drop_null_codes(samples, *CATEGORY_NAME_COLUMNS).withColumnRenamed(
        "hs10_name", "description"
    )
    return concat_ordered(
        complete_paths, CATEGORY_NAME_COLUMNS, "description", "src_order"
    )


def build_leaf_lists(concordance: DataFrame) -> DataFrame:
    """Build each leaf's ``examples``, ``hs6_list`` and ``examples_full`` lists in one pass.

    The first two are deduplicated per category path; the third has one entry per distinct row.
    """
    null_key = F.lit(None)
    row_key = F.struct(*CONCORDANCE_CELLS)
    list_specs = {
        "examples": (F.col("hs10_name"), null_key),
        "hs6_list": (code_prefix("hs10", 6), null_key),
        "examples_full": (format_name_with_code("hs10_name", "hs10"), row_key),
    }
    stacked = F.stack(
        F.lit(len(list_specs)),
        *(expr for name, spec in list_specs.items() for expr in (F.lit(name), *spec)),
    )
    entries = concordance.select(
        *CATEGORY_NAME_COLUMNS,
        "src_order",
        stacked.alias("list", "entry", "distinct_by"),
    )
    entries = dedupe(drop_null_codes(entries, "cat5_name"), "src_order")
    concatenated = concat_ordered(entries, ["cat5_name", "list"], "entry", "src_order")
    pivot_cols = (
        F.max(F.when(F.col("list") == name, F.col("entry"))).alias(name)
        for name in list_specs
    )
    return concatenated.groupBy("cat5_name").agg(*pivot_cols)


def category_long(concordance: DataFrame) -> DataFrame:
    """Return every category path with its leaf's full lists of product names, HS6 codes and ``name(code)`` entries."""
    paths = dedupe(concordance.select(*CATEGORY_NAME_COLUMNS))
    joined = join_summaries(paths, [build_leaf_lists(concordance)])
    return joined.select(
        *CATEGORY_NAME_COLUMNS,
        tidy_examples("examples").alias("examples"),
        "hs6_list",
        "examples_full",
    )


def get_primary_paths(concordance: DataFrame) -> DataFrame:
    """Return the first complete path of each ``leaf``, for aggregations that must avoid double counting."""
    complete_paths = drop_null_codes(
        concordance.select("src_order", *CATEGORY_NAME_COLUMNS), *CATEGORY_NAME_COLUMNS
    )
    first_paths = strip_name_suffix(
        first_per_key(complete_paths, ["cat5_name"], ["src_order"])
    )
    return first_paths.select(F.col("cat5").alias("leaf"), *CATEGORY_COLUMNS)


def get_primary_leaves(concordance: DataFrame) -> DataFrame:
    """Return the first ``leaf`` under which each code is listed."""
    classified = drop_null_codes(
        concordance.select("hs10", "cat5_name", "src_order"), "hs10", "cat5_name"
    )
    return first_per_key(classified, ["hs10"], ["src_order"]).select(
        "hs10", F.col("cat5_name").alias("leaf")
    )


def hs_bridge(concordance: DataFrame, hs6_names: DataFrame) -> DataFrame:
    """Map each 10-digit code to its HS ancestors and category path. A null ``hs6_name`` falls back to ``hs10_name``."""
    codes = dedupe(
        strip_name_suffix(
            drop_matching_columns(concordance.select(*CONCORDANCE_CELLS), "_code")
        )
    )
    codes = codes.withColumns(
        {f"hs{level}": code_prefix("hs10", level) for level in (2, 4, 6)}
    )
    with_names = attach_hs6_names(codes, hs6_names).withColumn(
        "hs6_name", fill_null("hs6_name", "hs10_name")
    )
    return project_view(with_names, "bridge")


def industry_ksic(industry_source: DataFrame) -> DataFrame:
    """Explode each entry into one row per industry code and standard industry class. Other columns pass through."""
    by_industry = explode_codes(
        industry_source.drop("src_order"), "istans_codes", "istans_code"
    )
    return explode_codes(by_industry, "ksic_codes", "ksic_code")


def industries(industry_source: DataFrame) -> DataFrame:
    """Return each 2-, 3- and 4-digit industry, named after the entry that lists its code at the lowest index."""
    codes = explode_codes(
        drop_null_codes(industry_source, "ksic_codes"),
        "istans_codes",
        "istans_code",
        "place",
    )
    codes = filter_code_level(codes, "istans_code", *INDUSTRY_LEVELS)
    return first_per_key(codes, ["istans_code"], ["place", "src_order"]).select(
        "industry_name", "istans_code"
    )


def build_industry_links(
    industry_source: DataFrame, industry_hs: DataFrame
) -> DataFrame:
    """Return distinct pairs of ``hs6`` and each industry (``istans_code``) it belongs to."""
    links = prefix_join(industry_hs, industries(industry_source))
    return links.select(F.col("hsc").alias("hs6"), "istans_code").distinct()


def hs_industry_map(
    bridge: DataFrame, industry_hs: DataFrame, industry_names: DataFrame
) -> DataFrame:
    """Return one row per bridge row, industry link and ancestor industry of that link, at every level.

    The narrow link table is joined to the industries first, so the wide bridge table is joined only once.
    """
    links = prefix_join(industry_hs, industry_names)
    return attach_industry(bridge, links).select(
        *VIEWS["bridge"], "industry_name", "istans_code"
    )


def get_distinct_headings(concordance: DataFrame) -> DataFrame:
    """Return the distinct 4-digit headings of the codes in the concordance."""
    return distinct_values(concordance, code_prefix("hs10", 4).alias("hs4"))


def extract_page_records(headings: DataFrame, pages: DataFrame) -> DataFrame:
    """Parse the name records from the saved pages of these headings, keeping each record's page and index."""
    cells = filter_pages_by_heading(pages, headings).withColumn(
        "cells", extract_raw_cells("html", LOOKUP_TABLE_ID)
    )
    return cells_to_rows(
        cells.drop("html").withColumn("cells", clean_cells("cells")),
        "cells",
        HS6_NAME_COLUMNS,
    )


def dedupe_name_records(records: DataFrame) -> DataFrame:
    """Deduplicate the name records from ``extract_page_records``. A renamed code keeps several records."""
    return dedupe(records.select(*HS6_NAME_COLUMNS))


def hs6_names(headings: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the HS6 name table from the saved pages of these headings."""
    return dedupe_name_records(extract_page_records(headings, pages))


def headings_without_names(
    headings: DataFrame, pages: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the headings to look up again because no saved page has a record, with their saved page counts."""
    page_counts = pages.groupBy("hs4").agg(F.count("*").alias("pages_saved"))
    return (
        headings.join(distinct_values(records, "hs4"), "hs4", "left_anti")
        .join(page_counts, "hs4", "left")
        .fillna(0)
    )


def build_concordance_edition(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Combine rows from several workbooks into one concordance, ordered by file name, file ID and row number."""
    ranked_files = with_global_rank(
        files.select("file_name", "file_id"), ["file_name", "file_id"]
    )
    src_order = F.shiftleft("position", 32) + F.col("row_no")
    return lookup_join(rows, ranked_files, "file_id").select(
        src_order.alias("src_order"), *CONCORDANCE_CELLS
    )
