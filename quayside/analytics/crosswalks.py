"""Structural analysis of the classifications: the HS code hierarchy and crosswalk components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.codes import code_prefix
from quayside.operators.filters import drop_null_codes, filter_code_level
from quayside.operators.graphs import connected_components
from quayside.operators.joins import with_group_totals
from quayside.operators.reshape import unpivot_codes
from quayside.plans.classifications import hs_bridge
from quayside.sources.tables import read_input, read_inputs

# The length of the parent code at each level of the HS hierarchy.
_PARENT_LEVELS = {2: None, 4: 2, 6: 4, 10: 6}


def build_code_hierarchy(bridge: DataFrame) -> DataFrame:
    """Return one row per HS code at every level, with its name, parent and count of 10-digit codes."""
    name_map = F.create_map(
        *(
            expr
            for level in _PARENT_LEVELS
            for expr in (F.lit(level), F.col(f"hs{level}_name"))
        )
    )
    parent_level_map = F.create_map(
        *(F.lit(value) for pair in _PARENT_LEVELS.items() for value in pair)
    )
    hs10_rows = filter_code_level(bridge, "hs10", 10).withColumns(
        {"item": F.col("hs10"), "names": name_map}
    )
    codes = unpivot_codes(
        hs10_rows, ["item", "names"], [f"hs{level}" for level in _PARENT_LEVELS]
    )
    level = F.length("code")
    name = F.col("names")[level]
    code_stats = codes.groupBy("code").agg(
        F.min(name).alias("name"),
        F.countDistinct(name).alias("name_count"),
        F.countDistinct("item").alias("hs10_count"),
    )
    parent_code = code_prefix("code", parent_level_map[level]).alias("parent_code")
    return code_stats.select(
        level.alias("level"), "code", "name", parent_code, "name_count", "hs10_count"
    )


def hs_code_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a lookup table of chapters, headings, subheadings and 10-digit codes for code pickers."""
    return build_code_hierarchy(
        hs_bridge(*read_inputs(spark, input_dir, "concordance", "hs6_names"))
    )


def find_crosswalk_components(concordance: DataFrame) -> DataFrame:
    """Find the connected components of the graph linking leaf categories to HS6 codes in the concordance."""
    # "hs6:" sorts before "leaf:", so the minimum node in a component is its smallest HS6 code.
    edges = drop_null_codes(concordance, "hs10", "cat5_name").select(
        F.concat(F.lit("leaf:"), "cat5_name"),
        F.concat(F.lit("hs6:"), code_prefix("hs10", 6)),
    )
    node_parts = F.split("node", ":", 2)
    root_parts = F.split("component", ":", 2)
    members = connected_components(edges).select(
        node_parts[0].alias("kind"),
        node_parts[1].alias("member"),
        root_parts[1].alias("group_hs6"),
    )
    size_aggs = {
        "group_leaves": F.count_if(F.col("kind") == "leaf"),
        "group_codes": F.count_if(F.col("kind") == "hs6"),
    }
    return with_group_totals(members, ["group_hs6"], **size_aggs).select(
        *members.columns, *size_aggs
    )


def crosswalk_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the smallest groups of goods for which category statistics and HS statistics are comparable."""
    return find_crosswalk_components(read_input(spark, input_dir, "concordance"))
