"""Rollups along the category, HS and industry hierarchies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.codes import code_level, code_prefix
from quayside.functions.numbers import ratio
from quayside.operators.aggregates import distinct_values, sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.filters import filter_code_level
from quayside.operators.joins import (
    lookup_join,
    null_safe_lookup_join,
    prefix_join,
    with_group_totals,
)
from quayside.operators.measures import add_balance, add_per_ton, add_volume
from quayside.operators.partitioning import spread
from quayside.plans.classifications import (
    UNMAPPED,
    get_primary_paths,
    industry_ksic,
    build_industry_links,
)
from quayside.plans.flows import (
    read_code_flows,
    read_leaf_flows,
    read_partner_flows,
    with_year,
)
from quayside.schemas import AMOUNT_COLUMNS, CATEGORY_COLUMNS, FLOW_MEASURES
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input, read_inputs

_PER_TON_COLUMNS = ["export_per_ton", "import_per_ton"]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def roll_up_categories(leaf_flows: DataFrame, concordance: DataFrame) -> DataFrame:
    """Compute monthly totals for every node of the category tree, with its share of its parent's exports."""
    leaf_totals = lookup_join(
        sum_by(leaf_flows, ["month", "leaf"], FLOW_MEASURES),
        get_primary_paths(concordance),
        "leaf",
    )
    grouping_sets = [
        ["month", *CATEGORY_COLUMNS[:depth]]
        for depth in range(len(CATEGORY_COLUMNS) + 1)
    ]
    depth = F.size(F.array_compact(F.array(*CATEGORY_COLUMNS)))
    nodes = leaf_totals.groupingSets(grouping_sets, "month", *CATEGORY_COLUMNS).agg(
        *_sum_columns(*FLOW_MEASURES)
    )
    nodes = materialize(nodes.withColumn("level", depth))

    parents = nodes.filter(F.col("level") < len(CATEGORY_COLUMNS)).select(
        "month",
        F.array(*CATEGORY_COLUMNS).alias("parent"),
        F.col("export_kusd").alias("parent_kusd"),
    )
    parent_path = (
        F.when(F.col("level") > index + 1, F.col(name))
        for index, name in enumerate(CATEGORY_COLUMNS)
    )
    nodes = nodes.withColumn(
        "parent", F.when(F.col("level") > 0, F.array(*parent_path))
    )
    share = ratio("export_kusd", "parent_kusd").alias("export_share")
    with_measures = add_per_ton(
        add_balance(lookup_join(nodes, parents, ["month", "parent"], "left"))
    )
    return cast_decimals_to_double(
        with_measures.select(
            "month",
            "level",
            *CATEGORY_COLUMNS,
            *FLOW_MEASURES,
            "balance_kusd",
            *_PER_TON_COLUMNS,
            share
        )
    )


def category_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute the subtotals for all five category levels and the grand total from leaf-level flows."""
    return roll_up_categories(
        read_leaf_flows(spark, input_dir), read_input(spark, input_dir, "concordance")
    )


def _aggregate_by_subheading(
    code_flows: DataFrame, period_col: str, measures: list[str]
) -> DataFrame:
    """Sum the measures and count distinct codes per period and HS6.

    Each code belongs to exactly one HS6, so the distinct counts are additive in later rollups.
    """
    grouped = spread(code_flows, period_col, "hs6").groupBy(period_col, "hs6")
    return grouped.agg(F.countDistinct("hs10").alias("codes"), *_sum_columns(*measures))


def roll_up_codes(code_flows: DataFrame) -> DataFrame:
    """Compute monthly totals per subheading, heading and chapter, plus an 'ALL' grand total at level 0."""
    code = (
        F.when(F.col("level") == 0, "ALL")
        .otherwise(code_prefix("hs6", F.col("level")))
        .alias("code")
    )
    nodes = (
        _aggregate_by_subheading(code_flows, "month", FLOW_MEASURES)
        .withColumn("level", F.explode(F.lit([0, 2, 4, 6])))
        .groupBy("month", "level", code)
        .agg(*_sum_columns("codes", *FLOW_MEASURES))
    )
    with_measures = add_per_ton(add_balance(add_volume(nodes)))
    return cast_decimals_to_double(
        with_measures.select(
            *nodes.columns, "volume_kusd", "balance_kusd", *_PER_TON_COLUMNS
        )
    )


def hs_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up historical 10-digit flows along the HS hierarchy, including unknown codes."""
    return roll_up_codes(read_code_flows(spark, input_dir))


def cube_partners(partner_flows: DataFrame, concordance: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts for every subset of year, country and top-level category.

    Each leaf belongs to one top-level category, so leaf counts are additive across categories. The detail
    rows are therefore cubed over only two dimensions. A plain cube with two distinct counts would expand
    each row 24 times.
    """
    cells = sum_by(
        with_year(partner_flows), ["year", "country", "leaf"], AMOUNT_COLUMNS
    )
    cells = lookup_join(
        cells, get_primary_paths(concordance).select("leaf", "cat1"), "leaf"
    )
    dimension_sets = [["year", "country"], ["year"], ["country"], []]
    category_totals = materialize(
        cells.groupingSets(
            [[*dimensions, "cat1", "leaf"] for dimensions in dimension_sets],
            "year",
            "country",
            "cat1",
            "leaf",
        )
        .agg(*_sum_columns(*AMOUNT_COLUMNS))
        .groupBy("year", "country", "cat1")
        .agg(*_sum_columns(*AMOUNT_COLUMNS), F.count("*").alias("leaves"))
    )
    keys = ["year", "country", "cat1"]
    cube = category_totals.groupingSets([keys, keys[:2]], *keys).agg(
        *_sum_columns(*AMOUNT_COLUMNS, "leaves")
    )
    partner_counts = cube.groupBy("year", "cat1").agg(
        F.count("country").alias("partners")
    )
    grouping_id = sum(
        F.col(key).isNull().cast("int") * bit for key, bit in zip(keys, (4, 2, 1))
    )
    country_count = (
        F.when(F.col("country").isNull(), F.col("partners"))
        .otherwise(1)
        .alias("countries")
    )
    with_measures = add_balance(
        add_volume(null_safe_lookup_join(cube, partner_counts, ["year", "cat1"]))
    )
    amount_cols = [*AMOUNT_COLUMNS, "volume_kusd", "balance_kusd"]
    return cast_decimals_to_double(
        with_measures.select(
            grouping_id.alias("rolled_up"), *keys, *amount_cols, "leaves", country_count
        )
    )


def country_category_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Precompute dashboard totals for every combination of year, partner and top-level category."""
    return cube_partners(
        read_partner_flows(spark, input_dir),
        read_input(spark, input_dir, "concordance"),
    )


def aggregate_by_industry(
    code_flows: DataFrame,
    concordance: DataFrame,
    industry_source: DataFrame,
    industry_hs: DataFrame,
) -> DataFrame:
    """Compute monthly totals per industry, counting each classified code once, in full, in each of its industries."""
    # Avoid a semi-join: Spark would push it below the deduplication, and one task would hold the rows for both.
    classified_flows = lookup_join(
        code_flows, distinct_values(concordance, "hs10"), "hs10"
    )
    industry_links = build_industry_links(industry_source, industry_hs)
    totals = (
        lookup_join(
            _aggregate_by_subheading(classified_flows, "month", FLOW_MEASURES),
            industry_links,
            "hs6",
        )
        .groupBy("month", "istans_code", code_level("istans_code").alias("level"))
        .agg(*_sum_columns("codes", *FLOW_MEASURES))
    )
    return cast_decimals_to_double(
        add_balance(totals).select(*totals.columns, "balance_kusd")
    )


def flows_by_industry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly exports and imports per industry at the 2-, 3- and 4-digit levels."""
    tables = read_inputs(
        spark, input_dir, "concordance", "industry_source", "industry_hs"
    )
    return aggregate_by_industry(read_code_flows(spark, input_dir), *tables)


def allocate_to_classes(
    code_flows: DataFrame, industry_source: DataFrame, industry_hs: DataFrame
) -> DataFrame:
    """Compute yearly amounts per KSIC class, splitting each code's amount equally among its mapped classes."""
    industry_to_ksic = filter_code_level(
        industry_ksic(industry_source), "istans_code", 4
    ).filter(F.col("ksic_code") != "")
    matched = prefix_join(
        industry_hs.distinct(),
        industry_to_ksic.select("istans_code", "ksic_code").distinct(),
        levels=(4,),
    )
    hs6_to_ksic = matched.select(F.col("hsc").alias("hs6"), "ksic_code").distinct()
    hs6_to_ksic = with_group_totals(hs6_to_ksic, ["hs6"], ways=F.count("ksic_code"))
    allocated_amounts = (
        F.sum(ratio(amount, F.coalesce("ways", F.lit(1)))).alias(amount)
        for amount in AMOUNT_COLUMNS
    )
    return (
        lookup_join(
            _aggregate_by_subheading(with_year(code_flows), "year", AMOUNT_COLUMNS),
            hs6_to_ksic,
            "hs6",
            "left",
        )
        .groupBy("year", F.coalesce("ksic_code", F.lit(UNMAPPED)).alias("ksic_code"))
        .agg(*_sum_columns("codes"), *allocated_amounts)
    )


def flows_by_ksic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate yearly flows to standard industry (KSIC) classes so that the classes sum to the yearly total."""
    tables = read_inputs(spark, input_dir, "industry_source", "industry_hs")
    return allocate_to_classes(read_code_flows(spark, input_dir), *tables)
