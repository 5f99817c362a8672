"""Estimate each industry's exposure to each trading partner, which no single source report provides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.codes import code_level
from quayside.functions.numbers import ratio
from quayside.operators.aggregates import distinct_values
from quayside.operators.joins import lookup_join, salted_lookup_join, with_group_totals
from quayside.operators.reshape import unpivot_direction
from quayside.plans.classifications import get_primary_leaves, build_industry_links
from quayside.plans.flows import read_code_flows, read_partner_flows, with_year
from quayside.schemas import AMOUNT_COLUMNS
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_inputs

_PERIOD_KEYS = ["year", "direction"]


def _aggregate_yearly(flows: DataFrame, *keys: str) -> DataFrame:
    yearly_totals = (
        with_year(flows)
        .groupBy("year", *keys)
        .agg(*(F.sum(name).alias(name) for name in AMOUNT_COLUMNS))
    )
    return unpivot_direction(yearly_totals, ["year", *keys], ["kusd"]).filter(
        F.col("kusd") > 0
    )


def estimate_exposure(
    code_flows: DataFrame,
    partner_flows: DataFrame,
    concordance: DataFrame,
    industry_links: DataFrame,
) -> DataFrame:
    """Allocate each code's yearly amount using its leaf category's partner shares, and sum by industry.

    ``industry_links`` maps ``hs6`` to ``istans_code``. Amounts with no leaf, or whose leaf has no partners,
    get a null country. Codes are pre-aggregated by industry and leaf to limit the partner join's fan-out.
    """
    classified_flows = lookup_join(
        _aggregate_yearly(code_flows, "hs10", "hs6"),
        distinct_values(concordance, "hs10"),
        "hs10",
        "left_semi",
    )
    mapped_flows = lookup_join(
        lookup_join(classified_flows, get_primary_leaves(concordance), "hs10", "left"),
        industry_links,
        "hs6",
    )
    amounts = materialize(
        mapped_flows.groupBy(*_PERIOD_KEYS, "istans_code", "leaf").agg(
            F.sum("kusd").alias("kusd")
        )
    )

    leaf_keys = [*_PERIOD_KEYS, "leaf"]
    industry_keys = [*_PERIOD_KEYS, "istans_code"]
    partner_shares = with_group_totals(
        materialize(_aggregate_yearly(partner_flows, "leaf", "country")),
        leaf_keys,
        whole=F.sum("kusd"),
    )
    partner_shares = materialize(
        partner_shares.select(
            *leaf_keys, "country", ratio("kusd", "whole").alias("part")
        )
    )
    allocated_kusd = F.sum(
        F.col("kusd").cast("double") * F.coalesce("part", F.lit(1.0))
    ).alias("estimated_kusd")
    estimates = materialize(
        salted_lookup_join(amounts, partner_shares, leaf_keys, "left")
        .groupBy(*industry_keys, "country")
        .agg(allocated_kusd)
    )
    return with_group_totals(
        estimates, industry_keys, whole=F.sum("estimated_kusd")
    ).select(
        *industry_keys,
        code_level("istans_code").alias("level"),
        "country",
        "estimated_kusd",
        ratio("estimated_kusd", "whole").alias("share"),
    )


def industry_partner_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each industry's yearly exports and imports per partner from the partner mix of its goods."""
    concordance, industry_source, industry_hs = read_inputs(
        spark, input_dir, "concordance", "industry_source", "industry_hs"
    )
    flows = read_code_flows(spark, input_dir), read_partner_flows(spark, input_dir)
    return estimate_exposure(
        *flows, concordance, build_industry_links(industry_source, industry_hs)
    )
