"""Trading partner analytics: rankings, concentration, specialisation and market similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.months import month_index
from quayside.functions.numbers import ratio
from quayside.operators.aggregates import sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.filters import filter_direction
from quayside.operators.joins import lookup_join, with_group_totals
from quayside.operators.neighbours import nearest_by_cosine
from quayside.operators.ordering import top_n_per_group, rank_with_cumulative_sums
from quayside.operators.overlap import basket_overlap
from quayside.operators.reshape import unpivot_direction
from quayside.plans.flows import sum_positive_totals, read_partner_flows, with_year
from quayside.plans.reports import valid_rows
from quayside.schemas import AMOUNT_COLUMNS
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input
from quayside.sources.warehouse import Warehouse
from quayside.vocabulary import EXPORT, IMPORT

_MARKET_KEYS = ["year", "leaf", "direction"]

# 2^14 registers give a sketch of at most 16 KiB with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def _aggregate_yearly_by_partner(partner_flows: DataFrame) -> DataFrame:
    """Sum amounts into ``kusd`` per year, leaf, country and direction, keeping only positive totals."""
    keys = ["year", "leaf", "country"]
    return unpivot_direction(
        sum_by(with_year(partner_flows), keys, AMOUNT_COLUMNS), keys, ["kusd"]
    ).filter(F.col("kusd") > 0)


def rank_partners(partner_flows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N partners per year, leaf and direction, each with its share of the all-partner total."""
    partner_totals = materialize(_aggregate_yearly_by_partner(partner_flows))
    top_ranked = top_n_per_group(
        partner_totals, _MARKET_KEYS, [F.desc("kusd"), "country"], top_n, "position"
    )
    market_totals = partner_totals.groupBy(*_MARKET_KEYS).agg(
        F.sum("kusd").alias("whole")
    )
    share = ratio("kusd", "whole").alias("share")
    return cast_decimals_to_double(
        top_ranked.join(market_totals, _MARKET_KEYS).select(
            *_MARKET_KEYS, "position", "country", "kusd", share
        )
    )


def top_partners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the five largest export markets and import sources for each leaf and year."""
    return rank_partners(read_partner_flows(spark, input_dir))


def measure_concentration(partner_flows: DataFrame) -> DataFrame:
    """Compute partner concentration metrics per year, leaf and direction.

    These include the Herfindahl index, the top partner's share and the number of partners needed to
    reach 90 percent of the total.
    """
    share = ratio("kusd", "whole")
    return cast_decimals_to_double(
        rank_with_cumulative_sums(
            _aggregate_yearly_by_partner(partner_flows), _MARKET_KEYS, "country", "kusd"
        )
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.count("*").alias("partners"),
            F.sum("kusd").alias("kusd"),
            F.sum(share * share).alias("hhi"),
            F.max(share).alias("top_share"),
            F.count_if(F.col("before") * 100 < F.col("whole") * 90).alias(
                "partners_for_90"
            ),
        )
    )


def partner_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how concentrated each leaf's exports and imports are across partners."""
    return measure_concentration(read_partner_flows(spark, input_dir))


def compute_comparative_advantage(partner_flows: DataFrame) -> DataFrame:
    """Compute the Balassa index: a leaf's share of imports from a country divided by its share of all imports."""
    cells = materialize(
        sum_positive_totals(
            with_year(partner_flows), ["year", "country", "leaf"], "import_kusd"
        )
    )
    country_totals = cells.groupBy("year", "country").agg(
        F.sum("import_kusd").alias("country_kusd")
    )
    country_totals = with_group_totals(
        country_totals, ["year"], year_kusd=F.sum("country_kusd")
    )
    with_totals = with_group_totals(
        cells, ["year", "leaf"], leaf_kusd=F.sum("import_kusd")
    )
    with_totals = lookup_join(with_totals, country_totals, ["year", "country"])
    share_cols = {
        "country_share": ratio("import_kusd", "country_kusd"),
        "overall_share": ratio("leaf_kusd", "year_kusd"),
    }
    return cast_decimals_to_double(
        with_totals.withColumns(share_cols).select(
            *cells.columns, *share_cols, ratio(*share_cols).alias("rca")
        )
    )


def partner_specialisation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each partner's revealed comparative advantage (RCA) in the goods it supplies."""
    return compute_comparative_advantage(read_partner_flows(spark, input_dir, IMPORT))


def compute_market_similarity(partner_flows: DataFrame) -> DataFrame:
    """Compute the yearly Finger-Kreinin similarity for each pair of markets with at least one leaf in common."""
    cells = materialize(
        sum_positive_totals(
            with_year(partner_flows), ["year", "country", "leaf"], "export_kusd"
        )
    )
    with_totals = with_group_totals(
        cells, ["year", "country"], whole=F.sum("export_kusd")
    )
    shares = with_totals.select(
        "year", "country", "leaf", ratio("export_kusd", "whole").alias("share")
    )
    return basket_overlap(shares, "year", "country", "leaf", "share").toDF(
        "year", "country_a", "country_b", "shared_leaves", "similarity"
    )


def partner_similarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare export markets by the similarity of their product mix."""
    return compute_market_similarity(read_partner_flows(spark, input_dir, EXPORT))


def find_similar_leaves(partner_flows: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each leaf's nearest neighbours by cosine similarity of exports per country."""
    export_vectors = sum_positive_totals(
        partner_flows, ["leaf", "country"], "export_kusd"
    )
    neighbours = nearest_by_cosine(
        export_vectors, "leaf", "country", "export_kusd", num_neighbours
    )
    return neighbours.toDF("leaf", "neighbour", "position", "cosine")


def approx_similar_leaves(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each leaf, find the five other leaves with the most similar mix of export markets."""
    return find_similar_leaves(read_partner_flows(spark, input_dir, EXPORT))


def find_heavy_hitter_leaves(
    partner_flows: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return the leaves that account for at least ``min_percent`` of positive monthly exports to a country.

    The results are exact. Sums per country and leaf are partially aggregated before the shuffle and are
    cheaper than computing the monthly flows, so a sketch would not improve performance.
    """
    monthly_totals = sum_positive_totals(
        partner_flows, ["month", "country", "leaf"], "export_kusd"
    )
    leaf_totals = materialize(
        monthly_totals.groupBy("country", "leaf").agg(
            F.sum("export_kusd").alias("estimated_kusd")
        )
    )
    with_totals = with_group_totals(
        leaf_totals, ["country"], country_kusd=F.sum("estimated_kusd")
    )
    return cast_decimals_to_double(
        with_totals.filter(
            F.col("estimated_kusd") * 100 >= F.col("country_kusd") * min_percent
        )
    )


def approx_heavy_leaves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the goods that account for at least one percent of exports to each partner."""
    return find_heavy_hitter_leaves(read_partner_flows(spark, input_dir, EXPORT))


def build_link_sketches(report: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per month of the (country, leaf) pairs with a positive export row."""
    export_rows = valid_rows(
        filter_direction(report, EXPORT), "period", "country"
    ).filter(F.col("amount") > 0)
    return export_rows.groupBy("month").agg(
        F.hll_sketch_agg(F.xxhash64("country", "leaf"), _HLL_LG_CONFIG_K).alias(
            "sketch"
        )
    )


def estimate_distinct_links(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct link counts using only the sketches.

    An unpartitioned window is safe here because the input is one bounded-size sketch per calendar month.
    """
    month_window = Window.orderBy(month_index("month"))
    windows = {
        "links_12m": month_window.rangeBetween(-11, 0),
        "links_to_date": month_window,
    }
    return sketches.select(
        "month",
        F.hll_sketch_estimate("sketch").alias("links_month"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def approx_active_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist one sketch per month and use them to estimate the number of active partner-leaf export links."""
    sketches = build_link_sketches(read_input(spark, input_dir, "raw_country_category"))
    return estimate_distinct_links(
        Warehouse(spark, output_dir).replace("export_link_sketches", sketches)
    )
