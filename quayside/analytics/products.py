"""Product analytics on 10-digit HS codes: rankings, two-way trade and unit values (value per ton)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.codes import code_prefix
from quayside.functions.months import lag_months
from quayside.functions.numbers import ratio
from quayside.operators.aggregates import sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.ordering import rank_with_cumulative_sums
from quayside.operators.reshape import unpivot_direction
from quayside.plans.flows import sum_positive_totals, read_code_flows, with_year
from quayside.schemas import AMOUNT_COLUMNS, FLOW_MEASURES

# A sum of squares below this threshold is floating-point noise and is treated as zero variance.
_VARIANCE_EPSILON = 1e-9


def rank_codes(code_flows: DataFrame, core_percent: int = 80) -> DataFrame:
    """Rank codes by yearly export value, flagging those needed to reach ``core_percent`` as ``core``."""
    yearly_totals = sum_positive_totals(
        with_year(code_flows), ["year", "hs10"], "export_kusd"
    )
    return cast_decimals_to_double(
        rank_with_cumulative_sums(
            yearly_totals, ["year"], "hs10", "export_kusd"
        ).select(
            *("year", "hs10", "export_kusd", "position"),
            ratio("export_kusd", "whole").alias("share"),
            ratio(F.col("before") + F.col("export_kusd"), "whole").alias(
                "cumulative_share"
            ),
            (F.col("before") * 100 < F.col("whole") * core_percent).alias("core"),
        )
    )


def hs10_pareto(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank 10-digit codes by yearly exports and flag the top codes that make up 80 percent of the value."""
    return rank_codes(read_code_flows(spark, input_dir))


def compute_grubel_lloyd_index(code_flows: DataFrame) -> DataFrame:
    """Compute the Grubel-Lloyd index per year and heading, measuring overlap at the 10-digit level."""
    exports, imports = (F.greatest(amount, F.lit(0)) for amount in AMOUNT_COLUMNS)
    heading_totals = (
        sum_by(with_year(code_flows), ["year", "hs10"], AMOUNT_COLUMNS)
        .groupBy("year", code_prefix("hs10", 4).alias("hs4"))
        .agg(
            F.sum(exports + imports).alias("volume_kusd"),
            F.sum(F.least(exports, imports) * 2).alias("two_way_kusd"),
            F.count_if(F.least(exports, imports) > 0).alias("two_way_codes"),
        )
        .filter(F.col("volume_kusd") > 0)
    )
    return cast_decimals_to_double(
        heading_totals.withColumn("two_way_index", ratio("two_way_kusd", "volume_kusd"))
    )


def two_way_flow_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure intra-industry trade: the extent to which the same goods are both exported and imported."""
    return compute_grubel_lloyd_index(read_code_flows(spark, input_dir))


def unit_values(code_flows: DataFrame) -> DataFrame:
    """Return ``kusd``, ``ton`` and ``per_ton`` per month, code and direction where value and weight are positive."""
    keys = ["month", "hs10"]
    flows = unpivot_direction(
        cast_decimals_to_double(sum_by(code_flows, keys, FLOW_MEASURES)),
        keys,
        ["kusd", "ton"],
    )
    return flows.filter((F.col("kusd") > 0) & (F.col("ton") > 0)).withColumn(
        "per_ton", ratio("kusd", "ton")
    )


def compute_price_indices(code_flows: DataFrame) -> DataFrame:
    """Compute year-on-year Laspeyres, Paasche and Fisher indices per chapter over codes traded in both months."""
    prior_year_values = lag_months(
        F.struct("kusd", "ton", "per_ton"), 12, "hs10", "direction"
    )
    matched = (
        unit_values(code_flows)
        .withColumn("base", prior_year_values)
        .filter(F.col("base").isNotNull())
    )
    indices = matched.groupBy(
        "month", code_prefix("hs10", 2).alias("hs2"), "direction"
    ).agg(
        F.count("*").alias("codes"),
        ratio(F.sum(F.col("per_ton") * F.col("base.ton")), F.sum("base.kusd")).alias(
            "laspeyres"
        ),
        ratio(F.sum("kusd"), F.sum(F.col("base.per_ton") * F.col("ton"))).alias(
            "paasche"
        ),
        ratio(F.sum("kusd"), F.sum("base.kusd")).alias("value_index"),
    )
    fisher = F.sqrt(F.col("laspeyres") * F.col("paasche"))
    return indices.withColumns(
        {"fisher": fisher, "volume_index": ratio("value_index", fisher)}
    ).drop("value_index")


def unit_value_indices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each chapter's year-on-year change in value into a price index and a volume index."""
    return compute_price_indices(read_code_flows(spark, input_dir))


def flag_outliers(
    code_flows: DataFrame, min_observations: int = 12, max_log_ratio: float = 2.0
) -> DataFrame:
    """Return unit values whose absolute log ratio to their series' exact median exceeds ``max_log_ratio``."""
    series_window = Window.partitionBy("hs10", "direction")
    with_stats = unit_values(code_flows).withColumns(
        {
            "median_per_ton": F.percentile("per_ton", 0.5).over(series_window),
            "observations": F.count("*").over(series_window),
        }
    )
    return (
        with_stats.withColumn("ratio", ratio("per_ton", "median_per_ton"))
        .filter(
            (F.col("observations") >= min_observations)
            & (F.abs(F.log("ratio")) > max_log_ratio)
        )
        .select(
            "hs10",
            "direction",
            "month",
            "kusd",
            "ton",
            "per_ton",
            "median_per_ton",
            "ratio",
        )
    )


def unit_value_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag months in which a code's value per ton is implausible, e.g. because kilograms were entered as tons."""
    return flag_outliers(read_code_flows(spark, input_dir))


def estimate_unit_value_quantiles(
    code_flows: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of value per ton using mergeable, bounded-size sketches."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    keys = [
        F.year("month").alias("year"),
        code_prefix("hs10", 2).alias("hs2"),
        "direction",
    ]
    quantiles = F.percentile_approx(
        "per_ton", list(probabilities.values()), int(1 / relative_error)
    )
    group_stats = (
        unit_values(code_flows)
        .groupBy(*keys)
        .agg(F.count("*").alias("observations"), quantiles.alias("quantiles"))
    )
    return group_stats.withColumns(
        {name: F.get("quantiles", index) for index, name in enumerate(probabilities)}
    ).drop("quantiles")


def approx_unit_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the typical range of value per ton for each chapter, year and direction."""
    return estimate_unit_value_quantiles(read_code_flows(spark, input_dir))


def fit_elasticities(code_flows: DataFrame, min_observations: int = 24) -> DataFrame:
    """Fit the least-squares slope of log import weight on log price per heading, with code fixed effects.

    Centred moments are computed per code in one pass and then summed, which avoids joining the means
    back to the observations.
    """
    log_price = F.log("per_ton")
    log_weight = F.log("ton")
    n = F.count("*")
    moments = {
        "xx": F.var_pop(log_price) * n,
        "yy": F.var_pop(log_weight) * n,
        "xy": F.covar_pop(log_price, log_weight) * n,
    }
    heading_moments = (
        unit_values(code_flows)
        .filter(F.col("direction") == "import")
        .groupBy("hs10")
        .agg(
            n.alias("observations"),
            *(expr.alias(name) for name, expr in moments.items()),
        )
        .groupBy(code_prefix("hs10", 4).alias("hs4"))
        .agg(
            n.alias("codes"),
            *(F.sum(name).alias(name) for name in ("observations", *moments)),
        )
    )
    xx, yy, xy = map(F.col, moments)
    has_variance = F.least(xx, yy) >= _VARIANCE_EPSILON
    return heading_moments.filter(F.col("observations") >= min_observations).select(
        *("hs4", "observations", "codes"),
        F.when(has_variance, ratio(xy, xx)).alias("elasticity"),
        F.when(has_variance, ratio(xy * xy, xx * yy)).alias("r_squared"),
    )


def import_price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the elasticity of import weight with respect to value per ton for each heading."""
    return fit_elasticities(read_code_flows(spark, input_dir))
