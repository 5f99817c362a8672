"""Impute export weights from amounts, using the unit price of the same or related HS codes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.codes import code_prefix
from quayside.functions.numbers import zero_if_null, ratio
from quayside.operators.aggregates import sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.joins import lookup_join, with_group_totals
from quayside.plans.flows import read_code_flows
from quayside.sources.scratch import materialize

# Prefix lengths that group related codes: all codes, chapter, heading and subheading.
_HS_PREFIX_LENGTHS = [0, 2, 4, 6]


def _median_price_stats(flows: DataFrame) -> DataFrame:
    """Return each code's count of monthly log prices, and the middle sorted price with its two neighbours."""
    prices = flows.groupBy("hs10").agg(
        F.sort_array(F.collect_list("price")).alias("prices")
    )
    mid_index = F.shiftright(F.size("prices"), 1)
    indices = {"below": mid_index - 1, "middle": mid_index, "above": mid_index + 1}
    price_columns = (
        F.get("prices", index).alias(name) for name, index in indices.items()
    )
    return prices.select("hs10", F.size("prices").alias("priced"), *price_columns)


def _leave_one_out_median() -> Column:
    """Return the median log price of a row's code excluding the row itself, using ``_median_price_stats`` columns."""
    price, below, middle, above = (
        F.col(name) for name in ("price", "below", "middle", "above")
    )
    is_even_count = F.col("priced") % 2 == 0
    return (
        F.when(
            price.isNull(),
            F.when(is_even_count, (below + middle) / 2).otherwise(middle),
        )
        .when(is_even_count, F.when(price >= middle, below).otherwise(middle))
        .when(price < middle, (middle + above) / 2)
        .when(price > middle, (below + middle) / 2)
        .otherwise((below + above) / 2)
    )


def _sibling_mean_prices(price_stats: DataFrame) -> DataFrame:
    """Return, per code, the mean log price of the other priced codes that share the longest HS prefix with it.

    Sums are decimal, so subtracting a code's own price leaves no floating-point residue.
    """
    own_price = F.col("middle").cast("decimal(18,12)")
    prefixes = price_stats.withColumn("depth", F.explode(F.lit(_HS_PREFIX_LENGTHS)))
    prefixes = prefixes.withColumn("family", code_prefix("hs10", F.col("depth")))
    prefix_totals = with_group_totals(
        prefixes,
        ["depth", "family"],
        price_sum=F.sum(own_price),
        price_count=F.count(own_price),
    )
    sibling_count = F.col("price_count") - own_price.isNotNull().cast("int")
    sibling_mean = ratio(F.col("price_sum") - zero_if_null(own_price), sibling_count)
    return (
        prefix_totals.filter(sibling_count > 0)
        .groupBy("hs10")
        .agg(F.max_by(sibling_mean, "depth").alias("family_price"))
    )


def estimate_weights(code_flows: DataFrame) -> DataFrame:
    """Return the reported weight and a leave-one-out estimate for each code and month with exports."""
    flows = cast_decimals_to_double(
        sum_by(code_flows, ["month", "hs10"], ["export_kusd", "export_ton"])
    )
    reported_weight = F.when(F.col("export_ton") > 0, F.col("export_ton"))
    flows = flows.filter(F.col("export_kusd") > 0).withColumn(
        "reported_ton", reported_weight
    )
    flows = materialize(
        flows.withColumn("price", F.log(ratio("export_kusd", "reported_ton")))
    )
    price_stats = materialize(_median_price_stats(flows))
    flows_with_stats = lookup_join(
        flows,
        price_stats.join(_sibling_mean_prices(price_stats), "hs10", "left"),
        "hs10",
    )
    estimated_weight = F.col("export_kusd") / F.exp(
        F.coalesce(_leave_one_out_median(), "family_price")
    )
    return flows_with_stats.select(
        "month",
        "hs10",
        "export_kusd",
        "reported_ton",
        estimated_weight.alias("estimated_ton"),
    )


def missing_weight_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate export weights to impute the missing and zero values that leave value per ton undefined."""
    return estimate_weights(read_code_flows(spark, input_dir))
