"""Time series analytics. Windows here are partitioned by series, with at most one row per month in each."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.months import (
    month_from_index,
    month_index,
    lag_months,
    series_window,
)
from quayside.functions.numbers import zero_if_null, ratio, total
from quayside.operators.aggregates import sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.joins import with_group_totals
from quayside.operators.measures import FLOW_DIRECTIONS
from quayside.operators.ordering import first_per_key
from quayside.operators.reshape import with_lagged_measure
from quayside.plans.flows import (
    sum_positive_totals,
    read_code_flows,
    read_leaf_flows,
    read_partner_flows,
    with_year,
)
from quayside.schemas import AMOUNT_COLUMNS
from quayside.sources.scratch import materialize
from quayside.vocabulary import EXPORT


def compute_growth_rates(code_flows: DataFrame) -> DataFrame:
    """Return each code's monthly amounts with month-on-month and year-on-year growth rates as fractions."""
    rates = {
        f"{direction}_{suffix}": ratio(
            f"{direction}_kusd", lag_months(f"{direction}_kusd", months, "hs10")
        )
        - 1
        for suffix, months in (("mom", 1), ("yoy", 12))
        for direction in FLOW_DIRECTIONS
    }
    return cast_decimals_to_double(
        sum_by(code_flows, ["month", "hs10"], AMOUNT_COLUMNS)
    ).withColumns(rates)


def hs10_growth_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year growth per 10-digit code; null if the base month is missing."""
    return compute_growth_rates(read_code_flows(spark, input_dir))


def add_running_totals(partner_flows: DataFrame) -> DataFrame:
    """Return monthly flows per partner and leaf with year-to-date and trailing 12-calendar-month totals."""
    trailing_window = series_window("country", "leaf").rangeBetween(-11, 0)
    ytd_window = Window.partitionBy("country", "leaf", F.year("month")).orderBy("month")
    totals = sum_by(partner_flows, ["month", "country", "leaf"], AMOUNT_COLUMNS).select(
        "*",
        *(
            F.sum(f"{direction}_kusd").over(ytd_window).alias(f"{direction}_ytd_kusd")
            for direction in FLOW_DIRECTIONS
        ),
        *(
            F.sum(f"{direction}_kusd")
            .over(trailing_window)
            .alias(f"{direction}_12m_kusd")
            for direction in FLOW_DIRECTIONS
        ),
        F.count("*").over(trailing_window).alias("months_12m"),
    )
    balance = (F.col("export_12m_kusd") - F.col("import_12m_kusd")).alias(
        "balance_12m_kusd"
    )
    return cast_decimals_to_double(
        totals.select(*totals.columns[:-1], balance, "months_12m")
    )


def running_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute year-to-date and trailing twelve-month totals for every partner and leaf."""
    return add_running_totals(read_partner_flows(spark, input_dir))


def contributions_to_growth(partner_flows: DataFrame) -> DataFrame:
    """Compute each partner's and each leaf's contribution to the year-on-year growth of monthly exports."""
    dimensions = (
        F.struct(F.lit(name).alias("dimension"), F.col(name).alias("member"))
        for name in ("country", "leaf")
    )
    unpivoted = partner_flows.select(
        month_index("month").alias("period"),
        "export_kusd",
        F.inline(F.array(*dimensions)),
    )
    member_totals = sum_by(
        unpivoted, ["period", "dimension", "member"], ["export_kusd"]
    )
    lagged = materialize(
        with_lagged_measure(
            member_totals, ["dimension", "member"], "period", 12, "export_kusd"
        )
    )
    with_totals = with_group_totals(
        lagged,
        ["period", "dimension"],
        all_now=F.sum("current"),
        all_before=F.sum("earlier"),
    )
    change = zero_if_null("current") - zero_if_null("earlier")
    return cast_decimals_to_double(
        with_totals.filter(
            F.col("all_now").isNotNull() & F.col("all_before").isNotNull()
        ).select(
            month_from_index("period").alias("month"),
            "dimension",
            "member",
            zero_if_null("current").alias("export_kusd"),
            zero_if_null("earlier").alias("previous_kusd"),
            change.alias("change_kusd"),
            ratio(change, "all_before").alias("contribution"),
        )
    )


def growth_contributions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each month's export growth by partner and by leaf; each breakdown sums to the growth rate."""
    # Partition by leaf and period so partners are pre-aggregated in one task and only the sum is shuffled again.
    return contributions_to_growth(
        read_partner_flows(spark, input_dir, together=["leaf", "period"])
    )


def decompose_export_margins(partner_flows: DataFrame) -> DataFrame:
    """Count new, lost and continuing leaves per market and year, with each group's effect on exports."""
    yearly_exports = sum_by(
        with_year(partner_flows), ["year", "country", "leaf"], ["export_kusd"]
    )
    has_current = zero_if_null("current") > 0
    has_prior = zero_if_null("earlier") > 0
    margins = {
        "new_leaves": F.count_if(has_current & ~has_prior),
        "lost_leaves": F.count_if(has_prior & ~has_current),
        "continuing_leaves": F.count_if(has_current & has_prior),
        "new_kusd": total(F.when(has_current & ~has_prior, F.col("current"))),
        "lost_kusd": total(F.when(has_prior & ~has_current, F.col("earlier"))),
        "continuing_change_kusd": total(
            F.when(has_current & has_prior, F.col("current") - F.col("earlier"))
        ),
    }
    flow_counts = {"flows_now": F.count("current"), "flows_before": F.count("earlier")}
    market_margins = materialize(
        with_lagged_measure(
            yearly_exports, ["country", "leaf"], "year", 1, "export_kusd"
        )
        .groupBy("year", "country")
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in (margins | flow_counts).items()
            )
        )
    )
    is_comparable = (F.sum("flows_now") > 0) & (F.sum("flows_before") > 0)
    is_active = (
        F.col("new_leaves") + F.col("lost_leaves") + F.col("continuing_leaves") > 0
    )
    filtered = with_group_totals(
        market_margins, ["year"], comparable=is_comparable
    ).filter(F.col("comparable") & is_active)
    return cast_decimals_to_double(filtered.select("year", "country", *margins))


def export_margins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each market's yearly export change into the extensive and the intensive margin."""
    return decompose_export_margins(read_partner_flows(spark, input_dir))


def estimate_spell_survival(partner_flows: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier curve per market for spells: consecutive months in which a leaf is exported there."""
    flows = materialize(
        sum_by(partner_flows, ["month", "country", "leaf"], ["export_kusd"])
    )
    # Gaps and islands: month index minus row number is constant over consecutive months, so it identifies the spell.
    spell_id = month_index("month") - F.row_number().over(
        series_window("country", "leaf")
    )
    spells = (
        flows.filter(F.col("export_kusd") > 0)
        .withColumn("spell", spell_id)
        .groupBy("country", "leaf", "spell")
        .agg(
            F.count("*").cast("int").alias("months"), F.max("month").alias("last_month")
        )
        .withColumn(
            "running", F.col("last_month") == flows.agg(F.max("month")).scalar()
        )
    )
    duration_counts = spells.groupBy("country", "months").agg(
        F.count_if(~F.col("running")).alias("ended"),
        F.count_if("running").alias("censored"),
    )
    market_window = Window.partitionBy("country")
    at_risk = F.sum(F.col("ended") + F.col("censored")).over(
        market_window.orderBy(F.desc("months"))
    )
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        market_window.orderBy("months")
    )
    life_table = duration_counts.select(
        "country", "months", at_risk.alias("at_risk"), "ended", "censored"
    )
    return life_table.withColumn("survival", survival)


def export_spell_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the survival curve of export relationships in each market."""
    return estimate_spell_survival(read_partner_flows(spark, input_dir))


def _fill_missing_months(series: DataFrame, key: str, measure: str) -> DataFrame:
    """Zero-fill the missing months between the first and last month of each series."""
    index = month_index("month")
    end_index = F.coalesce(F.lead(index).over(series_window(key)) - 1, index)
    exploded = series.withColumn("through", end_index).select(
        "*", F.posexplode(F.sequence(index, "through"))
    )
    value = zero_if_null(F.when(F.col("pos") == 0, F.col(measure)))
    return exploded.select(
        key, month_from_index("col").alias("month"), value.alias(measure)
    )


def _centred_moving_average(measure: str, key: str) -> Column:
    """Return the 2x12 moving average of a gapless series using exact sums; null for the first and last six months."""
    window = series_window(key)
    endpoint_sum = F.lag(measure, 6).over(window) + F.lead(measure, 6).over(window)
    return (F.sum(measure).over(window.rowsBetween(-5, 5)) * 2 + endpoint_sum).cast(
        "double"
    ) / 24


def decompose_seasonality(leaf_flows: DataFrame) -> DataFrame:
    """Apply classical multiplicative decomposition to each leaf's monthly exports."""
    series = _fill_missing_months(
        sum_by(leaf_flows, ["leaf", "month"], ["export_kusd"]), "leaf", "export_kusd"
    )
    with_trend = cast_decimals_to_double(
        series.withColumn("trend_kusd", _centred_moving_average("export_kusd", "leaf"))
    )

    leaf_window = Window.partitionBy("leaf")
    season_window = Window.partitionBy("leaf", F.month("month"))
    detrended = F.when(F.col("trend_kusd") > 0, ratio("export_kusd", "trend_kusd"))
    with_averages = with_trend.withColumns(
        {
            "average": F.avg(detrended).over(season_window),
            "opens_season": F.col("month") == F.min("month").over(season_window),
        }
    )
    season_avg = F.when(F.col("opens_season"), F.col("average"))
    factor = F.when(
        F.count(season_avg).over(leaf_window) == 12,
        ratio("average", F.avg(season_avg).over(leaf_window)),
    )
    with_factor = with_averages.select(
        *with_trend.columns, factor.alias("seasonal_factor")
    )
    return with_factor.withColumn(
        "adjusted_kusd", ratio("export_kusd", "seasonal_factor")
    )


def seasonal_adjustment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the trend, seasonal factor and seasonally adjusted exports of every leaf."""
    return decompose_seasonality(read_leaf_flows(spark, input_dir))


def _zero_fill_observed_months(leaf_flows: DataFrame) -> DataFrame:
    """Zero-fill each leaf over the months in which any leaf has exports, so months never downloaded stay missing."""
    exports = materialize(
        sum_positive_totals(leaf_flows, ["leaf", "month"], "export_kusd")
    )
    calendar = (
        exports.select("leaf")
        .distinct()
        .withColumn("months", exports.agg(F.collect_set("month")).scalar())
    )
    filled = calendar.select("leaf", F.explode("months").alias("month")).unionByName(
        exports, allowMissingColumns=True
    )
    return sum_by(filled, ["leaf", "month"], ["export_kusd"])


def find_level_shifts(
    leaf_flows: DataFrame, min_months: int = 6, min_factor: float = 3.0
) -> DataFrame:
    """Find the best single change point in each leaf's exports, keeping only persistent level shifts.

    Levels are geometric means of one plus the amount, so months without exports count. Each segment needs
    at least ``min_months``. The levels must differ by ``min_factor``, the step must fit better than a log-linear
    trend, and the mean of the last ``min_months`` must be closer to the new level than to the old one.
    """
    window = series_window("leaf")
    log_exports = F.log1p("export_kusd")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "after": window.rowsBetween(0, Window.unboundedFollowing),
    }
    time_index = month_index("month")
    splits = _zero_fill_observed_months(leaf_flows).select(
        "leaf",
        "month",
        *(
            F.count("*").over(frame).alias(f"months_{name}")
            for name, frame in segments.items()
        ),
        *(
            F.avg(log_exports).over(frame).alias(name)
            for name, frame in segments.items()
        ),
        (
            F.regr_slope(log_exports, time_index).over(full_window)
            * F.regr_sxy(log_exports, time_index).over(full_window)
        ).alias("trend_gain"),
    )
    n_before, n_after, mean_before, mean_after = map(
        F.col, ("months_before", "months_after", "before", "after")
    )
    splits = splits.withColumn(
        "recent", F.max(F.when(n_after == min_months, mean_after)).over(full_window)
    )

    # Gain is a model's reduction in squared error relative to a constant-mean baseline.
    gain = (
        n_before * n_after / (n_before + n_after) * F.pow(mean_after - mean_before, 2)
    )
    best_splits = first_per_key(
        splits.filter(F.least(n_before, n_after) >= min_months),
        ["leaf"],
        [-F.round(gain, 6), "month"],
    )
    is_persistent = F.abs(F.col("recent") - mean_after) < F.abs(
        F.col("recent") - mean_before
    )
    shifts = best_splits.filter(
        (F.abs(mean_after - mean_before) >= math.log(min_factor))
        & (gain > F.col("trend_gain"))
        & is_persistent
    )
    levels = shifts.select(
        "leaf",
        "month",
        n_before,
        n_after,
        *(F.expm1(name).alias(f"{name}_kusd") for name in segments),
    )
    return levels.withColumn("factor", ratio("after_kusd", "before_kusd"))


def export_level_shifts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find leaves with a persistent level shift in exports, which often means goods were reclassified."""
    return find_level_shifts(read_leaf_flows(spark, input_dir, EXPORT))
