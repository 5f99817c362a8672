"""Year-ahead forecasts by seasonal exponential smoothing of log amounts.

Each series is modelled as a level plus a month-of-year seasonal effect. The effects are estimated from the
series' own detrended history and shrunk towards zero when few years are observed. The level is an exponentially
weighted mean with a half-life chosen by backtest, extrapolated with a growth rate pooled across all series.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain
from math import sqrt
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.months import month_from_index, month_index
from quayside.functions.numbers import zero_if_null, ratio, deterministic_sum, total
from quayside.operators.aggregates import sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.joins import lookup_join, with_group_totals
from quayside.operators.partitioning import estimate_task_count
from quayside.operators.reshape import union_all, unpivot_direction
from quayside.plans.classifications import UNMAPPED, get_primary_paths
from quayside.plans.flows import read_leaf_flows, read_partner_flows
from quayside.schemas import AMOUNT_COLUMNS, CATEGORY_COLUMNS
from quayside.session import concurrently
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input

HORIZON = 12
HALF_LIVES = (1.0, 2.0, 4.0, 8.0, 16.0)

_SERIES_KEYS = ["leaf", "direction"]
_NUM_LEVELS = len(CATEGORY_COLUMNS) + 1
_DEFAULT_HALF_LIFE = 4.0
_SEASON_SHRINKAGE_YEARS = 1
_MAX_MONTHLY_GROWTH = 0.1
# Half-life, in months, for weighting a leaf's partner shares and its rate of active months.
_ACTIVITY_HALF_LIFE = 6.0
# Z-score of a two-sided 80% normal interval.
_Z_80 = 1.2816


def _aggregate_monthly(
    flows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return cast_decimals_to_double(
        sum_by(flows.withColumn("t", month_index("month")), [*keys, "t"], measures)
    )


def _latest_month_index(series: DataFrame) -> int:
    return series.agg(F.max("t")).first()[0] or 0


def forecast_exp_smoothing(
    series: DataFrame, keys: Sequence[str], origin: int, half_lives: Sequence[float]
) -> DataFrame:
    """Forecast ``kusd`` for the year after month ``origin``, fitting on the positive months up to it.

    Returns one row per series, ``half_life`` and month ``t``, with ``forecast_kusd`` and the number of
    training months, ``observations``.
    """
    t, y = F.col("t"), F.log1p("kusd")
    series_window = (
        Window.partitionBy(*keys)
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    slope = zero_if_null(F.regr_slope(y, t).over(series_window))
    residual = (
        y - F.avg(y).over(series_window) - slope * (t - F.avg(t).over(series_window))
    )
    history = series.filter((t <= origin) & (F.col("kusd") > 0))
    detrended = history.withColumns(
        {"slope": slope, "residual": residual, "age": F.max(t).over(series_window) - t}
    )
    seasonal_residuals = [
        F.when(t % 12 == season, F.col("residual")) for season in range(12)
    ]
    effects = (
        zero_if_null(F.sum(r).over(series_window))
        / (F.count(r).over(series_window) + _SEASON_SHRINKAGE_YEARS)
        for r in seasonal_residuals
    )
    effect = F.get("effects", t % 12)
    weight = F.pow(0.5, F.col("age") / F.col("half_life"))
    fits = materialize(
        detrended.withColumn("effects", F.array(*effects))
        .withColumn("half_life", F.explode(F.lit(list(half_lives))))
        .groupBy(*keys, "half_life", "effects", "slope")
        .agg(
            F.count("*").alias("observations"),
            (F.sum(weight * (y - effect)) / F.sum(weight)).alias("level"),
            (F.sum(weight * t) / F.sum(weight)).alias("level_at"),
        )
    )
    # Inverse-variance weighting: the variance of a slope falls with the cube of the series length.
    precision = F.pow(F.least("observations", F.lit(120)) / 120, 3)
    clipped_slope = F.greatest(
        F.least("slope", F.lit(_MAX_MONTHLY_GROWTH)), F.lit(-_MAX_MONTHLY_GROWTH)
    )
    growth = fits.agg(
        ratio(
            deterministic_sum(clipped_slope * precision), deterministic_sum(precision)
        )
    ).scalar()
    elapsed = F.least(t - F.col("level_at"), F.lit(2 * HORIZON))
    forecast = F.greatest(
        F.expm1(F.col("level") + effect + growth * elapsed), F.lit(0.0)
    )
    future_months = fits.withColumn(
        "t", F.explode(F.sequence(F.lit(origin + 1), F.lit(origin + HORIZON)))
    )
    return future_months.select(
        *keys, "half_life", "t", "observations", forecast.alias("forecast_kusd")
    )


def choose_half_life(series: DataFrame, keys: Sequence[str], origin: int) -> float:
    """Return the half-life with the lowest backtest error, holding out the year up to ``origin``."""
    trials = forecast_exp_smoothing(series, keys, origin - HORIZON, HALF_LIVES).join(
        series.filter(F.col("kusd") > 0), [*keys, "t"]
    )
    error = deterministic_sum(F.abs(F.log1p("forecast_kusd") - F.log1p("kusd"))).alias(
        "error"
    )
    best = trials.groupBy("half_life").agg(error).orderBy("error", "half_life").first()
    return best.half_life if best else _DEFAULT_HALF_LIFE


def backtest_exports(leaf_flows: DataFrame, min_months: int = 24) -> DataFrame:
    """Backtest each leaf's last twelve months, returning the forecast, actual and seasonal naive values."""
    series = materialize(
        _aggregate_monthly(leaf_flows, ["leaf"], ["export_kusd"]).withColumnRenamed(
            "export_kusd", "kusd"
        )
    )
    origin = _latest_month_index(series) - HORIZON
    forecasts = forecast_exp_smoothing(
        series, ["leaf"], origin, [choose_half_life(series, ["leaf"], origin)]
    )
    recent = series.filter(F.col("t") > origin - HORIZON)
    actual = recent.withColumnRenamed("kusd", "actual_kusd")
    naive = recent.select(
        "leaf", (F.col("t") + HORIZON).alias("t"), F.col("kusd").alias("naive_kusd")
    )
    return (
        forecasts.filter(F.col("observations") >= min_months)
        .join(actual, ["leaf", "t"], "left")
        .join(naive, ["leaf", "t"], "left")
        .select(
            "leaf",
            month_from_index("t").alias("month"),
            "actual_kusd",
            "naive_kusd",
            "forecast_kusd",
        )
    )


def export_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest each leaf's year-ahead export forecast against a seasonal naive baseline."""
    return backtest_exports(read_leaf_flows(spark, input_dir))


def _pivot_by_step(value: Column, origin: int, names: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that pivot ``value`` into one column per month after ``origin``."""
    return [
        total(F.when(F.col("t") == origin + step, value)).alias(name)
        for step, name in enumerate(names, 1)
    ]


def _forecast_by_partner(
    partner_series: DataFrame,
    leaf_series: DataFrame,
    origin: int,
    half_life: float,
    names: Sequence[str],
) -> DataFrame:
    """Forecast each leaf from ``origin``, scale by its rate of active months and allocate by recent partner share."""
    t = F.col("t")
    decay = 0.5 ** (1 / _ACTIVITY_HALF_LIFE)
    weight = F.pow(decay, origin - t)
    max_weight_sum = (1 - F.pow(decay, origin + 1 - F.min(t))) / (1 - decay)
    activity_rates = (
        leaf_series.filter(t <= origin)
        .groupBy(*_SERIES_KEYS)
        .agg((F.sum(weight) / max_weight_sum).alias("presence"))
    )
    forecasts = (
        forecast_exp_smoothing(leaf_series, _SERIES_KEYS, origin, [half_life])
        .join(activity_rates, _SERIES_KEYS)
        .groupBy(*_SERIES_KEYS)
        .agg(*_pivot_by_step(F.col("forecast_kusd") * F.col("presence"), origin, names))
    )
    weighted_amounts = (
        partner_series.filter(t <= origin)
        .groupBy(*_SERIES_KEYS, "country")
        .agg(F.sum(weight * F.col("kusd")).alias("recent"))
    )
    shares = with_group_totals(
        weighted_amounts, _SERIES_KEYS, all_recent=F.sum("recent")
    )
    allocations = (
        (F.col(name) * ratio("recent", "all_recent")).alias(name) for name in names
    )
    return lookup_join(shares, forecasts, _SERIES_KEYS).select(
        *_SERIES_KEYS, "country", *allocations
    )


def _rmse(errors: str) -> Column:
    return F.sqrt(
        F.aggregate(errors, F.lit(0.0), lambda acc, error: acc + error * error)
        / HORIZON
    )


def _horizon_error_factors(half_life: float) -> list[float]:
    """Return each forecast step's standard error relative to the RMSE over the whole horizon.

    In exponential smoothing, every month ahead adds the squared smoothing rate to the variance (Hyndman
    et al., "Forecasting with Exponential Smoothing", 2008). This cannot be estimated from a single backtest
    year, where the forecast step is confounded with the calendar month.
    """
    alpha = 1 - 0.5 ** (1 / half_life)
    variances = [1 + step * alpha**2 for step in range(HORIZON)]
    return [sqrt(variance / fmean(variances)) for variance in variances]


def _interval_half_width(nodes: DataFrame, half_life: float) -> Column:
    """Return the half-width of a node's prediction interval at a ``step``: last year's RMSE times two factors.

    The horizon factor grows with the step. The calibration factor is the 80th percentile, within the node's
    ``tier``, of last year's absolute errors relative to the previous year's RMSE. A single year's RMSE may be
    low by chance, so each node's RMSE relative to its forecast size is floored at the tier median.
    """
    step_errors = nodes.select(
        "tier",
        _rmse("earlier").alias("typical"),
        F.posexplode("recent").alias("step", "error"),
    )

    def tier_quantile(
        df: DataFrame, value: Column, quantile: float, lower_bound: float
    ) -> Column:
        # Rounding bounds the number of distinct values that the exact percentile holds in memory.
        rounded = F.round(F.when(value > 100, 100.0).otherwise(value), 2)
        quantile_by_tier = dict(
            df.groupBy("tier").agg(F.percentile(rounded, quantile)).collect()
        )
        return F.get(
            F.lit(
                [
                    max(quantile_by_tier.get(tier) or 0.0, lower_bound)
                    for tier in range(2 * _NUM_LEVELS)
                ]
            ),
            "tier",
        )

    horizon_factor = F.get(F.lit(_horizon_error_factors(half_life)), "step")
    calibration_factor = tier_quantile(
        step_errors, ratio(F.abs("error"), "typical") / horizon_factor, 0.8, _Z_80
    )
    median_relative_rmse = tier_quantile(
        nodes, ratio(_rmse("recent"), _rmse("ahead")), 0.5, 0.0
    )
    return (
        F.greatest(_rmse("recent"), median_relative_rmse * _rmse("ahead"))
        * horizon_factor
        * calibration_factor
    )


def forecast_hierarchy(partner_flows: DataFrame, concordance: DataFrame) -> DataFrame:
    """Forecast next year's monthly flows for every category node, per partner and in total (null ``country``).

    Leaves are forecast, allocated to partners and rolled up, so ``forecast_kusd`` is coherent along both
    hierarchies. ``lower_kusd`` and ``upper_kusd`` bound a prediction interval that targets at least 80% coverage.
    It is based on each node's own backtest errors from last year, with the model tuned on earlier years only, so
    correlated errors are accounted for. Structural breaks are not: a level shift in large leaves puts the top
    totals outside their narrow intervals. Leaves without a category path are grouped under 'unmapped'.
    """
    partner_series = unpivot_direction(
        _aggregate_monthly(partner_flows, ["country", "leaf"], AMOUNT_COLUMNS),
        ["country", "leaf", "t"],
        ["kusd"],
    )
    partner_series = materialize(partner_series.filter(F.col("kusd") > 0))
    leaf_series = materialize(sum_by(partner_series, [*_SERIES_KEYS, "t"], ["kusd"]))
    origin = _latest_month_index(leaf_series)
    tuning_jobs = (
        partial(choose_half_life, leaf_series, _SERIES_KEYS, cutoff)
        for cutoff in (origin, origin - HORIZON)
    )
    half_life, backtest_half_life = concurrently(
        partner_series.sparkSession, *tuning_jobs
    )

    # Pivot the twelve months into columns, so the rollups over both hierarchies shuffle a twelfth of the rows.
    columns_by_year = {
        year: [f"{year}_{step}" for step in range(HORIZON)]
        for year in ("ahead", "recent", "earlier")
    }
    parts = [
        _forecast_by_partner(
            partner_series, leaf_series, origin, half_life, columns_by_year["ahead"]
        )
    ]
    for year, backtest_origin in (
        ("recent", origin - HORIZON),
        ("earlier", origin - 2 * HORIZON),
    ):
        parts.append(
            _forecast_by_partner(
                partner_series,
                leaf_series,
                backtest_origin,
                backtest_half_life,
                columns_by_year[year],
            )
        )
        parts.append(
            partner_series.groupBy(*_SERIES_KEYS, "country").agg(
                *_pivot_by_step(-F.col("kusd"), backtest_origin, columns_by_year[year])
            )
        )
    # A leaf has only a few rows per partner here, so one shuffle by leaf serves both the aggregation and the join.
    repartitioned = union_all(parts).repartition(
        estimate_task_count(partner_flows), "leaf"
    )
    step_columns = list(chain(*columns_by_year.values()))
    leaf_totals = sum_by(repartitioned, [*_SERIES_KEYS, "country"], step_columns)
    categorized = lookup_join(
        leaf_totals, get_primary_paths(concordance), "leaf", "left"
    ).withColumn("cat5", F.col("leaf"))

    node_keys = ["direction", "country", *CATEGORY_COLUMNS]
    level = F.size(F.array_compact(F.array(*CATEGORY_COLUMNS)))
    # Most nodes are (partner, leaf) pairs that are already aggregated, so only the higher levels need a rollup.
    bottom_nodes = materialize(
        categorized.fillna(UNMAPPED, CATEGORY_COLUMNS).select(*node_keys, *step_columns)
    )
    grouping_sets = [
        [*prefix, *CATEGORY_COLUMNS[:depth]]
        for prefix in (node_keys[:2], node_keys[:1])
        for depth in range(_NUM_LEVELS)
    ]
    rollups = bottom_nodes.groupingSets(
        [keys for keys in grouping_sets if keys != node_keys], *node_keys
    )
    nodes = bottom_nodes.unionByName(
        materialize(rollups.agg(*(F.sum(name).alias(name) for name in step_columns)))
    )
    nodes = nodes.select(
        *node_keys,
        *(F.array(*names).alias(year) for year, names in columns_by_year.items()),
    )
    nodes = nodes.withColumn(
        "tier", level + F.when(F.col("country").isNull(), 0).otherwise(_NUM_LEVELS)
    )
    monthly_forecasts = nodes.select(
        "*", F.posexplode("ahead").alias("step", "forecast_kusd")
    )
    return monthly_forecasts.withColumn(
        "reach", _interval_half_width(nodes, half_life)
    ).select(
        month_from_index(F.col("step") + origin + 1).alias("month"),
        *node_keys[:2],
        level.alias("level"),
        *CATEGORY_COLUMNS,
        "forecast_kusd",
        F.greatest(F.col("forecast_kusd") - F.col("reach"), F.lit(0.0)).alias(
            "lower_kusd"
        ),
        (F.col("forecast_kusd") + F.col("reach")).alias("upper_kusd"),
    )


def coherent_category_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast next year's exports and imports with prediction intervals, coherent across partners and categories."""
    # With each series in one partition, the monthly sums need no shuffle and later ones shuffle one row per series.
    partner_flows = read_partner_flows(spark, input_dir, together=["leaf", "country"])
    return forecast_hierarchy(
        partner_flows, read_input(spark, input_dir, "concordance")
    )
