"""Tests for the ML models: holdout accuracy, data leakage and determinism."""

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.errors import ConvergenceError
from quayside.models import classifier, forecasting, imputation, markets, seasons
from quayside.plans.flows import read_leaf_flows, read_partner_flows
from quayside.schemas import AMOUNT_COLUMNS, CATEGORY_COLUMNS
from quayside.sources.tables import read_input
from tests.support import (
    run_reference_sql,
    concordance,
    make_flows_df,
    make_input_df,
    month,
    sorted_rows,
    sample_dir,
)


def load_exports(name, inputs):
    flows = (
        run_reference_sql(name, inputs)
        .to_pandas()
        .astype({"export_kusd": float, "month": "datetime64[ns]"})
    )
    return flows.assign(t=flows.month.dt.year * 12 + flows.month.dt.month)


@pytest.mark.parametrize(
    "job",
    [
        forecasting.export_forecast,
        classifier.hs10_category_classifier,
        imputation.missing_weight_imputation,
        seasons.leaf_season_clusters,
        markets.market_recommendations,
    ],
)
def test_results_are_deterministic_across_partition_counts(
    spark, sample, configure, job
):
    baseline = sorted_rows(job(spark, sample))
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted_rows(job(spark, sample)) == baseline


def test_forecasts_twelve_months_for_each_leaf_with_enough_history(spark, inputs):
    flows = load_exports("leaf_flows", inputs)
    amounts = flows.set_index(["leaf", "t"]).export_kusd
    origin = flows.t.max() - 12
    month_counts = flows[
        (flows.t <= origin) & (flows.export_kusd > 0)
    ].leaf.value_counts()
    rows = {
        (r.leaf, r.month.year * 12 + r.month.month): r
        for r in forecasting.export_forecast(spark, inputs).collect()
    }
    assert rows and rows.keys() == {
        (leaf, origin + step)
        for leaf in month_counts[month_counts >= 24].index
        for step in range(1, 13)
    }
    for (leaf, t), row in rows.items():
        assert (row.actual_kusd, row.naive_kusd) == (
            amounts.get((leaf, t)),
            amounts.get((leaf, t - 12)),
        )
        assert 0 <= row.forecast_kusd < np.inf


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, size):
    rows = (
        forecasting.export_forecast(spark, sample_dir(size))
        .toPandas()
        .query("actual_kusd > 0 and naive_kusd > 0")
    )
    errors = (
        np.log1p(rows[["forecast_kusd", "naive_kusd"]])
        .sub(np.log1p(rows.actual_kusd), axis=0)
        .abs()
        .mean()
    )
    assert len(rows) >= 300 and errors.forecast_kusd < errors.naive_kusd


def test_holdout_year_does_not_leak_into_forecast(spark, sample):
    flows = read_leaf_flows(spark, sample)
    masked = flows.withColumn(
        "export_kusd", F.when(F.year("month") < 2020, F.col("export_kusd")).otherwise(0)
    )
    expected, actual = (
        forecasting.backtest_exports(df).drop("actual_kusd") for df in (flows, masked)
    )
    assert sorted_rows(expected) == sorted_rows(actual)


def test_forecasts_are_coherent_across_partners_and_categories(spark, inputs):
    rows = forecasting.coherent_category_forecast(spark, inputs).toPandas()
    assert (
        rows.month.nunique() == 12
        and not rows.duplicated(
            ["month", "direction", "country", *CATEGORY_COLUMNS]
        ).any()
    )
    assert rows.eval("0 <= lower_kusd <= forecast_kusd <= upper_kusd").all()

    def assert_totals_match(children, parents, keys):
        left, right = (
            df.groupby(["month", "direction", *keys], dropna=False).forecast_kusd.sum()
            for df in (children, parents)
        )
        pd.testing.assert_series_equal(left, right, rtol=1e-9)

    assert_totals_match(
        rows[rows.country.notna()], rows[rows.country.isna()], CATEGORY_COLUMNS
    )
    for level in range(5):
        assert_totals_match(
            rows[rows.level == level + 1],
            rows[rows.level == level],
            ["country", *CATEGORY_COLUMNS[:level]],
        )


@pytest.fixture(scope="module")
def forecast(spark, sample):
    """Forecast 2020 using only data from earlier years."""
    training = read_partner_flows(spark, sample).where(F.year("month") < 2020)
    return forecasting.forecast_hierarchy(
        training, read_input(spark, sample, "concordance")
    )


@pytest.fixture(scope="module")
def outcomes(forecast, sample):
    """Join each forecast to its actual (zero if no flow) and flag prediction interval coverage as ``covered``."""
    rows = forecast.toPandas().fillna("all").astype({"month": "datetime64[ns]"})
    flows = load_exports("partner_flows", sample).rename(
        columns=lambda name: name.removesuffix("_kusd")
    )
    flows = flows.melt(
        ["month", "country", "leaf"], ["export", "import"], "direction", "kusd"
    ).astype({"kusd": float})
    flows = flows.merge(
        rows[rows.level == 5][CATEGORY_COLUMNS].drop_duplicates(),
        left_on="leaf",
        right_on="cat5",
    )
    flows, keys = pd.concat([flows, flows.assign(country="all")]), [
        "month",
        "direction",
        "country",
        *CATEGORY_COLUMNS,
    ]
    nodes = pd.concat(
        flows.assign(**dict.fromkeys(CATEGORY_COLUMNS[level:], "all"))
        for level in range(6)
    )
    rows = rows.merge(nodes.groupby(keys).kusd.sum().reset_index(), how="left").fillna(
        {"kusd": 0}
    )
    return rows.assign(covered=rows.kusd.between(rows.lower_kusd, rows.upper_kusd))


def test_prediction_intervals_cover_holdout_at_every_level_and_widen_with_horizon(
    outcomes,
):
    assert (
        outcomes.groupby(["direction", "level"])
        .covered.mean()
        .between(0.75, 0.95)
        .all()
    )
    upper_margin = (
        (outcomes.upper_kusd - outcomes.forecast_kusd).groupby(outcomes.month).sum()
    )
    assert (
        upper_margin.is_monotonic_increasing
        and upper_margin.iloc[0] < upper_margin.iloc[-1]
    )


XFAIL_2020_GROWTH = pytest.mark.xfail(
    reason="the sample's exports grow by 46% in 2020, after 2% to 8% in the years before"
)


@pytest.mark.parametrize(
    "level",
    [
        pytest.param(0, marks=XFAIL_2020_GROWTH),
        pytest.param(1, marks=XFAIL_2020_GROWTH),
        2,
        3,
        4,
        5,
    ],
)
def test_prediction_intervals_cover_all_partner_totals(outcomes, level):
    rows = outcomes[outcomes.level == level]
    assert (
        rows.groupby(["direction", rows.country == "all"]).covered.mean().min() >= 0.65
    )


def test_partner_forecasts_cover_holdout_and_beat_seasonal_naive_baseline(
    spark, sample, forecast
):
    flows = read_partner_flows(spark, sample)
    actual = flows.groupBy("month", "country", F.col("leaf").alias("cat5")).agg(
        F.sum("export_kusd").cast("double").alias("kusd")
    )
    naive = actual.select(
        F.add_months("month", 12).alias("month"),
        "country",
        "cat5",
        F.col("kusd").alias("naive"),
    )
    keys = ["month", "country", "cat5"]
    rows = (
        forecast.where("direction = 'export'")
        .join(actual, keys)
        .join(naive, keys, "left")
        .fillna(0)
        .toPandas()
    )
    assert 0.65 <= rows.kusd.between(rows.lower_kusd, rows.upper_kusd).mean() <= 0.95
    assert (rows.forecast_kusd - rows.kusd).abs().sum() < (
        rows.naive - rows.kusd
    ).abs().sum()


def test_constant_series_produces_constant_forecast(spark):
    rows = [
        (month(t), country, "E", kusd, 0)
        for t in range(48)
        for country, kusd in (("A", 30), ("B", 10))
    ]
    paths = make_input_df(spark, "concordance", concordance([("1", "x", "ABCDE")]))
    result = forecasting.forecast_hierarchy(
        make_flows_df(spark, ["country", "leaf"], AMOUNT_COLUMNS, rows), paths
    ).collect()
    assert len(result) == 12 * 3 * 6
    for row in result:
        assert row[-3:] == pytest.approx(
            [{"A": 30, "B": 10, None: 40}[row.country]] * 3
        )


def test_classifier_assigns_known_category_to_every_code(spark, inputs):
    rows = (
        classifier.hs10_category_classifier(spark, inputs)
        .toPandas()
        .set_index("hs10", verify_integrity=True)
    )
    labels = pd.read_parquet(f"{inputs}/concordance.parquet").sort_values("src_order")
    labels = labels.dropna(subset="hs10").drop_duplicates("hs10")
    assert set(rows.index) == set(labels.hs10) | set(
        run_reference_sql("code_flows", inputs)["hs10"].to_pylist()
    )
    assert (
        rows.known_cat2.dropna().to_dict()
        == labels.set_index("hs10").cat2_name.dropna().to_dict()
    )
    assert (
        rows.predicted_cat2.isin(rows.known_cat2.dropna()).all()
        and rows.confidence.between(0, 1).all()
    )


def test_classifier_halves_error_of_majority_class_baseline(spark, sample):
    rows = (
        classifier.hs10_category_classifier(spark, sample)
        .toPandas()
        .dropna(subset="known_cat2")
    )
    is_correct = rows.known_cat2 == rows.predicted_cat2
    assert (~is_correct).sum() <= (len(rows) - rows.known_cat2.value_counts().max()) / 2
    assert rows.confidence[is_correct].mean() > rows.confidence[~is_correct].mean()


def test_own_label_does_not_leak_into_prediction(spark):
    def predict(*rows):
        history = spark.createDataFrame([], "hs10 string, product_name string")
        result = classifier.classify_codes(
            make_input_df(spark, "concordance", concordance(rows)), history
        )
        return result.where("hs10 = '0101210000'").first()[2:]

    other_codes = [
        ("0101210001", "horse", "-A---"),
        ("0101210002", "mule", "-B---"),
        ("0101210003", "foal", "-C---"),
    ]
    assert (
        len(
            {
                predict(("0101210000", "wild horse", f"-{label}---"), *other_codes)
                for label in "ACZ"
            }
        )
        == 1
    )
    assert predict(("0101210000", "wild horse", "-Z---"), *other_codes)[0] == "A"
    assert predict(("0101210000", "horse", "-Z---")) == (None, 0)


def test_imputation_estimates_weight_for_every_month_with_exports(spark, inputs):
    result = imputation.missing_weight_imputation(spark, inputs)
    flows = run_reference_sql("code_flows", inputs).to_pylist()
    expected = {
        (f["month"], f["hs10"]): float(f["export_ton"]) if f["export_ton"] > 0 else None
        for f in flows
        if f["export_kusd"] > 0
    }
    rows = result.collect()
    assert {row[:2]: row.reported_ton for row in rows} == expected and len(rows) == len(
        expected
    )
    assert all(0 < row.estimated_ton < np.inf for row in rows)


def test_imputation_halves_error_of_global_median_price_baseline(spark, sample):
    rows = imputation.missing_weight_imputation(spark, sample).toPandas().dropna()
    prices = rows.export_kusd / rows.reported_ton
    baseline_error = np.log(prices / prices.median()).abs().median()
    assert (
        np.log(rows.estimated_ton / rows.reported_ton).abs().median()
        <= baseline_error / 2
    )


def test_imputation_uses_leave_one_out_median_and_falls_back_to_related_codes(spark):
    def collect_estimates(rows):
        flows = make_flows_df(spark, ["hs10"], ["export_kusd", "export_ton"], rows)
        return {
            row[:2]: row.estimated_ton
            for row in imputation.estimate_weights(flows).collect()
        }

    tons = {
        "01": [3, 9],
        "02": [5, 1, 5, 0],
        "03": [8, 2, 2, 7, 0],
        "04": [4, 6, 1, 9, 3],
    }
    actual = collect_estimates(
        [
            (month(t), code, 100, ton)
            for code, series in tons.items()
            for t, ton in enumerate(series)
        ]
    )
    for code, series in tons.items():
        for t in range(len(series)):
            other_log_tons = [
                np.log(ton) for i, ton in enumerate(series) if ton and i != t
            ]
            assert actual[month(t), code] == pytest.approx(
                np.exp(statistics.median(other_log_tons))
            )

    fallback = collect_estimates(
        [
            (month(0), "0101210000", 10, 5),
            (month(0), "0101210001", 8, 0),
            (month(0), "85", 10, 1),
        ]
    )
    assert {code: ton for (_, code), ton in fallback.items()} == pytest.approx(
        {"0101210000": 1, "0101210001": 4, "85": 5}
    )
    assert list(collect_estimates([(month(0), "85", 10, 1)]).values()) == [None]


def assert_clusters_converged(rows, profiles):
    rows = rows.set_index("leaf").loc[profiles.index]
    centroids = profiles.groupby(rows.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        profiles - centroids.loc[rows.cluster].to_numpy(), axis=1
    )
    assert rows.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98
    assert list(centroids.index) == list(range(min(4, len(profiles.drop_duplicates()))))


def test_leaves_are_assigned_to_nearest_centroid(spark, inputs):
    flows = (
        load_exports("leaf_flows", inputs)
        .query("export_kusd > 0")
        .groupby("leaf")
        .filter(lambda rows: len(rows) >= 24)
    )
    monthly_totals = flows.pivot_table(
        "export_kusd", "leaf", flows.month.dt.month, "sum", 0
    )
    rows = seasons.leaf_season_clusters(spark, inputs).toPandas()
    assert (
        dict(zip(rows.leaf, rows.peak_month)) == monthly_totals.idxmax(axis=1).to_dict()
    )
    assert_clusters_converged(
        rows, monthly_totals.div(monthly_totals.sum(axis=1), axis=0)
    )


@pytest.mark.parametrize("shapes", [1, 2, 25])
def test_clustering_handles_many_duplicate_profiles(spark, shapes):
    distinct = np.random.default_rng(0).dirichlet(np.ones(12), shapes)
    profiles = pd.DataFrame(np.vstack([distinct, distinct[[0] * 200]])).rename(
        index=str
    )
    df = spark.createDataFrame(
        [(leaf, 1, row.tolist()) for leaf, row in profiles.iterrows()],
        ["leaf", "peak_month", "profile"],
    )
    assert_clusters_converged(seasons.cluster_profiles(df).toPandas(), profiles)


def split_market_pairs(inputs):
    flows = load_exports("partner_flows", inputs).query("export_kusd > 0")
    is_holdout = flows.month.dt.year == flows.month.dt.year.max()
    return (
        set(zip(split.leaf, split.country))
        for split in (flows[~is_holdout], flows[is_holdout])
    )


def assert_best_candidates(rows, training, holdout):
    countries = {country for _, country in training}
    market_counts = pd.Series([leaf for leaf, _ in training]).value_counts()
    assert rows.leaf.value_counts().to_dict() == {
        leaf: min(5, len(countries) - n)
        for leaf, n in market_counts.items()
        if n < len(countries)
    }
    pairs = list(zip(rows.leaf, rows.country))
    assert len(set(pairs) - training) == len(pairs) and set(rows.country) <= countries
    assert list(rows.entered) == [pair in holdout for pair in pairs]
    for _, leaf_rows in rows.sort_values("position").groupby("leaf"):
        assert list(leaf_rows.position) == list(range(1, len(leaf_rows) + 1))
        assert (
            leaf_rows.score.is_monotonic_decreasing
            and np.isfinite(leaf_rows.score).all()
        )


def test_only_unserved_markets_are_recommended(spark, inputs):
    assert_best_candidates(
        markets.market_recommendations(spark, inputs).toPandas(),
        *split_market_pairs(inputs),
    )


def test_relevant_niche_market_ranks_first_among_many_candidates(spark):
    pairs = [
        (f"staple {n}", f"large {c}")
        for n in range(6)
        for c in range(1100)
        if (c + n) % 50
    ]
    pairs += [
        (f"niche {n}", f"small {c}")
        for n in range(3)
        for c in range(4)
        if (n, c) != (0, 3)
    ]
    rows = [(month(0), country, leaf, 1) for leaf, country in pairs] + [
        (month(12), "small 3", "niche 0", 1)
    ]
    result = markets.recommend_markets(
        make_flows_df(spark, ["country", "leaf"], ["export_kusd"], rows)
    ).toPandas()
    assert_best_candidates(result, set(pairs), {("niche 0", "small 3")})
    assert (
        result.query("leaf == 'niche 0' and position == 1").country.item() == "small 3"
    )


def test_clustering_raises_when_not_converged(spark, sample):
    with pytest.raises(ConvergenceError):
        seasons.cluster_profiles(
            seasons.build_seasonal_profiles(read_leaf_flows(spark, sample)),
            max_passes=1,
        )


def test_recommendations_triple_hit_rate_of_random_baseline(spark):
    training, holdout = split_market_pairs(sample_dir("sf0.1"))
    market_counts = pd.Series([leaf for leaf, _ in training]).value_counts()
    countries = {country for _, country in training}
    market_entries = [
        leaf
        for leaf, country in holdout - training
        if leaf in market_counts and country in countries
    ]
    baseline_hits = sum(
        min(1, 5 / (len(countries) - market_counts[leaf])) for leaf in market_entries
    )
    assert len(market_entries) >= 100
    assert (
        markets.market_recommendations(spark, sample_dir("sf0.1"))
        .where("entered")
        .count()
        >= 3 * baseline_hits
    )
