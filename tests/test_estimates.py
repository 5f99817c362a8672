"""Test approximate analytics against exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.analytics import partners, products
from tests.support import run_reference_sql, make_flows_df, month


def _within_tolerance(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_active_link_estimates_are_within_five_percent(spark, inputs):
    links_by_month = defaultdict(set)
    required_columns = ["source", "month", "country", "direction", "leaf", "kusd"]
    for row in (
        run_reference_sql("clean_rows", inputs).select(required_columns).to_pylist()
    ):
        is_export = (row["source"], row["direction"]) == (
            "raw_country_category",
            "수출",
        )
        if is_export and None not in row.values() and row["kusd"] > 0:
            links_by_month[row["month"].year * 12 + row["month"].month].add(
                (row["country"], row["leaf"])
            )
    rows = partners.approx_active_links(spark, inputs).collect()
    assert len(rows) == len(links_by_month)
    for row in rows:
        current_index = row.month.year * 12 + row.month.month
        for estimate, window_months in zip(row[1:], (1, 12, math.inf)):
            assert _within_tolerance(
                estimate,
                len(
                    set().union(
                        *(
                            links
                            for month_index, links in links_by_month.items()
                            if 0 <= current_index - month_index < window_months
                        )
                    )
                ),
            )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    period = F.format_string("20%02d.01", F.col("id") % 2)
    label = F.format_string("(%d)", F.col("id") % 300_001)
    columns = {
        "period": period,
        "country": F.lit("A"),
        "direction": F.lit("수출"),
        "label": label,
        "amount": F.lit("1"),
    }
    sketches_df = partners.build_link_sketches(
        spark.range(400_000).withColumns(columns).drop("id")
    )
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    latest = (
        partners.estimate_distinct_links(sketches_df).orderBy(F.desc("month")).first()
    )
    assert all(map(_within_tolerance, latest[1:], (200_000, 200_000, 300_001)))


def _assert_quantiles(row, values):
    values, n = sorted(values), len(values)
    assert row.observations == n
    for estimate, q in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
        min_rank = max(math.floor((q - 0.01) * n), 1)
        max_rank = min(math.ceil((q + 0.01) * n) + 1, n)
        assert (
            values[min_rank - 1] * (1 - 1e-9)
            <= estimate
            <= values[max_rank - 1] * (1 + 1e-9)
        )


def test_quantile_rank_error_is_within_one_percent(spark, inputs):
    groups = defaultdict(list)
    for row in run_reference_sql("unit_values", inputs).to_pylist():
        groups[row["month"].year, row["hs10"][:2], row["direction"]].append(
            row["per_ton"]
        )
    rows = products.approx_unit_value_quantiles(spark, inputs).collect()
    assert len(rows) == len(groups)
    for row in rows:
        _assert_quantiles(row, groups[row[:3]])


@pytest.mark.usefixtures("many_partitions")
def test_quantiles_stay_accurate_when_summaries_are_compressed_and_merged(spark):
    values = np.random.default_rng(0).lognormal(5, 1, 30_000).round(3)
    rows = [
        (month(0), f"01{code}", 1, 0, value, 0) for code, value in enumerate(values)
    ]
    flows_df = make_flows_df(
        spark,
        ["hs10"],
        ["export_ton", "import_ton", "export_kusd", "import_kusd"],
        rows,
    )
    _assert_quantiles(products.estimate_unit_value_quantiles(flows_df).first(), values)


def test_similar_leaves_match_exact_cosine_nearest_neighbours(spark, inputs):
    flows = (
        run_reference_sql("partner_flows", inputs)
        .to_pandas()
        .astype({"export_kusd": float})
    )
    profiles = flows.pivot_table("export_kusd", "leaf", "country", "sum", 0).clip(
        lower=0
    )
    profiles = profiles[profiles.sum(axis=1) > 0]
    unit_vectors = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T
    rows = partners.approx_similar_leaves(spark, inputs).collect()
    assert (
        len(rows)
        == len({row[:2] for row in rows})
        == min(5, len(profiles) - 1) * len(profiles)
    )
    for row in rows:
        assert row.cosine == pytest.approx(
            similarities[row.leaf].drop(row.leaf)[row.neighbour]
        )
        assert row.cosine == pytest.approx(
            similarities[row.leaf].drop(row.leaf).nlargest(5).iloc[row.position - 1]
        )
