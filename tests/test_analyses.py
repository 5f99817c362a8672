"""Test audits and analyses against hand-computed results, to catch errors shared by Spark and the reference SQL."""

from decimal import Decimal

import pytest

from quayside.analytics import (
    exposure,
    naming,
    networks,
    partners,
    products,
    rollups,
    trends,
)
from quayside.quality import changes, coverage, repairs, rows
from quayside.schemas import AMOUNT_COLUMNS, FLOW_MEASURES
from tests.support import (
    concordance,
    make_flows_df,
    make_input_df,
    month,
    report,
    sorted_rows,
)


def partner_flows(spark, *entries):
    """Build flows from (month offset, country, leaf, amount), using the amount for both exports and imports."""
    return make_flows_df(
        spark,
        ["country", "leaf"],
        AMOUNT_COLUMNS,
        [(month(t), c, leaf, x, x) for t, c, leaf, x in entries],
    )


def code_flows(spark, *entries):
    """Build flows from (month offset, code, tons, amount), using the measures for both exports and imports."""
    entries = [
        (month(t), code, code[:6], ton, ton, x, x) for t, code, ton, x in entries
    ]
    return make_flows_df(spark, ["hs10", "hs6"], FLOW_MEASURES, entries)


def make_leaf_series(spark, **series):
    entries = [
        (month(t), leaf, x)
        for leaf, amounts in series.items()
        for t, x in enumerate(amounts)
    ]
    return make_flows_df(spark, ["leaf"], ["export_kusd"], entries)


def test_core_cutoff_is_exactly_eighty_percent(spark):
    ranked_df = products.rank_codes(
        code_flows(
            spark,
            (0, "a", 1, 0.7),
            (0, "b", 1, 0.1),
            (0, "c", 1, 0.1),
            (0, "d", 1, 0.1),
        )
    )
    assert sorted_rows(ranked_df.select("hs10", "position", "core")) == [
        ("a", 1, True),
        ("b", 2, True),
        ("c", 3, False),
        ("d", 4, False),
    ]


def test_doubled_prices_change_price_indices_but_not_volume(spark):
    flows_df = code_flows(
        spark,
        (0, "01a", 2, 10),
        (12, "01a", 2, 20),
        (0, "01b", 5, 5),
        (12, "01b", 5, 10),
        (11, "01c", 1, 1),
    )
    assert products.compute_price_indices(flows_df).first()[3:] == pytest.approx(
        (2, 2, 2, 2, 1)
    )


def test_elasticity_controls_for_code_fixed_effects(spark):
    entries = [
        (t, code, scale / 4 ** (t % 3), scale / 2 ** (t % 3))
        for t in range(12)
        for code, scale in (("0101a", 16), ("0101b", 640))
    ]
    assert products.fit_elasticities(code_flows(spark, *entries)).first()[
        1:
    ] == pytest.approx((24, 2, -2, 1))


def test_growth_rate_is_null_when_base_month_is_missing(spark):
    rates_df = trends.compute_growth_rates(
        code_flows(
            spark, (0, "a", 1, 10), (1, "a", 1, 15), (3, "a", 1, 30), (12, "a", 1, 5)
        )
    )
    assert [
        (row.export_mom, row.export_yoy) for row in rates_df.orderBy("month").collect()
    ] == [(None, None), (0.5, None), (None, None), (None, -0.5)]


def test_spell_active_in_latest_month_is_censored(spark):
    flows_df = partner_flows(
        spark,
        (0, "A", "x", 1),
        (2, "A", "x", 1),
        (3, "A", "x", 1),
        (0, "A", "y", 1),
        (1, "A", "y", 1),
    )
    assert [
        row[1:] for row in sorted_rows(trends.estimate_spell_survival(flows_df))
    ] == [pytest.approx((1, 3, 1, 0, 2 / 3)), pytest.approx((2, 2, 1, 1, 1 / 3))]


def test_seasonal_adjustment_flattens_purely_seasonal_series(spark):
    adjusted_rows = trends.decompose_seasonality(
        make_leaf_series(spark, a=list(range(1, 13)) * 3)
    ).collect()
    assert [row.adjusted_kusd for row in adjusted_rows] == pytest.approx([6.5] * 36)


def test_level_shifts_include_sustained_jumps_but_not_spikes(spark):
    flows_df = make_leaf_series(
        spark, jump=[10] * 14 + [80] * 8, spike=[10] * 10 + [900] + [10] * 11
    )
    (shift,) = trends.find_level_shifts(flows_df).collect()
    assert shift[:4] == ("jump", month(14), 14, 8) and shift[4:] == pytest.approx(
        (10, 80, 8)
    )


def test_concentration_with_dominant_partner(spark):
    concentration_df = partners.measure_concentration(
        partner_flows(spark, (0, "A", "x", 90), (0, "B", "x", 10), (0, "C", "x", -5))
    )
    assert concentration_df.first()[3:] == pytest.approx((2, 100, 0.82, 0.9, 1))


def test_specialisation_is_exact_at_max_decimal_values(spark):
    large_amount = Decimal("999999999999999.998")
    cells = [
        (c, leaf, large_amount + (Decimal("0.001") if c + leaf == "Ax" else 0))
        for c in "AB"
        for leaf in "xy"
    ]
    scores_df = networks.run_method_of_reflections(
        partner_flows(spark, *((t, *cell) for t in range(50) for cell in cells)),
        passes=2,
    )
    assert sorted_rows(scores_df.select("member", "degree")) == [
        ("A", 1),
        ("B", 1),
        ("x", 1),
        ("y", 1),
    ]


def test_proportional_fitting_of_uniform_matrix_yields_product_of_marginals(spark):
    base_year_entries = [(0, country, leaf, 1) for country in "AB" for leaf in "xy"]
    fitted_df = networks.run_proportional_fitting(
        partner_flows(
            spark, *base_year_entries, (12, "A", "x", 30), (12, "B", "y", 10)
        ),
        passes=1,
    )
    assert [row[4:] for row in sorted_rows(fitted_df)] == [
        (22.5, 30),
        (7.5, 0),
        (7.5, 0),
        (2.5, 10),
    ]


def test_allocation_to_classes_preserves_total(spark):
    source_df = make_input_df(
        spark,
        "industry_source",
        [{"src_order": 1, "istans_codes": "1123 11", "ksic_codes": "A  B A"}],
    )
    mapping_df = make_input_df(
        spark,
        "industry_hs",
        [{"hsc": "010121", "isc5": code} for code in ("11234", "11235")],
    )
    allocated_df = rollups.allocate_to_classes(
        code_flows(spark, (0, "0101210000", 1, 10), (0, "99", 1, 3)),
        source_df,
        mapping_df,
    )
    assert sorted_rows(allocated_df.select("ksic_code", "export_kusd")) == [
        ("A", 5),
        ("B", 5),
        ("unmapped", 3),
    ]


def test_mid_month_name_change_takes_effect_next_month(spark):
    versions = [
        ("01", "old", "2015-02-01"),
        ("01", "new", "2015-03-02"),
        ("01", "undated", "soon"),
    ]
    names_df = spark.createDataFrame(
        versions, "hs6 string, hs6_name string, effective_from string"
    )
    joined_df = naming.join_names_as_of(
        code_flows(spark, *((t, "01", 1, 1) for t in range(4))), names_df
    )
    assert [row[2] for row in sorted_rows(joined_df)] == [None, "old", "old", "new"]


def test_partial_reload_removes_omitted_codes_from_that_batch_onward(spark):
    first_batch = report(
        "hs10",
        [("2015.01", code, "x", *"11510") for code in ("01a", "01b")],
        batch_id=1,
    )
    second_batch = report("hs10", [("2015.01", "01a", "x", *"11710")], 10, batch_id=2)
    raw_df = make_input_df(spark, "raw_hs10", first_batch + second_batch)
    assert sorted_rows(changes.diff_reloads(raw_df).select("hs10", "change_type")) == [
        ("01a", "revised"),
        ("01b", "removed"),
    ]
    assert sorted_rows(changes.compute_totals_as_of_batch(raw_df)) == [
        (1, 2015, "01", 1, 2, 10, 2),
        (2, 2015, "01", 1, 1, 7, 1),
    ]


def test_subtotal_covers_rows_until_next_subtotal(spark):
    labels = [
        ("(stray)", "9"),
        ("Food", "10"),
        ("(a)", "4"),
        ("(a)", "4"),
        (None, "1"),
        ("(b)", "5"),
        ("Ore", "-"),
    ]
    raw_df = make_input_df(
        spark,
        "raw_category",
        report("category", [("2015.01", "수출", label, "1", x) for label, x in labels]),
    )
    assert [row[3:] for row in sorted_rows(rows.check_subtotals(raw_df))] == [
        ("Food", 2, 10, 9, -1),
        ("Ore", 0, None, 0, None),
    ]


def test_missing_months_extend_to_latest_month_across_all_series(spark):
    observations = [("2015.01", "(a)"), ("2015.04", "(a)"), ("2015.06", "(b)")]
    raw_df = make_input_df(
        spark,
        "raw_category",
        report(
            "category",
            [(period, "수출", label, "", "") for period, label in observations],
        ),
    )
    assert [row[2:] for row in sorted_rows(coverage.find_missing_months(raw_df))] == [
        (month(1), month(2), 2, False),
        (month(4), month(5), 2, True),
    ]


def test_download_plan_merges_ranges_and_skips_stored_months(spark):
    requests = [
        ("0101", "2015.01", "2015.02"),
        ("0101", "2015.03", "2015.06"),
        ("010129", "2015.07", "0"),
    ]
    watchlist_df = spark.createDataFrame(
        requests, "hs_code string, start_period string, end_period string"
    )
    plan_df = repairs.plan_downloads(
        watchlist_df,
        code_flows(spark, (3, "0101210000", 1, 1), (8, "8501", 1, 1)),
        month(8),
    )
    assert sorted_rows(plan_df) == [
        ("0101", month(0), month(2), 3),
        ("0101", month(4), month(5), 2),
        ("010129", month(6), month(8), 3),
    ]


def test_duplicate_files_require_identical_rows(spark):
    a = ("2015.01", "수출", "(a)", None, "1")
    b = ("2015.01", "수출", "(b)", "1", "1")
    swapped = ("2015.01", "수출", "(a)", "1", None)
    files = {7: [a, b], 3: [b, a], 4: [swapped, b], 5: [a, b, b]}
    raw_rows = [
        row
        for n, (file_id, cells) in enumerate(files.items())
        for row in report("category", cells, n * 10, file_id=file_id)
    ]
    result_df = repairs.find_duplicate_files(
        make_input_df(spark, "raw_category", raw_rows)
    )
    assert sorted_rows(result_df) == [
        (3, 2, 7),
        (4, 2, None),
        (5, 3, None),
        (7, 2, None),
    ]


def test_detects_missing_leading_zero_in_report_or_concordance(spark):
    concordance_df = make_input_df(
        spark,
        "concordance",
        concordance((code, "x", "ABCDE") for code in ("0101210000", "201100000")),
    )
    flows_df = code_flows(
        spark,
        *(
            (0, code, 1, 1)
            for code in ("101210000", "0101210000", "0201100000", "999999999")
        ),
    )
    assert [
        row[:3]
        for row in sorted_rows(repairs.restore_leading_zeros(flows_df, concordance_df))
    ] == [
        ("0201100000", "201100000", "concordance"),
        ("101210000", "0101210000", "report"),
    ]


def test_country_name_variants_in_any_row_map_to_most_used_spelling(spark):
    cells = [
        ("Peru", "수출", "9"),
        ("PERU ", "수입", "2"),
        ("Perú", "수출", "1"),
        ("peru", "재수출", "3"),
        ("Pe ru", "수출", "-"),
    ]
    category_rows = report(
        "country_category",
        [
            ("2015.01", name, direction, "(x)", "1", kusd)
            for name, direction, kusd in cells
        ],
    )
    country_rows = report(
        "country",
        [("2015.01", name, "1", "1", "1", None, "1") for name in ("PeRu", "PERU ")],
    )
    reports = make_input_df(
        spark, "raw_country_category", category_rows
    ), make_input_df(spark, "raw_country", country_rows)
    assert sorted_rows(repairs.find_country_name_variants(*reports)) == [
        ("PERU ", "Peru", 2),
        ("Pe ru", "Peru", 0),
        ("PeRu", "Peru", 1),
        ("peru", "Peru", 3),
    ]


@pytest.mark.parametrize(
    "stored, first",
    [([(70, "0101210000", 1, 1), (71, "0101210000", 1, 1)], 72), ([], 70)],
)
def test_download_plan_extends_past_latest_stored_month(spark, stored, first):
    requests = [("0101", "2020.11", "2021.03"), ("8501", "2021.01", "0")]
    watchlist_df = spark.createDataFrame(
        requests, "hs_code string, start_period string, end_period string"
    )
    plan_df = repairs.plan_downloads(
        watchlist_df, code_flows(spark, *stored), as_of=month(73)
    )
    assert sorted_rows(plan_df) == [
        ("0101", month(first), month(74), 75 - first),
        ("8501", month(72), month(73), 2),
    ]


def test_file_that_reverts_a_value_is_not_a_duplicate(spark):
    files = enumerate(
        [("(a)", "1"), ("(a)", "2"), ("(a)", "1"), ("(b)", "9"), ("(a)", "1")], 1
    )
    raw_rows = [
        report("category", [("2015.01", "수출", leaf, "1", kusd)], n, file_id=n)[0]
        for n, (leaf, kusd) in files
    ]
    result_df = repairs.find_duplicate_files(
        make_input_df(spark, "raw_category", raw_rows)
    )
    assert [row[2] for row in sorted_rows(result_df)] == [None, None, None, None, 1]


def test_unchanged_file_in_reload_batch_is_not_a_duplicate(spark):
    cells = [("2015.01", "0101210000", "x", "1", "1", "1", "1", "0")]
    raw_rows = [
        report("hs10", cells, n, file_id=n, batch_id=batch)[0]
        for n, batch in enumerate([1, 2, 2], 1)
    ]
    result_df = repairs.find_duplicate_files(make_input_df(spark, "raw_hs10", raw_rows))
    assert [row[2] for row in sorted_rows(result_df)] == [None, None, 2]


def test_level_shifts_include_starts_and_stops_but_not_growth_or_temporary_surges(
    spark,
):
    flows_df = make_leaf_series(
        spark,
        stop=[100] * 36,
        start=[0] * 36 + [100] * 36,
        growth=[100 * 1.035**t for t in range(72)],
        surge=[100] * 36 + [2500] * 24 + [100] * 12,
    )
    start, stop = sorted_rows(trends.find_level_shifts(flows_df))
    assert start == ("start", month(36), 36, 36, 0, pytest.approx(100), None)
    assert stop == ("stop", month(36), 36, 36, pytest.approx(100), 0, 0)


def test_new_concordance_moves_amounts_between_categories_and_out_of_hierarchy(spark):
    old_rows = concordance(
        [
            ("1", "x", "ABCDE"),
            ("2", "x", "ABCDE"),
            ("3", "x", "ABCDE"),
            ("1", "x", "ZZZZZ"),
        ]
    )
    new_rows = concordance(
        [
            ("1", "x", "ABCDE"),
            ("2", "x", "ABCXY"),
            ("3", "x", [*"ABCD", None]),
            ("4", "x", "ABCXY"),
        ]
    )
    flows_df = code_flows(
        spark,
        *(
            (0, code, 1, kusd)
            for code, kusd in zip("12345", (1, 10, 100, 1000, 10_000))
        ),
    )
    restated_df = changes.restate_history(
        *(make_input_df(spark, "concordance", rows) for rows in (old_rows, new_rows)),
        flows_df,
    )
    actual = {
        "".join(row[3 : 3 + row[2]]): row[8:]
        for row in sorted_rows(restated_df.filter("direction = 'import'"))
    }
    assert actual == {
        **dict.fromkeys(["", "A", "AB", "ABC"], (111, 1000, 100, 1011)),
        **dict.fromkeys(["ABCD", "ABCDE"], (111, 0, 110, 1)),
        **dict.fromkeys(["ABCX", "ABCXY"], (0, 1010, 0, 1010)),
    }


def test_industry_exposure_uses_partner_shares_of_leaf_categories(spark):
    concordance_rows = concordance(
        [("0101210000", "x", "ABCDx"), ("0101219000", "x", "ABCDy")]
    )
    code_flows_df = code_flows(
        spark,
        (0, "0101210000", 1, 80),
        (1, "0101219000", 1, 20),
        (0, "0101215555", 1, 999),
    )
    partner_flows_df = partner_flows(
        spark, (0, "A", "x", 3), (5, "B", "x", 1), (0, "C", "x", -2), (12, "D", "x", 9)
    )
    mapping_df = spark.createDataFrame(
        [("010121", "11")], "hs6 string, istans_code string"
    )
    exposure_df = exposure.estimate_exposure(
        code_flows_df,
        partner_flows_df,
        make_input_df(spark, "concordance", concordance_rows),
        mapping_df,
    )
    assert [
        row[2:] for row in sorted_rows(exposure_df.filter("direction = 'export'"))
    ] == [("11", 2, "A", 60, 0.6), ("11", 2, "B", 20, 0.2), ("11", 2, None, 20, 0.2)]
