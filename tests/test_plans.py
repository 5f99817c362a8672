"""Tests for the fact and classification tables against hand-computed results."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.plans import classifications, facts
from quayside.plans.reports import classify_row
from tests.support import (
    assert_tables_equal,
    concordance,
    make_input_df,
    report,
    sorted_rows,
)

EXPORT_ROW = ("2020.10", "수출", "( Rice )", "2", "1,500")
IMPORT_ROW = ("2020.10", "수입", "( Rice )", "4", "500")
RICE_CATEGORIES = ("Food", "Crops", "Grain", "Cereals", "Rice")


def make_concordance_df(spark, *rows):
    return make_input_df(spark, "concordance", concordance(rows))


def make_raw_df(spark, report_type, *rows):
    return make_input_df(spark, f"raw_{report_type}", report(report_type, rows))


@pytest.fixture(scope="module")
def paths(spark):
    return classifications.category_short(
        make_concordance_df(spark, ("1006100000", "paddy", RICE_CATEGORIES))
    )


def test_classify_row_returns_first_matching_type(spark):
    raw = make_raw_df(
        spark,
        "category",
        ("총계", "수출", None, "-", "1"),
        ("x", "수출", "Food", "-", "1"),
        (*EXPORT_ROW[:4], "-"),
        (None, None, "()", "", None),
    )
    assert [row[0] for row in raw.select(classify_row(raw)).collect()] == [
        "total",
        "subtotal",
        "malformed",
        "valid",
    ]


def test_exports_and_imports_pivot_into_one_row_with_measures(spark, paths):
    noise = [
        ("2020.10", "수출", "Food", "9", "9"),
        ("총계", "수출", "( Rice )", "9", "9"),
        (*EXPORT_ROW[:2], "(Tea)", "1", "1"),
    ]
    (row,) = facts.by_category(
        make_raw_df(spark, "category", EXPORT_ROW, EXPORT_ROW, IMPORT_ROW, *noise),
        paths,
    ).collect()
    assert row[:13] == (
        *RICE_CATEGORIES,
        "paddy",
        date(2020, 10, 1),
        2,
        4,
        1500,
        500,
        2000,
        1000,
    )
    assert row[13:] == (1.5, 0.5, 2.0, 1.0, 0.015, 0.005, 0.02, 0.01, 750, 125)


def test_missing_direction_defaults_to_zero_with_null_unit_value(spark, paths):
    (row,) = facts.by_category(
        make_raw_df(spark, "category", EXPORT_ROW), paths
    ).collect()
    assert (row.import_ton, row.import_kusd, row.import_per_ton) == (0, 0, None)


def test_revisions_are_summed_and_differently_padded_labels_are_not_merged(
    spark, paths
):
    raw = make_raw_df(
        spark,
        "category",
        EXPORT_ROW,
        (*EXPORT_ROW[:4], "1,600"),
        (*EXPORT_ROW[:2], "(Rice)", "1", "7"),
    )
    assert sorted_rows(facts.by_category(raw, paths).select("cat5", "export_kusd")) == [
        ("Rice", 7),
        ("Rice", 3100),
    ]


def test_partner_with_only_re_exports_has_zero_volume_row(spark, paths):
    raw = make_raw_df(
        spark,
        "country_category",
        ("2020.10", "A", "재수출", "(Rice)", "1", "9"),
        ("2020.10", "B", None, "(Rice)", "1", "9"),
    )
    assert sorted_rows(
        facts.by_country_category(raw, paths).select("country", "volume_kusd")
    ) == [("A", 0)]


def test_by_country_recomputes_balance_and_derives_unit_value_from_case_counts(spark):
    (row,) = facts.by_country(
        make_raw_df(spark, "country", ("2020.10", "A", "4", "0", "1,000", "300", "701"))
    ).collect()
    assert (row.balance_kusd, row.export_per_case, row.import_per_case) == (
        700,
        250,
        None,
    )


def test_all_flows_includes_each_dataset_once(spark, paths):
    category = facts.by_category(make_raw_df(spark, "category", EXPORT_ROW), paths)
    product = facts.by_product(
        make_raw_df(
            spark, "product", *(("2020.10", code, "기타", *"11110") for code in "12")
        )
    )
    country = facts.by_country(
        make_raw_df(spark, "country", *(("2020.10", name, *"11110") for name in "ABC"))
    )
    counts = facts.all_flows(category, product, country).groupBy("dataset").count()
    assert dict(sorted_rows(counts)) == {
        "신성질별 수출입": 1,
        "품목별 수출입": 2,
        "국가별전체": 3,
    }


_ENTRIES = st.tuples(
    st.sampled_from(["2020.01", "2020.02"]),
    st.sampled_from(["수출", "수입"]),
    st.integers(-9999, 9999),
)


@given(st.sets(_ENTRIES, min_size=5, max_size=30))
def test_by_category_is_invariant_to_duplicates_and_partitioning_and_preserves_totals(
    spark, paths, entries
):
    rows = [
        (period, direction, "(Rice)", "1", f"{amount:,}")
        for period, direction, amount in entries
    ]
    table = facts.by_category(make_raw_df(spark, "category", *rows), paths).toArrow()
    assert_tables_equal(
        facts.by_category(
            make_raw_df(spark, "category", *rows, *rows).repartition(5), paths
        ),
        table,
    )
    assert sum(table["volume_kusd"].to_pylist()) == sum(
        amount for *_, amount in entries
    )
    assert all(
        row["volume_kusd"] + row["balance_kusd"] == 2 * row["export_kusd"]
        for row in table.to_pylist()
    )


def test_category_short_lists_first_two_products_per_leaf_in_source_order(spark):
    df = make_concordance_df(
        spark,
        ("1", "c", "ABCDE"),
        ("1", "c", "ABCDE"),
        ("2", "a", "ABCDE"),
        ("3", "b", "XBCDE"),
    )
    assert sorted_rows(
        classifications.category_short(df.orderBy("hs10_name").repartition(3))
    ) == [(*"ABCDE", "c, a")]


def test_category_long_aggregates_products_across_all_paths_of_a_leaf(spark):
    df = make_concordance_df(
        spark,
        ("0101210000", "a", "ABCDE"),
        ("0101210001", "기타", "ABCDE"),
        ("0101210002", "a", "XBCDE"),
    )
    expected_lists = (
        "a, a 등",
        "010121, 010121",
        "a(0101210000), 기타(0101210001), a(0101210002)",
    )
    assert sorted_rows(classifications.category_long(df)) == [
        (*"ABCDE", *expected_lists),
        (*"XBCDE", *expected_lists),
    ]


def test_missing_hs6_name_falls_back_to_product_name(spark):
    bridge = classifications.hs_bridge(
        make_concordance_df(spark, ("0101210000", "horse", "ABCDE")),
        make_input_df(spark, "hs6_names", []),
    )
    assert sorted_rows(bridge.select("hs2", "hs4", "hs6", "hs6_name")) == [
        ("01", "0101", "010121", "horse")
    ]


def test_industry_codes_are_exploded_per_source_row(spark):
    entries = [(1, "x", "11 12", "A B"), (2, "y", "12", "C"), (3, "z", "13", None)]
    source = spark.createDataFrame(
        entries,
        "src_order bigint, industry_name string, istans_codes string, ksic_codes string",
    )
    expected = [
        ("x", "11", "A"),
        ("x", "11", "B"),
        ("x", "12", "A"),
        ("x", "12", "B"),
        ("y", "12", "C"),
    ]
    assert sorted_rows(classifications.industry_ksic(source)) == expected
    assert sorted_rows(classifications.industries(source)) == [("x", "11"), ("y", "12")]
