"""End-to-end job tests on a small synthetic dataset with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.catalog import discover_jobs
from tests.support import concordance, month, report, write_inputs

HORSE = "0101210000"
MULE = "0101290000"
UNKNOWN = "9999999999"

TABLES = {
    "concordance": concordance(
        [
            (HORSE, "horse", "ABCDx"),
            (MULE, "mule", "ABCDy"),
            ("101210000", "lost", "ABCEy"),
        ]
    ),
    "hs6_names": [{"hs6": "010121", "hs6_name": name} for name in ("live", "alive")],
    "industry_source": [
        {
            "src_order": 1,
            "industry_name": "farming",
            "istans_codes": "11 112",
            "ksic_codes": "A",
        }
    ],
    "industry_hs": [{"hsc": "010121", "isc5": "11234"}],
    "raw_country": report(
        "country", [("2020.01", "P", "1", "1", "1,000", "200", "800")]
    ),
    "raw_hs10": report("hs10", [("2020.01", HORSE, "h", "1", "1", "999", "0", "999")])
    + report(
        "hs10",
        [
            ("2020.01", HORSE, "h", "2", "0", "1,000", "400", "601"),
            ("2020.01", MULE, "m", "4", "5", "0", "100", "-90"),
            ("2020.01", UNKNOWN, "?", None, None, "500", None, None),
        ],
        first=2,
        batch_id=2,
    ),
    "raw_category": report(
        "category",
        [
            ("총계", None, None, "0", "1,000"),
            ("2020.01", "수출", "D", "1", "1"),
            ("2020.01", "수출", "(x)", "3", "900"),
            ("2020.01", "수출", "(x)", "3", "900"),
            ("2020.01", "수출", "(y)", "1", "100"),
            ("2020.01", "수입", "(y)", "0", "50"),
            ("2020.01", "수출", "(z)", "1", "-"),
            ("2020.01", "수입", "(z)", "1", "150"),
        ],
    ),
    "raw_country_category": report(
        "country_category",
        [
            ("2019.01", "P", "수출", "(x)", "1", "100"),
            ("2019.01", "Q", "수출", "(y)", "1", "100"),
            ("2019.02", "P", "수출", "(x)", "1", "50"),
            ("2020.01", "P", "수출", "(x)", "1", "200"),
            ("2020.01", "P", "수출", "(x)", "1", "100"),
            ("2020.01", "Q", "수출", "(x)", "1", "300"),
            ("2020.01", "P", "수출", "(y)", "1", "1"),
            ("2020.01", "P", "수입", "(y)", "1", "30"),
            ("2020.01", "Q", "수입", "(x)", "1", "10"),
        ],
    ),
}

# Maps each job name to (filter condition, columns to select, expected rows).
CASES = {
    "flows_by_hs10": (
        "true",
        "hs10 hs6_name export_kusd balance_kusd export_musd export_per_ton import_per_ton",
        [
            *((HORSE, name, 1000, 601, 1, 500, None) for name in ("alive", "live")),
            (MULE, "mule", 0, -90, 0, 0, 20),
        ],
    ),
    "hs_industry_map": (
        "true",
        "hs10 hs6_name industry_name istans_code",
        [
            (HORSE, name, "farming", code)
            for name in ("alive", "live")
            for code in ("11", "112")
        ],
    ),
    "category_rollup": (
        "true",
        "level cat5 export_kusd import_kusd export_per_ton export_share",
        [(level, None, 1000, 50, 250, 1 if level else None) for level in range(5)]
        + [(5, "x", 900, 0, 300, 0.9), (5, "y", 100, 50, 100, 0.1)],
    ),
    "hs_rollup": (
        "level <> 4",
        "level code codes export_kusd balance_kusd export_per_ton",
        [
            (0, "ALL", 3, 1500, 1000, 250),
            (2, "01", 2, 1000, 500, 1000 / 6),
            (2, "99", 1, 500, 500, None),
        ]
        + [
            (6, "010121", 1, 1000, 600, 500),
            (6, "010129", 1, 0, -100, 0),
            (6, "999999", 1, 500, 500, None),
        ],
    ),
    "country_category_cube": (
        "rolled_up IN (3, 5, 7)",
        "rolled_up year country export_kusd import_kusd leaves countries",
        [
            (3, 2019, None, 250, 0, 2, 2),
            (3, 2020, None, 601, 40, 2, 2),
            (5, None, "P", 451, 30, 2, 1),
        ]
        + [(5, None, "Q", 400, 10, 2, 1), (7, None, None, 851, 40, 2, 2)],
    ),
    "flows_by_industry": (
        "true",
        "istans_code level codes export_kusd balance_kusd",
        [("11", 2, 1, 1000, 600), ("112", 3, 1, 1000, 600)],
    ),
    "running_totals": (
        "country = 'P' AND leaf = 'x'",
        "export_12m_kusd export_ytd_kusd export_kusd months_12m",
        [(100, 100, 100, 1), (150, 150, 50, 2), (350, 300, 300, 2)],
    ),
    "growth_contributions": (
        "true",
        "dimension member change_kusd contribution",
        [
            ("country", "P", 201, 1.005),
            ("country", "Q", 200, 1),
            ("leaf", "x", 500, 2.5),
            ("leaf", "y", -99, -0.495),
        ],
    ),
    "export_margins": (
        "true",
        "*",
        [(2020, "P", 1, 0, 1, 1, 0, 150), (2020, "Q", 1, 1, 0, 300, 100, 0)],
    ),
    "top_partners": (
        "year = 2020 AND leaf = 'x'",
        "direction position country kusd share",
        [
            ("export", 1, "P", 300, 0.5),
            ("export", 2, "Q", 300, 0.5),
            ("import", 1, "Q", 10, 1),
        ],
    ),
    "partner_specialisation": (
        "true",
        "*",
        [(2020, "P", "y", 30, 1, 0.75, 4 / 3), (2020, "Q", "x", 10, 1, 0.25, 4)],
    ),
    "approx_heavy_leaves": (
        "true",
        "*",
        [("P", "x", 450, 451), ("Q", "x", 300, 400), ("Q", "y", 100, 400)],
    ),
    "two_way_flow_index": (
        "true",
        "*",
        [(2020, "0101", 1500, 800, 1, 8 / 15), (2020, "9999", 500, 0, 0, 0)],
    ),
    "hs_code_dictionary": (
        "level > 2",
        "*",
        [
            (4, "0101", None, "01", 0, 2),
            (6, "010121", "alive", "0101", 2, 1),
            (6, "010129", "mule", "0101", 1, 1),
        ]
        + [(10, HORSE, "horse", "010121", 1, 1), (10, MULE, "mule", "010129", 1, 1)],
    ),
    "hs10_month_catalog": (
        "true",
        "*",
        [(month(60), "2020-01", "2020년01월", 2, 2, 3, 3, 2)],
    ),
    "unmapped_flows": (
        "true",
        "source subject months export_kusd import_kusd volume_share",
        [
            ("raw_category", "z", 1, 0, 150, 0.125),
            ("raw_hs10", UNKNOWN, 1, 500, 0, 0.25),
        ],
    ),
    "classification_conflicts": (
        "true",
        "*",
        [("code_length", "101210000", 9), ("hs6_names", "010121", 2)]
        + [
            (kind, hs6, 1)
            for kind in ("hs6_no_industry", "hs6_unnamed")
            for hs6 in ("010129", "101210")
        ]
        + [("leaf_paths", "y", 2)],
    ),
    "dataset_reconciliation": (
        "year(month) = 2020",
        "source export_kusd export_gap_kusd import_gap_kusd",
        [
            ("raw_category", 1000, 0, 0),
            ("raw_country", 1000, 0, 0),
            ("raw_country_category", 601, -399, -160),
        ]
        + [("raw_hs10", 1500, 500, 300), ("raw_product", None, None, None)],
    ),
    "leaf_reconciliation": (
        "year(month) = 2020",
        "leaf category_kusd country_kusd hs10_kusd sources spread_kusd",
        [
            ("x", 900, 600, 1000, 3, 400),
            ("y", 100, 1, 0, 3, 100),
            ("z", 0, None, None, 1, 0),
        ],
    ),
    "report_file_audit": (
        "source = 'raw_category'",
        "*",
        [("raw_category", 1, 8, 1, 1, 1, 4, 1, 1000, 1200, 200)],
    ),
    "reported_balance_check": (
        "true",
        "*",
        [
            ("raw_country", month(60), 1, 0, 0, 0, 1),
            ("raw_hs10", month(60), 3, 1, 1, 10, 3),
        ],
    ),
    "revised_figures": (
        "true",
        "*",
        [(month(60), "P", "수출", "x", 2, 200, 100, 300, 200)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    inputs = write_inputs(tmp_path_factory.mktemp("worked"), **TABLES)
    jobs = discover_jobs()

    def run_job(name):
        condition, columns, _ = CASES[name]
        return sorted(
            map(
                tuple,
                jobs[name](spark, inputs)
                .filter(condition)
                .select(*columns.split())
                .collect(),
            )
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == [pytest.approx(row) for row in CASES[name][2]]


def test_outlier_requires_twelve_observations_and_price_above_e_squared_times_median(
    spark, tmp_path
):
    amounts_by_code = {HORSE: [10] * 10 + [70, 100], MULE: [10] * 10 + [100]}
    cells = [
        (f"2020.{month_number:02}", code, "x", "1", None, str(kusd), None, None)
        for code, amounts in amounts_by_code.items()
        for month_number, kusd in enumerate(amounts, 1)
    ]
    outliers_df = discover_jobs()["unit_value_outliers"](
        spark, write_inputs(tmp_path, raw_hs10=report("hs10", cells))
    )
    assert outliers_df.collect() == [(HORSE, "export", month(71), 100, 1, 100, 10, 10)]
