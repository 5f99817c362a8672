"""Tests for the DataFrame operators against hand-computed results and brute-force implementations."""

import itertools
import random
from datetime import date

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.errors import ConvergenceError
from quayside.errors import SchemaError
from quayside.operators import (
    aggregates,
    columns,
    filters,
    joins,
    measures,
    neighbours,
    ordering,
    reshape,
)
from quayside.operators.graphs import connected_components
from quayside.operators.overlap import basket_overlap
from quayside.operators.spelling import fuzzy_match_names
from tests.support import assert_tables_equal, sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_column_operators_treat_names_literally(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a.b", "Unnamed: 1", "c`"])
    assert columns.rename_columns(df, {"a.b": "c`", "c`": "a.b"}).columns == [
        "c`",
        "Unnamed: 1",
        "a.b",
    ]
    assert columns.drop_matching_columns(df, "Unnamed").columns == ["a.b", "c`"]
    assert columns.drop_columns(df, ["a.b", "absent"]).columns == ["Unnamed: 1", "c`"]
    assert sorted_rows(
        columns.transform_matching_columns(df, [".", "`"], lambda column: -column)
    ) == [(-1, 2, -3)]


@pytest.mark.parametrize(
    ("end", "kept"),
    [("2020.03", [2, 3]), (None, [2, 3, 4]), ("0", [2, 3, 4]), ("2020.01", [])],
)
def test_filter_months_bounds_are_inclusive(spark, end, kept):
    df = spark.createDataFrame(
        [(date(2020, month, 1),) for month in range(1, 5)], "month date"
    )
    assert [
        row[0].month for row in sorted_rows(filters.filter_months(df, "2020.02", end))
    ] == kept


def test_sum_by_drops_null_keys_and_defaults_to_zero(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", None), (None, 5)], "k string, v int"
    )
    assert sorted_rows(aggregates.sum_by(df, ["k"], ["v"])) == [("a", 3), ("b", 0)]


def test_pivot_creates_unique_columns_per_direction(spark):
    rows = [
        ("k", "수출", 1, 10),
        ("k", "수출", 2, None),
        ("k", "re.x", 4, 40),
        ("j", "RE.X", 8, 80),
        ("i", None, 1, 1),
    ]
    df = spark.createDataFrame(
        rows, "key string, direction string, weight int, amount int"
    )
    wide = aggregates.pivot_dynamic(
        df, ["key"], "direction", suffixes={"weight": " t", "amount": " $"}
    )
    assert wide.columns == [
        "key",
        "RE.X t",
        "RE.X $",
        "re.x t #2",
        "re.x $ #2",
        "수출 t",
        "수출 $",
    ]
    assert sorted_rows(wide) == [("j", 8, 80, 0, 0, 0, 0), ("k", 0, 0, 4, 40, 3, 10)]


def test_pivot_values_raises_when_limit_is_exceeded(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="more than 3 values"):
        aggregates.pivot_values(spark.range(4), "id")


def test_concat_ordered_preserves_values_and_order_in_large_group(spark):
    positions = (
        spark.range(-30_000, 30_000)
        .repartition(7)
        .select((F.col("id") * 3).alias("at"), F.lit("k").alias("k"))
    )
    df = positions.withColumn(
        "text", F.when(F.col("at") % 2 == 0, F.col("at").cast("string"))
    )
    assert sorted_rows(aggregates.concat_ordered(df, ["k"], "text", "at")) == [
        ("k", ", ".join(map(str, range(-90_000, 90_000, 6))))
    ]


def test_prefix_join_matches_every_ancestor_level(spark):
    links = spark.createDataFrame([("11234",), ("11",), ("1",), (None,)], "isc5 string")
    lookup = spark.createDataFrame(
        [(code,) for code in ("11", "112", "1123", "11234", "12", "1")],
        "istans_code string",
    )
    matched = joins.prefix_join(links, lookup).select("isc5", "istans_code")
    assert sorted_rows(matched) == [
        ("11", "11"),
        ("11234", "11"),
        ("11234", "112"),
        ("11234", "1123"),
    ]


def test_overlapping_searches_do_not_duplicate_fact_rows(spark):
    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))
    facts = spark.createDataFrame(
        list(
            itertools.product(["0101210000", "0102000000"], [january, february, march])
        ),
        "hs10 string, month date",
    )
    searches = [
        ("0101", january, january),
        ("0101", january, february),
        ("010121", february, february),
    ]
    searches += [("0102", march, None), ("0102", march, january), ("01", january, None)]
    searches = spark.createDataFrame(
        searches, "hs_code string, start_month date, end_month date"
    )
    expected = [
        ("0101210000", january),
        ("0101210000", february),
        ("0102000000", march),
    ]
    assert sorted_rows(joins.filter_hs_codes(facts, searches)) == expected


@pytest.mark.parametrize("keys", [["k"], []])
def test_sliced_running_aggregates_match_window_functions(spark, keys):
    df = spark.range(3000).select(
        "id",
        F.when(F.col("id") % 3 > 0, -1)
        .when(F.col("id") % 5 > 0, F.col("id") % 40)
        .alias("k"),
        F.when(F.col("id") % 700 < 100, F.hash("id") % 100).alias("v"),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {
            "s": F.coalesce(F.sum("v").over(window), F.lit(0)),
            "m": F.max("v").over(window),
        }
    )
    assert_tables_equal(
        ordering.add_running_aggregates(
            df, keys, [F.desc("id")], {"s": F.col("v")}, {"m": F.col("v")}
        ),
        expected,
    )


def test_global_rank_matches_window_rank_with_nulls_last(spark):
    rng = random.Random(0)
    values = ["a", "B", "～", "\U00020bb7", "", None]
    df = spark.createDataFrame(
        [(rng.choice(values), rng.choice(values)) for _ in range(200)],
        "a string, b string",
    )
    rank = (
        F.rank()
        .over(Window.orderBy(F.asc_nulls_last("a"), F.asc_nulls_last("b")))
        .cast("bigint")
    )
    ranked = ordering.with_global_rank(df, ["a", "b"])
    assert_tables_equal(ranked, df.withColumn("position", rank))
    positions = [
        row.position for row in ordering.sort_rows(ranked, ["a", "b"]).collect()
    ]
    assert positions == sorted(positions)


def test_cells_to_rows_splits_array_into_five_cell_records(spark):
    pages = spark.createDataFrame(
        [(n, list("abcdefghij"[:n])) for n in (0, 1, 6, 7, 10)] + [(-1, None)],
        "n int, c array<string>",
    )
    assert sorted(sorted_rows(reshape.cells_to_rows(pages, "c", list("wxyz")))) == [
        (6, 0, *"bcde"),
        (7, 0, *"bcde"),
        (7, 1, "g", None, None, None),
        (10, 0, *"bcde"),
        (10, 1, *"ghij"),
    ]


def test_add_measures_requires_weight_or_count_columns(spark):
    with pytest.raises(SchemaError, match="export_ton"):
        measures.add_measures(
            spark.createDataFrame([(1, 2)], "export_kusd int, import_kusd int")
        )


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


_WORDS = st.text("aa가\U00020bb7", max_size=5)


@settings(suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(_WORDS, min_size=25), st.lists(_WORDS, min_size=25))
def test_fuzzy_match_agrees_with_brute_force(spark, keys, name_keys):
    names = [(f"name {i:03}", key) for i, key in enumerate(name_keys)]
    expected = []
    for key in keys:
        distance = min(_edit_distance(key, candidate) for candidate in name_keys)
        closest = [
            name
            for name, candidate in names
            if _edit_distance(key, candidate) == distance
        ]
        expected += (
            [(key, distance, len(closest), min(closest))] if distance <= 1 else []
        )
    actual = fuzzy_match_names(
        spark.createDataFrame([(k,) for k in keys], "key string"),
        spark.createDataFrame(names, "name string, key string"),
    )
    assert sorted(sorted_rows(actual)) == sorted(expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(1000, 1600), 600)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 8),
        (8, 7),
        (9, 9),
    ]
    expected = (
        dict.fromkeys(chain, 1000)
        | dict.fromkeys([500, *range(100, 400)], 100)
        | {7: 7, 8: 7}
    )
    assert sorted(
        sorted_rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
    ) == sorted(expected.items())


@pytest.mark.parametrize("tile", [4, 100])
def test_tiled_overlap_matches_self_join(spark, tile):
    rng = random.Random(0)
    cells = rng.sample(
        list(
            itertools.product(
                [1, 2], ["～", "\U00020bb7", "", *"abcdefghij"], range(15)
            )
        ),
        120,
    )
    df = spark.createDataFrame(
        [(*cell, rng.random()) for cell in cells],
        "g int, owner string, item int, w double",
    )
    pairs = df.toDF("g", "owner_a", "item", "a").join(
        df.toDF("g", "owner_b", "item", "b"), ["g", "item"]
    )
    expected = pairs.filter("owner_a < owner_b").groupBy("g", "owner_a", "owner_b")
    expected = expected.agg(
        F.count("*").alias("shared"), F.sum(F.least("a", "b")).alias("overlap")
    )
    assert_tables_equal(
        basket_overlap(df, "g", "owner", "item", "w", tile, tile), expected
    )


def _run_similarity_search(spark, weights, **options):
    """Return the top-k cosine similarities for each matrix row, from the search and from brute force."""
    cells = [
        (str(i), int(j), float(weights[i, j])) for i, j in zip(*np.nonzero(weights))
    ]
    df = spark.createDataFrame(cells, "item string, dim int, w double")
    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    expected = -np.sort(-cosines, axis=1)[:, : min(5, len(weights) - 1)]
    rows = neighbours.nearest_by_cosine(df, "item", "dim", "w", 5, **options).collect()
    assert len(rows) == len({(row.id, row.neighbour) for row in rows}) == expected.size
    actual = np.full(expected.shape, np.nan)
    for row in rows:
        assert row.cosine == pytest.approx(cosines[int(row.id), int(row.neighbour)])
        actual[int(row.id), row.position - 1] = row.cosine
    return actual, expected


def _make_sparse_weights(num_items, num_dims):
    rng = np.random.default_rng(0)
    weights = rng.lognormal(0, 1.5, (num_items, num_dims)) * (
        rng.random((num_items, num_dims)) < 0.1
    )
    weights[np.arange(num_items), rng.integers(num_dims, size=num_items)] += 1
    return weights


@pytest.mark.parametrize("items", [1, 3, 120])
def test_similarity_search_is_exact_when_items_fit_in_one_block(spark, items):
    actual, expected = _run_similarity_search(spark, _make_sparse_weights(items, 40))
    assert actual == pytest.approx(expected)


def test_blocked_similarity_search_handles_many_duplicate_vectors(spark):
    weights = _make_sparse_weights(3000, 60)
    weights[::3] = weights[0]
    actual, expected = _run_similarity_search(spark, weights, block=64)
    assert np.mean(actual >= expected - 0.02) >= 0.95


def test_similarity_search_expands_until_target_recall_is_met(spark):
    actual, expected = _run_similarity_search(
        spark, np.random.default_rng(0).random((400, 30)) ** 4, block=16, tolerance=1e-9
    )
    assert np.mean(actual >= expected - 1e-9) >= 0.97


def test_similarity_search_raises_when_target_recall_is_not_met(spark):
    with pytest.raises(ConvergenceError):
        _run_similarity_search(
            spark,
            np.random.default_rng(0).random((400, 30)),
            block=12,
            tolerance=0,
            max_orderings=4,
        )
