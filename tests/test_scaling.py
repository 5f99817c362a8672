"""Tests for physical plan properties that determine scalability on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.analytics.products import hs10_pareto
from quayside.jobs.classifications import hs_bridge
from quayside.jobs.history import MonthStore, flows_by_hs10
from quayside.operators import joins, ordering
from quayside.operators.filters import filter_months
from quayside.plans import facts
from quayside.plans.classifications import category_short
from quayside.plans.flows import read_partner_flows
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input, read_inputs
from tests.support import assert_tables_equal, run_reference_sql, physical_plan

# Disable automatic broadcasts and lower the skew thresholds so a few thousand rows simulate a large, skewed dataset.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def final_plan(df):
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 60_000, 1, 8).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    )


def test_group_totals_use_skew_join_for_hot_key(skewed, configure):
    configure(LARGE_SCALE_CONF)
    plan = final_plan(joins.with_group_totals(skewed, ["k"], whole=F.sum("id")))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_running_aggregates_split_hot_key_across_slices(skewed, many_partitions):
    slice_counts = []

    def materialize_spy(df):
        materialized = materialize(df)
        slice_counts.extend(materialized.groupBy("_slice").count().collect())
        return materialized

    ordering.add_running_aggregates(
        skewed, ["k"], ["id"], sums={"before": F.lit(1)}, store=materialize_spy
    )
    assert max(size for _, size in slice_counts) < 60_000 / 5


def test_per_group_limit_is_applied_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        physical_plan(ordering.top_n_per_group(skewed, ["k"], ["id"])),
    )


def test_categories_are_broadcast_only_below_threshold(spark, sample, configure):
    raw, concordance = read_inputs(spark, sample, "raw_country_category", "concordance")
    paths = materialize(category_short(concordance))
    plan = final_plan(facts.by_country_category(raw, paths))
    assert (
        "BroadcastHashJoin" in plan
        and plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
    )
    configure(LARGE_SCALE_CONF)
    assert "Broadcast" not in final_plan(facts.by_country_category(raw, paths))


def test_scan_pushes_down_filters_and_prunes_columns(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scan = physical_plan(read_partner_flows(spark, sample, "수출")).partition(
        "PushedFilters"
    )[2]
    assert (
        "EqualTo(direction,수출)" in scan
        and "StringStartsWith(label,()" in scan
        and "saved_at" not in scan
    )


def test_month_filter_prunes_store_partitions(spark, sample, warehouse):
    store = MonthStore(warehouse)
    store.load(read_input(spark, sample, "raw_hs10"))
    filtered = filter_months(store.read(), "2019.01", "2019.03")
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ >= 2019-01-01", physical_plan(filtered)
    )


@pytest.mark.usefixtures("many_partitions", "executors_keep_dying")
@pytest.mark.parametrize("job", [hs_bridge, flows_by_hs10, hs10_pareto])
def test_results_are_correct_after_executor_loss(spark, awkward, configure, job):
    configure(LARGE_SCALE_CONF)
    assert_tables_equal(job(spark, awkward), run_reference_sql(job.__name__, awkward))


def test_lookup_that_is_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, skewed, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    lookup = materialize(
        spark.range(1000).select(
            F.col("id").alias("k"), F.repeat(F.lit("same "), 4000).alias("text")
        )
    )
    assert "Broadcast" in physical_plan(skewed.join(lookup, "k", "left"))
    assert "Broadcast" not in physical_plan(
        joins.lookup_join(skewed, lookup, "k", "left")
    )
    assert "Broadcast" in physical_plan(
        joins.lookup_join(skewed, lookup.drop("text"), "k", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_splits_hot_key_without_adaptive_execution(
    spark, skewed, configure, how
):
    configure(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    lookup = spark.range(900).select(
        F.col("id").alias("k"), (F.col("id") * 2).alias("double")
    )
    joined = joins.salted_lookup_join(skewed, lookup, "k", how)
    assert_tables_equal(joined, skewed.join(lookup, "k", how))
    assert (
        max(
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 60_000 * 0.15
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, skewed, configure
):
    configure(
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    joined = joins.salted_lookup_join(
        skewed.select("k"), spark.range(1000).toDF("k"), "k"
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 60_000 / 5


def test_salted_join_preserves_columns_of_any_name_and_type(spark, skewed, configure):
    configure(LARGE_SCALE_CONF)
    extra_columns = {
        "_salt": F.lit("a"),
        "_SALTS": F.lit("b"),
        "tags": F.array(F.create_map(F.lit("id"), "id")),
    }
    df = skewed.filter(F.col("id") < 300).withColumns(
        {**extra_columns, "notes": F.parse_json(F.lit("{}"))}
    )
    lookup = spark.range(200).select(F.col("id").alias("k"), F.lit("c").alias("_salt_"))
    salted = joins.salted_lookup_join(df, lookup, "k", "left")
    unsalted = df.join(lookup, "k", "left")
    assert sorted(salted.toJSON().collect()) == sorted(unsalted.toJSON().collect())
