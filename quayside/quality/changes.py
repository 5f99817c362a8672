"""Change detection for month store reloads and new editions of the classification."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.codes import code_prefix
from quayside.functions.months import month_label, month_label_ko
from quayside.functions.numbers import zero_if_null, total
from quayside.jobs.downloads import Downloads
from quayside.operators.aggregates import distinct_values, sum_by
from quayside.operators.columns import cast_decimals_to_double
from quayside.operators.filters import drop_null_codes
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import first_per_key, with_global_rank
from quayside.operators.reshape import union_all, unpivot_direction
from quayside.plans.flows import read_code_flows
from quayside.plans.history import prepare_hs10
from quayside.schemas import (
    AMOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    CATEGORY_NAME_COLUMNS,
    FLOW_MEASURES,
)
from quayside.session import concurrently
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_input
from quayside.sources.warehouse import Warehouse


def catalog_months(raw_df: DataFrame) -> DataFrame:
    """Summarize each stored month: labels, latest batch, and counts of loads, rows, codes and headings."""
    prepared_df = prepare_hs10(raw_df)
    batch_aggs = [
        F.max("batch_id").alias("batch_id"),
        F.countDistinct("batch_id").alias("loads"),
    ]
    loads_df = materialize(prepared_df.groupBy("month").agg(*batch_aggs))
    counts_df = (
        lookup_join(prepared_df, loads_df, ["month", "batch_id"], "left_semi")
        .distinct()
        .groupBy("month", code_prefix("hs10", 4).alias("hs4"))
        .agg(F.count("*").alias("row_count"), F.countDistinct("hs10").alias("codes"))
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("codes").alias("codes"),
            F.count("hs4").alias("headings"),
        )
    )
    label_cols = [
        month_label("month").alias("month_label"),
        month_label_ko("month").alias("month_label_ko"),
    ]
    return loads_df.join(counts_df, "month").select(
        "month", *label_cols, "batch_id", "loads", "row_count", "codes", "headings"
    )


def hs10_month_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the months of the HS10 history to help identify missing or partially reloaded months."""
    return catalog_months(read_input(spark, input_dir, "raw_hs10"))


def _build_load_sequence(df: DataFrame, batch_col: str) -> DataFrame:
    """Return one row per month and batch, with the ``previous`` and ``next`` batch that loaded that month."""
    window = Window.partitionBy("month").orderBy(batch_col)
    adjacent_batches = {
        "previous": F.lag(batch_col).over(window),
        "next": F.lead(batch_col).over(window),
    }
    return df.select("month", batch_col).distinct().withColumns(adjacent_batches)


def diff_reloads(raw_df: DataFrame) -> DataFrame:
    """Return the codes that each load of a month added, removed or revised relative to the previous load."""
    prepared_df = prepare_hs10(raw_df)
    loads_df = materialize(_build_load_sequence(prepared_df, "batch_id"))
    versions_df = lookup_join(
        drop_null_codes(prepared_df, "hs10").distinct(), loads_df, ["month", "batch_id"]
    )

    def build_side_struct(side: str, batch_col: str, previous_batch_col: str) -> Column:
        batch_fields = [
            F.col(batch_col).alias("batch_id"),
            F.col(previous_batch_col).alias("previous_batch_id"),
        ]
        return F.struct(F.lit(side).alias("side"), *batch_fields)

    # Emit each row as the new side of its own load and the old side of the next, so one aggregation pairs them.
    exploded_sides = F.inline(
        F.array(
            build_side_struct("new", "batch_id", "previous"),
            build_side_struct("old", "next", "batch_id"),
        )
    )
    keys = ["month", "batch_id", "hs10", "previous_batch_id"]
    sum_exprs = {
        f"{side}_{measure}": F.sum(F.when(F.col("side") == side, zero_if_null(measure)))
        for measure in FLOW_MEASURES
        for side in ("old", "new")
    }
    paired_df = (
        drop_null_codes(
            versions_df.select("month", "hs10", *FLOW_MEASURES, exploded_sides), *keys
        )
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
    )
    old, new = (
        F.array(*(f"{side}_{measure}" for measure in FLOW_MEASURES))
        for side in ("old", "new")
    )
    change_type = (
        F.when(old[0].isNull(), "added")
        .when(new[0].isNull(), "removed")
        .when(old != new, "revised")
    )
    return cast_decimals_to_double(
        drop_null_codes(
            paired_df.select(*keys, change_type.alias("change_type"), *sum_exprs),
            "change_type",
        )
    )


def hs10_reload_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the month store's change feed for downstream consumers that track reloads."""
    return diff_reloads(read_input(spark, input_dir, "raw_hs10"))


def _membership_deltas(
    events_df: DataFrame, member_col: str, output_col: str
) -> DataFrame:
    """Compute distinct-count deltas per year and chapter: +1 when a load adds a member, -1 when it removes one."""
    keys = ["year", "hs2", member_col]
    net_df = events_df.groupBy(*keys, "position").agg(F.sum("sign").alias("net"))
    running_count = F.sum("net").over(Window.partitionBy(*keys).orderBy("position"))
    delta = (running_count > 0).cast("bigint") - (
        running_count - F.col("net") > 0
    ).cast("bigint")
    return net_df.select("year", "hs2", "position", delta.alias(output_col))


def compute_totals_as_of_batch(raw_df: DataFrame) -> DataFrame:
    """Compute point-in-time yearly chapter totals as of each batch.

    Each row emits an insert event at its own batch and a retraction at the next load of its month. Totals
    are running sums of these events, so the cost scales with rows rather than rows times batches.
    """
    prepared_df = prepare_hs10(raw_df)
    batches_df, loads_df = concurrently(
        raw_df.sparkSession,
        lambda: materialize(
            with_global_rank(distinct_values(raw_df, "batch_id"), ["batch_id"])
        ),
        lambda: materialize(prepared_df.select("month", "batch_id").distinct()),
    )
    intervals_df = _build_load_sequence(
        lookup_join(loads_df, batches_df, "batch_id"), "position"
    ).join(batches_df, "position")
    flows_df = sum_by(
        prepared_df.distinct(), ["month", "batch_id", "hs10"], AMOUNT_COLUMNS
    )
    flows_df = materialize(lookup_join(flows_df, intervals_df, ["month", "batch_id"]))

    signs = {"position": 1, "next": -1}
    event_structs = (
        F.struct(F.col(position_col).alias("position"), F.lit(sign).alias("sign"))
        for position_col, sign in signs.items()
    )
    chapter_keys = [F.year("month").alias("year"), code_prefix("hs10", 2).alias("hs2")]
    events_df = drop_null_codes(
        flows_df.select(
            *chapter_keys,
            "month",
            "hs10",
            *AMOUNT_COLUMNS,
            F.inline(F.array(*event_structs)),
        ),
        "position",
    )
    amount_deltas_df = events_df.select(
        "year",
        "hs2",
        "position",
        *((F.col(name) * F.col("sign")).alias(name) for name in AMOUNT_COLUMNS),
    )
    count_delta_dfs = [
        _membership_deltas(events_df, "month", "months"),
        _membership_deltas(events_df, "hs10", "codes"),
    ]
    deltas_df = union_all([*count_delta_dfs, amount_deltas_df])

    measures = ["months", "codes", *AMOUNT_COLUMNS]
    window = Window.partitionBy("year", "hs2").orderBy("position")
    running_totals_df = sum_by(
        deltas_df, ["year", "hs2", "position"], measures
    ).withColumns(
        {
            **{name: F.sum(name).over(window) for name in measures},
            "until": F.lead("position").over(window) - 1,
        }
    )
    valid_positions = F.sequence(
        "position", F.coalesce("until", batches_df.agg(F.max("position")).scalar())
    )
    snapshots_df = (
        running_totals_df.filter(F.col("codes") > 0)
        .withColumn("lasts", valid_positions)
        .withColumn("position", F.explode("lasts"))
    )
    as_of_df = lookup_join(snapshots_df, batches_df, "position")
    return cast_decimals_to_double(
        as_of_df.select(
            F.col("batch_id").alias("as_of_batch_id"), "year", "hs2", *measures
        )
    )


def hs10_store_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconstruct the yearly chapter totals as of each load of the month store."""
    return compute_totals_as_of_batch(read_input(spark, input_dir, "raw_hs10"))


def _join_editions(current_df: DataFrame, upcoming_df: DataFrame) -> DataFrame:
    """Full outer join the ``old`` and ``new`` editions, using the ``path`` and ``product`` of each code's first row."""

    def get_first_entries(concordance: DataFrame, side: str) -> DataFrame:
        entry = F.struct(
            F.struct(*CATEGORY_NAME_COLUMNS).alias("path"),
            F.col("hs10_name").alias("product"),
        ).alias(side)
        entries_df = drop_null_codes(concordance, "hs10").select(
            "hs10", "src_order", entry
        )
        return first_per_key(entries_df, ["hs10"], ["src_order"]).drop("src_order")

    return get_first_entries(current_df, "old").join(
        get_first_entries(upcoming_df, "new"), "hs10", "full"
    )


def diff_editions(
    current_df: DataFrame, upcoming_df: DataFrame, code_flows_df: DataFrame
) -> DataFrame:
    """Return the codes that a new edition adds, retires, moves or renames, with their trade volume."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "retired")
        .when(old.path != new.path, "moved")
        .when(~old.product.eqNullSafe(new.product), "renamed")
    )
    changed_df = _join_editions(current_df, upcoming_df).filter(change_type.isNotNull())
    volumes_df = code_flows_df.groupBy("hs10").agg(
        F.sum(F.col("export_kusd") + F.col("import_kusd")).alias("volume_kusd")
    )
    return changed_df.join(volumes_df, "hs10", "left").select(
        "hs10",
        change_type.alias("change_type"),
        old.path.cat5_name.alias("old_leaf"),
        new.path.cat5_name.alias("new_leaf"),
        old.product.alias("old_name"),
        new.product.alias("new_name"),
        zero_if_null("volume_kusd").cast("double").alias("volume_kusd"),
    )


def concordance_edition_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
) -> DataFrame:
    """Preview the changes in the downloaded edition of the classification before adopting it."""
    upcoming_df = Downloads(
        Warehouse(spark, output_dir), input_dir, downloads_dir
    ).land_edition()
    return diff_editions(
        read_input(spark, input_dir, "concordance"),
        upcoming_df,
        read_code_flows(spark, input_dir),
    )


def restate_history(
    current_df: DataFrame, upcoming_df: DataFrame, code_flows_df: DataFrame
) -> DataFrame:
    """Compute old and new totals and the amounts moved in and out, per month, direction and category node.

    A code with an incomplete path in an edition is treated as unclassified in that edition. Flows are
    pre-aggregated by old and new path before being rolled up to ancestor nodes.
    """

    def get_complete_path(side: str) -> Column:
        path_names = F.array_compact(
            F.array(*(F.col(side).path[name] for name in CATEGORY_NAME_COLUMNS))
        )
        return F.when(
            F.size(path_names) == len(CATEGORY_NAME_COLUMNS), path_names
        ).alias(side)

    def get_path_prefixes(side: str) -> Column:
        return F.array_compact(
            F.array(
                *(F.slice(side, 1, level) for level in range(len(CATEGORY_COLUMNS) + 1))
            )
        )

    paths_df = materialize(
        _join_editions(current_df, upcoming_df).select(
            "hs10", get_complete_path("old"), get_complete_path("new")
        )
    )
    transitions = lookup_join(code_flows_df, paths_df, "hs10").groupBy(
        "month", "old", "new"
    )
    transitions = transitions.agg(*(F.sum(name).alias(name) for name in AMOUNT_COLUMNS))
    node_flows_df = transitions.withColumn(
        "node",
        F.explode(F.array_union(get_path_prefixes("old"), get_path_prefixes("new"))),
    )
    in_old_path, in_new_path = (
        F.slice(side, 1, F.size("node")).eqNullSafe(F.col("node"))
        for side in ("old", "new")
    )
    conditions = {
        "old_kusd": in_old_path,
        "moved_in_kusd": ~in_old_path,
        "moved_out_kusd": ~in_new_path,
        "new_kusd": in_new_path,
    }
    sum_exprs = (
        total(F.when(condition, F.col("kusd"))).alias(name)
        for name, condition in conditions.items()
    )
    unpivoted_df = unpivot_direction(
        node_flows_df, ["month", "node", "old", "new"], ["kusd"]
    )
    category_cols = (
        F.get("node", index).alias(name) for index, name in enumerate(CATEGORY_COLUMNS)
    )
    restated_df = unpivoted_df.groupBy("month", "direction", "node").agg(*sum_exprs)
    return cast_decimals_to_double(
        restated_df.select(
            "month",
            "direction",
            F.size("node").alias("level"),
            *category_cols,
            *conditions,
        )
    )


def category_history_restated(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    downloads_dir: str | None = None,
) -> DataFrame:
    """Restate the monthly history under the downloaded edition, reconciling each category's old and new totals."""
    upcoming_df = Downloads(
        Warehouse(spark, output_dir), input_dir, downloads_dir
    ).land_edition()
    return restate_history(
        read_input(spark, input_dir, "concordance"),
        upcoming_df,
        read_code_flows(spark, input_dir),
    )
