"""Streaming queries that maintain live totals and emit alerts as report rows arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.months import cast_month, month_index
from quayside.functions.numbers import total
from quayside.operators.aggregates import dedupe, split_by_direction
from quayside.operators.columns import cast_decimals_to_double, rename_columns
from quayside.operators.filters import filter_direction
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import first_per_key, add_running_aggregates
from quayside.plans.classifications import UNMAPPED, get_primary_paths
from quayside.plans.reports import (
    MEASURE_RENAMES,
    get_report_columns,
    filter_valid_rows,
    cast_report_columns,
    valid_rows,
)
from quayside.schemas import AMOUNT_COLUMNS
from quayside.sources.tables import read_input, write_months
from quayside.sources.warehouse import Warehouse, partition_filter, partition_values
from quayside.streaming.journal import Journal
from quayside.streaming.running import (
    AVAILABLE_NOW,
    REPLAY_STEPS,
    Trigger,
    replay,
    start_stream,
    limit_state_partitions,
)
from quayside.vocabulary import EXPORT, IMPORT

COUNTRY_TOTALS_TABLE = "live_country_totals"
COUNTRY_ROWS_TABLE = "live_country_rows"
ARRIVAL_LAGS = "arrival_lags"
REVISION_ALERTS = "revision_alerts"
LAST_SEEN = "last_seen_figures"

_SUM_TYPE = "decimal(38,3)"
_TOTALS_KEY = ["month", "country", "cat1"]
_TOTALS_SCHEMA = f"month date, country string, cat1 string, row_count bigint, export_kusd {_SUM_TYPE}, import_kusd {_SUM_TYPE}"
_LAGS_SCHEMA = "saved_day date, lag_months int, row_count bigint, kusd double"
_ALERTS_SCHEMA = (
    "src_order bigint, month date, direction string, leaf string, "
    "old_ton double, new_ton double, old_kusd double, new_kusd double"
)
_FIGURE_KEY = ["month", "direction", "leaf"]
_ARRIVAL_ORDER = ["saved_at", "src_order"]

# Each state store writes a file per micro-batch, and the small daily aggregates need few partitions.
_LAG_STATE_PARTITIONS = 8


def _add_to_totals(
    totals: DataFrame, rows: DataFrame, top_categories: DataFrame
) -> DataFrame:
    enriched = lookup_join(
        split_by_direction(cast_report_columns(rows)), top_categories, "leaf", "left"
    ).fillna({"cat1": UNMAPPED})
    combined = enriched.select(
        *_TOTALS_KEY, F.lit(1).alias("row_count"), *AMOUNT_COLUMNS
    ).unionByName(totals)
    amount_sums = (total(name).cast(_SUM_TYPE).alias(name) for name in AMOUNT_COLUMNS)
    return combined.groupBy(*_TOTALS_KEY).agg(
        F.sum("row_count").alias("row_count"), *amount_sums
    )


def start_country_totals(
    rows: DataFrame,
    warehouse: Warehouse,
    top_categories: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain monthly totals by partner country and ``cat1``, looked up by ``leaf`` in ``top_categories``.

    Duplicates are dropped however late they arrive, so every distinct row must be retained. Streaming state
    would hold them all on the executors and shuffle all copies of a row to one task. They are stored in a
    journal instead, and each micro-batch adds only unseen rows to the stored totals. The updated totals are
    staged once per micro-batch, so retries after a restart are idempotent.
    """
    journal = Journal(warehouse, COUNTRY_ROWS_TABLE, dedupe)
    staged_rows, staged_totals = (
        f"staging/{COUNTRY_TOTALS_TABLE}/{name}" for name in ("rows", "totals")
    )

    def stage_batch(batch: DataFrame, months: list[str]) -> None:
        # Sorted rows compress better in staging, in the journal and in the shuffles between them.
        new_rows = warehouse.replace(
            staged_rows,
            journal.unseen(batch, months).sortWithinPartitions(*batch.columns),
        )
        totals = warehouse.read_partitions(COUNTRY_TOTALS_TABLE, _TOTALS_SCHEMA).filter(
            partition_filter("month", months)
        )
        warehouse.replace(
            staged_totals, _add_to_totals(totals, new_rows, top_categories)
        )

    def process_batch(batch: DataFrame, epoch: int) -> None:
        months = partition_values(batch, "month")
        warehouse.once(
            COUNTRY_TOTALS_TABLE, str(epoch), lambda: stage_batch(batch, months)
        )
        write_months(
            warehouse.read_partitions(staged_totals, _TOTALS_SCHEMA),
            warehouse.path(COUNTRY_TOTALS_TABLE),
        )
        journal.append(warehouse.read_partitions(staged_rows, batch.schema), months)

    filtered = filter_valid_rows(
        filter_direction(rows, EXPORT, IMPORT), "period", "country"
    )
    report_rows = filtered.select(
        *get_report_columns(rows), cast_month("period").alias("month")
    )
    return start_stream(
        report_rows, warehouse, COUNTRY_TOTALS_TABLE, process_batch, trigger
    )


def stream_country_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Stream the country-by-category rows into live totals and return the serving table."""
    concordance = read_input(spark, input_dir, "concordance")
    warehouse = Warehouse(spark, output_dir)
    top_categories = warehouse.replace(
        "top_categories", get_primary_paths(concordance).select("leaf", "cat1")
    )
    start = partial(
        start_country_totals, warehouse=warehouse, top_categories=top_categories
    )
    replay(
        warehouse, input_dir, "raw_country_category", COUNTRY_TOTALS_TABLE, start, steps
    )
    return cast_decimals_to_double(
        warehouse.read_partitions(COUNTRY_TOTALS_TABLE, _TOTALS_SCHEMA)
    )


def start_arrival_lags(
    rows: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate row counts and amounts by download date and lag in months since the reporting period.

    The aggregation state grows with the date range rather than the row count, so no watermark is needed
    and late rows are never dropped. Updated groups are upserted into the monitoring table.
    """
    keys = {
        "saved_day": F.to_date("saved_at"),
        "lag_months": month_index("saved_at") - month_index("month"),
    }

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, list(keys), "left_anti").unionByName(updates)

    def process_batch(updates: DataFrame, _: int) -> None:
        warehouse.merge(ARRIVAL_LAGS, updates, upsert)

    grouped = valid_rows(rows, "period").withColumns(keys).groupBy(*keys)
    totals = cast_decimals_to_double(
        grouped.agg(F.count("*").alias("row_count"), total("amount").alias("kusd"))
    )
    totals = limit_state_partitions(totals, _LAG_STATE_PARTITIONS)
    return start_stream(
        totals, warehouse, ARRIVAL_LAGS, process_batch, trigger, "update"
    )


def stream_arrival_lags(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Stream the country-by-category rows into the arrival lag monitoring table and return it."""
    warehouse = Warehouse(spark, output_dir)
    start = partial(start_arrival_lags, warehouse=warehouse)
    replay(warehouse, input_dir, "raw_country_category", ARRIVAL_LAGS, start, steps)
    return warehouse.read_partitions(ARRIVAL_LAGS, _LAGS_SCHEMA)


def _detect_revisions(
    warehouse: Warehouse, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return incoming records whose measures differ from the key's previous record, whether stored or incoming."""
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    with_previous = add_running_aggregates(
        combined,
        _FIGURE_KEY,
        _ARRIVAL_ORDER,
        maxima={"old": F.struct(*_ARRIVAL_ORDER, "ton", "kusd")},
        store=partial(warehouse.replace, f"staging/{REVISION_ALERTS}/ordered"),
    )
    is_unchanged = F.col("ton").eqNullSafe(F.col("old.ton")) & F.col("kusd").eqNullSafe(
        F.col("old.kusd")
    )
    measure_columns = (
        F.col(source).alias(f"{prefix}_{unit}")
        for unit in ("ton", "kusd")
        for prefix, source in (("old", f"old.{unit}"), ("new", unit))
    )
    revised = with_previous.filter(
        F.col("is_new") & F.col("old").isNotNull() & ~is_unchanged
    )
    return cast_decimals_to_double(
        revised.select("src_order", *_FIGURE_KEY, *measure_columns)
    )


def start_revision_alerts(
    rows: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append an alert whenever a category's weight or amount is revised. Rows must arrive in download order.

    The latest record per key is stored in a journal rather than in per-key Python state, so the comparison
    stays in the JVM and skewed keys are spread across tasks. If a micro-batch is retried after the journal
    was updated, its alerts are already marked as written and are not overwritten.
    """
    latest_per_key = partial(
        first_per_key, keys=_FIGURE_KEY, order=[F.desc(name) for name in _ARRIVAL_ORDER]
    )
    journal = Journal(warehouse, LAST_SEEN, latest_per_key)

    def process_batch(batch: DataFrame, epoch: int) -> None:
        def write_alerts() -> None:
            existing = journal.matching(batch, _FIGURE_KEY, months)
            warehouse.replace(
                f"{REVISION_ALERTS}/epoch={epoch}",
                _detect_revisions(warehouse, existing, batch),
            )

        months = partition_values(batch, "month")
        warehouse.once(REVISION_ALERTS, str(epoch), write_alerts)
        journal.append(latest_per_key(batch), months)

    records = rename_columns(valid_rows(rows, "period", "direction"), MEASURE_RENAMES)
    records = records.select(*_FIGURE_KEY, *_ARRIVAL_ORDER, "ton", "kusd")
    return start_stream(records, warehouse, REVISION_ALERTS, process_batch, trigger)


def stream_revision_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    steps: int = REPLAY_STEPS,
) -> DataFrame:
    """Stream the category rows in download order and return an alert for every revised record."""
    warehouse = Warehouse(spark, output_dir)
    start = partial(start_revision_alerts, warehouse=warehouse)
    replay(warehouse, input_dir, "raw_category", REVISION_ALERTS, start, steps)
    return warehouse.read_partitions(REVISION_ALERTS, _ALERTS_SCHEMA)
