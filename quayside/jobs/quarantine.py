"""Write malformed report rows to quarantine tables, unmodified, so they can be fixed at the source."""

from pyspark.sql import DataFrame

from quayside.plans.reports import malformed_rows
from quayside.sources.warehouse import Warehouse


def quarantine(warehouse: Warehouse, source: str, report: DataFrame) -> DataFrame:
    """Overwrite ``quarantine/<source>`` with a report's malformed rows. Reruns are idempotent."""
    return warehouse.replace(f"quarantine/{source}", malformed_rows(report))


def quarantine_rejected(
    warehouse: Warehouse, source: str, validated_df: DataFrame
) -> DataFrame:
    """Quarantine rows rejected by HS10 validation, including undated rows, which the month store cannot hold."""
    return warehouse.replace(
        f"quarantine/{source}",
        validated_df.dropna(subset="rejected").select("rejected.*"),
    )
