"""Spark session configuration and helpers."""

import sys
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings improve performance on skewed data. Job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Downloads are small files. The 4 MB default would launch one task for every 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    # The library adds no JARs, and generated code compiles much faster without artifact isolation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("quayside").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone the session with ``settings`` overridden, without affecting jobs that share the original."""
    new_session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        *settings.items(),
    ]:
        new_session.conf.set(key, value)
    return new_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame from another session in the same application to ``spark``."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps the cluster busy during small writes. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
