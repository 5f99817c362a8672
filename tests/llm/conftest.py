from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from quayside.llm.corpus import REQUIRED_COLUMNS


@pytest.fixture(scope="session")
def odd_corpus(sample: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample corpus, injecting nulls into every non-ID column, and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in REQUIRED_COLUMNS:
        table = pq.read_table(f"{sample}/{name}.parquet")
        for column_index in range(1, table.num_columns):
            with_nulls = pc.if_else(
                np.arange(table.num_rows) % 61 == column_index,
                None,
                table[column_index],
            )
            table = table.set_column(
                column_index, table.field(column_index), with_nulls
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def no_python(spark: SparkSession) -> Iterator[None]:
    """Fail if any query run by the test has a Python UDF operator in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            status_store.executionsList()
        )
        return {execution.executionId(): execution for execution in executions}

    baseline = get_executions()
    yield
    plans = [
        execution.physicalPlanDescription()
        for exec_id, execution in get_executions().items()
        if exec_id not in baseline
    ]
    assert plans and not any(
        node in plan for plan in plans for node in ("EvalPython", "InPandas", "InArrow")
    )
