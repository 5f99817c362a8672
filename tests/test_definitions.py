"""Test each job against its SQL definition and check the invariants that all plans must satisfy."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quayside.catalog import discover_jobs
from quayside.definitions import has_sql_definition
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    physical_plan,
    sample_dir,
)

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]
END_TO_END_JOBS = [
    name for name, job in JOBS.items() if ".stages." not in job.__module__
]
SAMPLES = {"sample": "sf0.01", "odd": "odd"}


@pytest.fixture(scope="module")
def outcome(request, spark, awkward, empty) -> Iterator[Callable]:
    """Yield a lookup for a job's result and final plan on a dataset. Selected jobs start up front in a thread pool."""
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    args_by_dataset = {
        "awkward": (no_coalesce_session, awkward),
        "empty": (spark, empty),
    }

    def run_job(name, data):
        result_df = JOBS[name](
            *(args_by_dataset.get(data) or (spark, sample_dir(SAMPLES[data])))
        )
        return result_df.toArrow(), physical_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures: dict[tuple, Future] = {
        (case["name"], case["data"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    yield lambda name, data: futures.pop((name, data)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name in END_TO_END_JOBS]
)
@pytest.mark.parametrize("data", ["odd"])
def test_job_matches_reference_sql_with_nulls_and_duplicates(outcome, name, data):
    assert_tables_equal(
        outcome(name, data)[0], run_reference_sql(name, sample_dir(SAMPLES[data]))
    )


@pytest.mark.parametrize("name", END_TO_END_JOBS)
@pytest.mark.parametrize("data", ["empty"])
def test_job_accepts_empty_inputs(outcome, name, data):
    table, _ = outcome(name, data)
    assert table.num_rows == (12 if name == "full_refresh" else 0)
