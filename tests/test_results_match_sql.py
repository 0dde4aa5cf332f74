"""Check that each job with a reference SQL query matches it on typical, edge-case and empty data."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from roadgauge import catalog
from roadgauge.sources.scratch import materialize
from tests.compare import assert_matches_sql, get_executed_plan

# Map each dataset to the session that reads it, so both broadcast and shuffle joins are covered.
SESSION_FIXTURE_BY_DATASET = {
    "small_dir": "spark",
    "awkward_dir": "shuffling_spark",
    "empty_dir": "spark",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def get_reference_sql(job: catalog.Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS = {name: job for name, job in catalog.jobs().items() if get_reference_sql(job)}


def assert_scalable(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check_write_plans() -> AbstractContextManager:
    """Check the plan of every write in the block, since a job's final plan only shows the scan."""
    original_init = DataFrameWriter.__init__

    def checked_init(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable(df)
        original_init(writer, df)

    return mock.patch.object(DataFrameWriter, "__init__", checked_init)


def compare(job: catalog.Job, spark, data_dir: str) -> None:
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)
    assert_scalable(result_df)


def test_detects_cross_join_in_materialized_table(spark):
    with check_write_plans(), pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run all selected comparisons concurrently, since a single one leaves most cores idle."""
    items = request.session.items
    selected_cases = [
        item.callspec.params for item in items if "comparisons" in item.fixturenames
    ]
    with check_write_plans(), ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                compare,
                JOBS[case["name"]],
                request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["folder"]]),
                request.getfixturevalue(case["folder"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", SESSION_FIXTURE_BY_DATASET)
def test_result_matches_sql(comparisons, name, folder):
    comparisons[name, folder].result()
