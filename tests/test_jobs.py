"""Run every job on every test dataset and compare the result with its reference SQL, if it has any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from reeltally.jobs import JOBS, get_reference_sql
from tests.support import (
    FORCE_SKEW_HANDLING_SETTINGS,
    assert_same_rows,
    run_sql,
    create_isolated_session,
)

# Maps each scenario to its dataset fixture and session settings. The settings must not affect any result.
SCENARIOS = {
    "sample": ("tiny_dir", {"spark.sql.shuffle.partitions": "3"}),
    "awkward": (
        "awkward_dir",
        {
            **FORCE_SKEW_HANDLING_SETTINGS,
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    ),
    "empty": ("empty_dir", {"spark.sql.shuffle.partitions": "1"}),
}


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, because a single small job leaves most cores idle."""

    def run_job(name: str, data_dir: str, settings: dict[str, str]) -> pa.Table:
        return JOBS[name](create_isolated_session(spark, settings), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        fixture_name, settings = SCENARIOS[case["scenario"]]
        futures[case["name"], case["scenario"]] = pool.submit(
            run_job, case["name"], request.getfixturevalue(fixture_name), settings
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job(request, results, scenario, name):
    actual = results[name, scenario].result()
    sql = get_reference_sql(JOBS[name])
    if sql:
        expected = run_sql(sql, request.getfixturevalue(SCENARIOS[scenario][0]))
        assert_same_rows(actual, expected)
        assert [dtype.id for dtype in actual.schema.types] == [
            dtype.id for dtype in expected.schema.types
        ]
    if scenario == "awkward":
        assert (
            actual.num_rows > 0
        ), "The awkward tables should give every job something to find."


def test_documented_job_list_is_up_to_date():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert [
        name
        for name, job in JOBS.items()
        if f"| `{name}` | {job.__doc__} |" not in jobs_doc
    ] == []
