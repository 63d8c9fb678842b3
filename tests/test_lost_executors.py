"""Check that jobs that count, number rows, cache or iterate return the same results after executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import SparkSession

from reeltally.jobs import JOBS, get_reference_sql
from tests.support import (
    FORCE_SKEW_HANDLING_SETTINGS,
    assert_same_rows,
    run_sql,
    create_isolated_session,
)

JOB_NAMES = [
    "bronze_to_silver",
    "silver_to_gold",
    "weighted_movie_ranking",
    "movie_running_mean",
    "movie_walk_rank",
]
EXECUTOR_LOSSES = 25


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks to simulate losing a local session's only executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    settings = {
        **FORCE_SKEW_HANDLING_SETTINGS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def run_job(name):
        return JOBS[name](
            create_isolated_session(spark, settings), awkward_dir
        ).toArrow()

    with ThreadPoolExecutor(len(JOB_NAMES)) as pool:
        futures = {name: pool.submit(run_job, name) for name in JOB_NAMES}
        for _ in range(EXECUTOR_LOSSES):
            if wait(futures.values(), timeout=0.4).not_done:
                simulate_executor_loss(spark)
    return futures


@pytest.mark.parametrize("name", JOB_NAMES)
def test_executor_loss_does_not_change_results(results, awkward_dir, name):
    assert_same_rows(
        results[name].result(), run_sql(get_reference_sql(JOBS[name]), awkward_dir)
    )
