"""Test recomputation after executor loss for operators that persist, index and unpersist intermediate results."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from reeltally.llm import jobs
from tests.support import assert_same_rows, create_isolated_session
from tests.test_lost_executors import simulate_executor_loss

REPORTS = [jobs.language_model_scores, jobs.repeated_passages, jobs.simhash_groups]
EXECUTOR_LOSSES = 15


@pytest.fixture(scope="module")
def results(spark, tiny_dir):
    def run_report(report, shuffle_partitions):
        settings = {
            "spark.sql.shuffle.partitions": shuffle_partitions,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        return report(create_isolated_session(spark, settings), tiny_dir).toArrow()

    with ThreadPoolExecutor(len(REPORTS)) as pool:
        executor_loss_futures = {
            report: pool.submit(run_report, report, "5") for report in REPORTS
        }
        for _ in range(EXECUTOR_LOSSES):
            if wait(executor_loss_futures.values(), timeout=0.4).not_done:
                simulate_executor_loss(spark)
        return {
            report: (
                executor_loss_futures[report],
                pool.submit(run_report, report, "2"),
            )
            for report in REPORTS
        }


@pytest.mark.parametrize("report", REPORTS)
def test_report_is_unaffected_by_executor_loss_and_partition_count(results, report):
    assert_same_rows(*(future.result() for future in results[report]))
