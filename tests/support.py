"""Helpers for building test tables, running reference SQL, and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.operators.skew import HEAVY_KEY_ROWS_SETTING
from reeltally.sources.schemas import RAW_TABLE_SCHEMAS

FORCE_SKEW_HANDLING_SETTINGS = {
    HEAVY_KEY_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a separate session so that `settings` do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all raw tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in RAW_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in RAW_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in ascending order, nulls first, with timestamps as epoch microseconds."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: [_sort_key(value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_task_totals(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run `action` and sum its task metrics: `rows_read`, `rows_shuffled`, `rows_written` and `bytes_shuffled`.

    `bytes_shuffled` is the size of the shuffle files written. No other Spark jobs may run concurrently.
    """
    totals = Counter()
    for stage in _run_and_get_stages(spark, action):
        totals.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
        totals.update(
            rows_written=stage.outputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
    return totals


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run `action` and return the maximum shuffle rows read or written by any task. Assumes no concurrent jobs."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _run_and_get_stages(spark, action):
        if max(stage.shuffleReadRecords(), stage.shuffleWriteRecords()) > max_rows:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            for metrics in (
                tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
            ):
                max_rows = max(
                    max_rows,
                    metrics.shuffleReadMetrics().recordsRead(),
                    metrics.shuffleWriteMetrics().recordsWritten(),
                )
    return max_rows


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    status_store = sc._jsc.sc().statusStore()

    def run_marker_stage() -> int:
        sc.setJobGroup(group_id := uuid.uuid4().hex, "Marks a place among the stages")
        spark.range(1, numPartitions=1).collect()
        sc._jsc.clearJobGroup()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            sc.statusTracker()
            .getJobInfo(sc.statusTracker().getJobIdsForGroup(group_id)[0])
            .stageIds[0]
        )

    start_marker_id = run_marker_stage()
    _ = action()
    end_marker_id = run_marker_stage()

    # In a long session, the status store evicts skipped stages first (they ran no tasks), then the rest, oldest first.
    get_stage_info = sc.statusTracker().getStageInfo
    assert get_stage_info(
        start_marker_id
    ), "Stages that ran have been forgotten, so the totals would be too low."
    return list(
        map(
            status_store.lastStageAttempt,
            filter(get_stage_info, range(start_marker_id + 1, end_marker_id)),
        )
    )


def list_data_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*.parquet"))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
