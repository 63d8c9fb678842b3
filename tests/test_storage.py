from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, raise_error, when
from pyspark.sql.types import LongType, StringType

from reeltally.jobs import run_job
from reeltally.session import default_settings, run_concurrently
from reeltally.sources import sinks
from reeltally.sources.batch_log import BatchLog
from reeltally.sources.filesystem import StoragePath
from reeltally.sources.incremental import (
    IncrementalTable,
    make_max_combiner,
    make_sum_combiner,
)
from reeltally.sources.schemas import build_schema
from reeltally.sources.sinks import write_partitioned, write_single_file, write_table
from reeltally.sources.tables import read_parquet
from reeltally.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    passing_scratch,
    create_scratch_folder,
    get_shared_folder,
)
from tests.support import (
    list_data_files,
    create_df,
    collect_sorted_rows,
    create_isolated_session,
)

COUNTS_SCHEMA = build_schema(key=StringType(), count=LongType())


def test_partition_column_round_trips_with_declared_type_and_position(spark, tmp_path):
    rows = [(None, 3), ("01", 1), ("1", 2)]
    write_partitioned(create_df(spark, rows, COUNTS_SCHEMA), str(tmp_path), "key")
    assert (
        collect_sorted_rows(read_parquet(spark, str(tmp_path), COUNTS_SCHEMA)) == rows
    )


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    for key in ("old", "new"):
        write_partitioned(
            create_df(session, [(key, 1)], COUNTS_SCHEMA), str(tmp_path), "key"
        )
    assert [file.parent.name for file in list_data_files(tmp_path)] == ["key=new"]


def test_partitioned_write_splits_only_large_partitions_across_tasks(spark, tmp_path):
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    )
    key = when(col("id") % 1_000 == 0, "rare").otherwise("usual")
    write_partitioned(
        session.range(200_000, numPartitions=8).withColumn("key", key),
        str(tmp_path),
        "key",
    )
    assert len(list_data_files(tmp_path / "key=rare")) == 1
    assert len(list_data_files(tmp_path / "key=usual")) == 8


def test_write_single_file_sorts_rows(spark, tmp_path):
    write_single_file(spark.range(50, numPartitions=8), str(tmp_path), [desc("id")])
    (file,) = list_data_files(tmp_path)
    assert pq.read_table(file)["id"].to_pylist() == list(range(49, -1, -1))


def test_single_file_stays_readable_until_replacement_is_complete(
    spark, tmp_path, monkeypatch
):
    write_single_file(spark.range(1), str(tmp_path), ["id"])
    with pytest.raises(Exception, match="stopped"):
        write_single_file(
            spark.range(2).filter(raise_error("stopped").isNull()),
            str(tmp_path),
            ["id"],
        )
    rows_before_swap = []

    def write_and_capture_visible_rows(df, path):
        write_table(df, path)
        rows_before_swap.extend(collect_sorted_rows(spark.read.parquet(str(tmp_path))))

    monkeypatch.setattr(sinks, "write_table", write_and_capture_visible_rows)
    write_single_file(spark.range(5, 7), str(tmp_path), ["id"])
    assert rows_before_swap == [(0,)] and collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == [(5,), (6,)]
    assert len(list_data_files(tmp_path)) == 1


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", COUNTS_SCHEMA)
    assert collect_sorted_rows(log.read()) == []
    for batch_id, row in [(0, ("a", 1)), (1, ("b", 2)), (1, ("b", 2))]:
        log.append(batch_id, create_df(spark, [row], COUNTS_SCHEMA))
    assert collect_sorted_rows(log.read()) == [("a", 1, 0), ("b", 2, 1)]


def test_compaction_preserves_incremental_table_contents(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), COUNTS_SCHEMA, make_max_combiner("key"), max_folders=3
    )
    assert table.last_batch() is None and collect_sorted_rows(table.read()) == []
    for batch_id in [0, 1, 2, 3, 3, 4]:
        table.commit(
            batch_id,
            create_df(
                spark, [("a", batch_id), (f"b{batch_id % 2}", -batch_id)], COUNTS_SCHEMA
            ),
        )
    assert collect_sorted_rows(table.read()) == [("a", 4), ("b0", 0), ("b1", -1)]
    assert collect_sorted_rows(table.read(before=2)) == [
        ("a", 1),
        ("b0", 0),
        ("b1", -1),
    ]
    assert len(table.superseded()) == 3
    assert not any(
        folder in file
        for folder in table.superseded()
        for file in table.read().inputFiles()
    )


def test_compaction_bounds_storage_without_rewriting_large_batch(spark, tmp_path):
    def open_table():
        return IncrementalTable(
            spark, str(tmp_path), COUNTS_SCHEMA, make_sum_combiner("key"), max_folders=3
        )

    previous_run = open_table()
    current_run = open_table()
    folder_counts = []
    previous_run.commit(
        0, spark.range(20_000).selectExpr("string(id) AS key", "1L AS count")
    )
    previous_run.commit(1, create_df(spark, [("0", 1)], COUNTS_SCHEMA))
    existing_files = list_data_files(tmp_path)
    for batch_id in range(2, 12):
        current_run.commit(batch_id, create_df(spark, [("0", 1)], COUNTS_SCHEMA))
        folder_counts.append(len(list(tmp_path.iterdir())))
    assert collect_sorted_rows(current_run.read().filter("count > 1")) == [("0", 12)]
    assert max(folder_counts) <= 6 and all(file.exists() for file in existing_files)
    assert any(
        existing_files[0].name in file for file in current_run.read().inputFiles()
    )


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), COUNTS_SCHEMA, make_max_combiner("key")
    )
    table.commit(0, create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    write_table(
        create_df(spark, [("a", 99)], COUNTS_SCHEMA),
        f"{tmp_path}/0000000001-0000000001",
    )
    assert table.last_batch() == 0 and collect_sorted_rows(table.read()) == [("a", 1)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(Path(get_shared_folder(spark)).name in file for file in files)


def test_scratch_cleanup_removes_only_folders_created_in_scope(spark):
    before_dir = create_scratch_folder(spark, "earlier")
    with passing_scratch():
        scoped_dir = create_scratch_folder(spark, "passing")
    after_dir = create_scratch_folder(spark, "later")
    assert [
        StoragePath(spark, folder).exists()
        for folder in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_completed_job_leaves_only_its_result_in_shared_folder(spark, tiny_dir):
    existing_paths = set(Path(get_shared_folder(spark)).iterdir())
    result_df = run_job("genre_recommendations", spark, tiny_dir)
    assert (
        result_df.count() > 0
        and len(set(Path(get_shared_folder(spark)).iterdir()) - existing_paths) == 1
    )


def test_shared_folder_setting_is_required_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_user_config_and_revert_on_exit(spark):
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1m"}
    )
    config_keys = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    with default_settings(session, dict.fromkeys(config_keys, "2m")):
        assert [session.conf.get(key) for key in config_keys] == ["1m", "2m"]
    assert [session.conf.get(key, None) for key in config_keys] == ["1m", None]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
