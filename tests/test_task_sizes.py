"""Test that jobs partition ratings by input size, even when the session is configured for a single task."""

import random

import pyarrow.parquet as pq
import pytest
from reeltally.plans import sizing
from reeltally.session import changed_settings
from reeltally.sources.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.support import create_arrow_table, create_isolated_session

NUM_RATINGS = 12_000
NUM_FILES = 6
SINGLE_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("sizes")
    rng = random.Random(1)
    movies = [
        (movie, f"Reel ({1960 + movie // 3})", "ABC"[movie % 3]) for movie in range(150)
    ]
    pq.write_table(create_arrow_table(movies, MOVIES_SCHEMA), folder / "movies.parquet")
    (folder / "ratings.parquet").mkdir()
    pairs = [
        divmod(pair_index, 150)
        for pair_index in rng.sample(range(150 * 150), NUM_RATINGS)
    ]
    for file_index in range(NUM_FILES):
        ratings = [
            (*pair, rng.randrange(1, 11) / 2, rng.randrange(10**7))
            for pair in pairs[file_index::NUM_FILES]
        ]
        pq.write_table(
            create_arrow_table(ratings, RATINGS_SCHEMA),
            folder / f"ratings.parquet/{file_index}.parquet",
        )
    return str(folder)


def test_limit_task_size_preserves_stricter_session_settings(spark, data_dir):
    user_settings = {
        "spark.sql.shuffle.partitions": "900",
        "spark.sql.files.maxPartitionBytes": "2KB",
    }
    session = create_isolated_session(spark, user_settings)
    with sizing.limit_task_size(session, data_dir):
        assert [session.conf.get(key) for key in user_settings] == ["900", "2048"]


def test_overlapping_overrides_restore_setting_regardless_of_exit_order(spark):
    session = create_isolated_session(spark, SINGLE_TASK_SETTINGS)
    config_key = "spark.sql.shuffle.partitions"
    first_override = changed_settings(session, {config_key: "2"})
    first_override.__enter__()
    with changed_settings(session, {config_key: "3"}):
        first_override.__exit__(None, None, None)
        assert session.conf.get(config_key) == "3"
    assert session.conf.get(config_key) == "1"
