"""Test that streaming jobs produce correct results regardless of micro-batch boundaries and restarts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltally.functions.utc import DAY_S, HOUR_S
from reeltally.plans.inputs import load_clean_movies, load_clean_ratings
from reeltally.sources.csv_files import stream_csv
from reeltally.sources.line_archive import RATINGS_HEADER
from reeltally.sources.schemas import (
    MOVIE_UPDATES_SCHEMA,
    RATING_FEED_SCHEMA,
    RATINGS_SCHEMA,
    SILVER_MOVIES_SCHEMA,
)
from reeltally.sources.stored import StoredTable
from reeltally.sources.tables import read_raw, stream_parquet
from reeltally.streaming import change_log, event_time, ingest, listings, live_gold
from reeltally.streaming.replay import replay
from tests.awkward_tables import FEED_START_S, make_arrival_time
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    create_isolated_session,
    measure_task_totals,
)

REFERENCE_SQL_BY_JOB = {
    ingest.LiveRatings: ingest.STREAM_SILVER_RATINGS_SQL,
    live_gold.LiveGenreStats: live_gold.STREAM_GENRE_STATS_SQL,
    live_gold.LiveGenreRankings: live_gold.STREAM_TOP_MOVIES_PER_GENRE_SQL,
    event_time.HourlyActivity: event_time.STREAM_HOURLY_ACTIVITY_SQL,
    event_time.TrendingMovies: event_time.STREAM_TRENDING_MOVIES_SQL,
    event_time.LiveSessions: event_time.STREAM_RATING_SESSIONS_SQL,
    change_log.RatingChangeLog: change_log.STREAM_RATING_CHANGES_SQL,
    listings.ListingResponse: listings.STREAM_LISTING_RESPONSE_SQL,
}
FEW_PARTITIONS_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


class LandingZone:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, folder: Path, schema):
        folder.mkdir()
        self._folder, self._schema = folder, schema
        self.stream = stream_parquet(spark, str(folder), schema)

    def deliver(self, *rows):
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(rows, self._schema), self._folder / file_name)
        return self.stream


def make_rating_event(
    movie_id: int, offset_s: int, delay: float = 0, stars: float = 4.0
) -> tuple:
    return (
        1,
        movie_id,
        stars,
        FEED_START_S + offset_s,
        make_arrival_time(offset_s + delay),
    )


def delete_last_commit(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(job.checkpoint, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def session(spark):
    return create_isolated_session(spark, FEW_PARTITIONS_SETTINGS)


@pytest.fixture
def feed(session, tmp_path):
    return LandingZone(session, tmp_path / "feed", RATING_FEED_SCHEMA)


@pytest.fixture
def large_stock(session):
    """Return 1,000 movies and ten 3-star ratings per movie, with auto-broadcast disabled to simulate large tables."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    movies_df = create_df(
        session,
        [(movie, "Reel", "A" if movie < 2 else None, None) for movie in range(1_000)],
        SILVER_MOVIES_SCHEMA,
    )
    ratings_df = create_df(
        session,
        [
            (user, movie, 3.0, FEED_START_S)
            for user in range(10)
            for movie in range(1_000)
        ],
        RATINGS_SCHEMA,
    )
    return movies_df, ratings_df


@pytest.fixture(scope="module")
def replays_with_crashes(spark, awkward_dir, tmp_path_factory):
    """Run all jobs concurrently, processing each input batch twice, and return their futures by job class."""

    def replay_with_crashes(job_class, folder):
        session = create_isolated_session(
            spark,
            {
                **FEW_PARTITIONS_SETTINGS,
                "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            },
        )
        static_inputs = {
            live_gold.LiveGenreStats: [load_clean_movies(session, awkward_dir)],
            live_gold.LiveGenreRankings: [
                load_clean_movies(session, awkward_dir),
                load_clean_ratings(session, awkward_dir),
            ],
        }

        class CrashingJob(job_class):
            def start(self, *streams):
                super().start(*streams).awaitTermination()
                delete_last_commit(self)
                return super().start(*streams)

        tables = (
            ["movie_updates", "rating_feed"]
            if job_class is listings.ListingResponse
            else ["rating_feed"]
        )
        feeds = [read_raw(session, awkward_dir, table) for table in tables]
        return replay(
            CrashingJob(session, folder, *static_inputs.get(job_class, [])),
            feeds,
            deliveries=4,
        )

    with ThreadPoolExecutor(len(REFERENCE_SQL_BY_JOB)) as pool:
        return {
            job_class: pool.submit(
                replay_with_crashes, job_class, str(tmp_path_factory.mktemp("job"))
            )
            for job_class in REFERENCE_SQL_BY_JOB
        }


@pytest.mark.parametrize("kind", REFERENCE_SQL_BY_JOB)
def test_batch_replay_after_crash_does_not_lose_or_duplicate_rows(
    replays_with_crashes, awkward_dir, kind
):
    expected = run_sql(REFERENCE_SQL_BY_JOB[kind], awkward_dir)
    assert_same_rows(
        replays_with_crashes[kind].result().select(*expected.column_names), expected
    )


def test_csv_ingest_is_exactly_once_after_crash(session, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ingest.CsvIngest(session, f"{tmp_path}/job")
    stream = stream_csv(session, str(landing_dir), RATINGS_SCHEMA)
    (landing_dir / "first.csv").write_text(
        f"{RATINGS_HEADER}\n1,1,4,5\n1,1,4,5\n\n1,1,9,5"
    )
    job.catch_up(stream)
    delete_last_commit(job)
    (landing_dir / "second.csv").write_text(f"{RATINGS_HEADER}\n,1,4,5")
    for _ in range(2):
        job.catch_up(stream)
    stats_by_file = {
        Path(path).name: stats for path, *stats in collect_sorted_rows(job.result())
    }
    assert stats_by_file == {"first.csv": [2, 1, 4.0], "second.csv": [0, 1, None]}
    assert collect_sorted_rows(job.quarantine.read().select("reason")) == [
        ("missing_user",),
        ("out_of_range",),
    ]


def test_delayed_event_merges_two_sessions(session, feed, tmp_path):
    job = event_time.LiveSessions(session, f"{tmp_path}/job")
    job.catch_up(feed.deliver(make_rating_event(1, 0), make_rating_event(2, 3_600)))
    assert collect_sorted_rows(job.result().select("events")) == [(1,), (1,)]
    job.catch_up(
        feed.deliver(
            make_rating_event(3, 1_800, delay=DAY_S),
            make_rating_event(4, 1_900, delay=DAY_S + 1),
        )
    )
    job.catch_up(feed.deliver(make_rating_event(5, 9 * DAY_S)))
    assert collect_sorted_rows(job.result().select("events")) == [(1,), (3,)]
    job.sittings.compact()
    assert collect_sorted_rows(job.sittings.uncombined().select("events")) == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(
    "kind",
    [event_time.HourlyActivity, event_time.TrendingMovies, event_time.LiveSessions],
)
def test_no_events_are_lost_when_batches_arrive_in_reverse_order(
    session, feed, awkward_dir, tmp_path, kind
):
    events = pq.read_table(f"{awkward_dir}/rating_feed.parquet").sort_by(
        [("arrived_at", "descending")]
    )
    job = kind(session, f"{tmp_path}/job")
    batch_size = len(events) // 3 + 1
    for start in range(0, len(events), batch_size):
        job.catch_up(
            feed.deliver(
                *(row.values() for row in events.slice(start, batch_size).to_pylist())
            )
        )
    assert_same_rows(job.result(), run_sql(REFERENCE_SQL_BY_JOB[kind], awkward_dir))
    assert not Path(job.checkpoint, "state").exists()


@pytest.mark.parametrize(
    "kind",
    [live_gold.LiveGenreStats, change_log.RatingChangeLog, event_time.HourlyActivity],
)
def test_rows_read_per_batch_do_not_grow_with_history(session, feed, tmp_path, kind):
    static_inputs = (
        [create_df(session, [(1, "One", "A", None)], SILVER_MOVIES_SCHEMA)]
        if kind is live_gold.LiveGenreStats
        else []
    )
    job = kind(session, f"{tmp_path}/job", *static_inputs)
    rows_read = []
    for day, movie_ids in ((0, range(1_000)), (2, range(1_000, 10_000))):
        job.catch_up(
            feed.deliver(
                *(make_rating_event(movie, day * DAY_S) for movie in movie_ids)
            )
        )
        stream = feed.deliver(
            *(
                make_rating_event(movie, (day + 1) * DAY_S, stars=day + 1)
                for movie in range(50)
            )
        )
        rows_read.append(
            measure_task_totals(session, lambda: job.catch_up(stream))["rows_read"]
        )
    assert rows_read[1] <= 1.1 * rows_read[0] < 1_000


def test_future_dated_event_does_not_make_other_events_late(session, feed, tmp_path):
    job = event_time.TrendingMovies(session, f"{tmp_path}/job", min_events=1)
    job.catch_up(feed.deliver(make_rating_event(1, 400 * DAY_S, delay=-400 * DAY_S)))
    job.catch_up(feed.deliver(make_rating_event(2, HOUR_S)))
    assert collect_sorted_rows(job.result().groupBy("movie_id").count()) == [
        (1, 4),
        (2, 4),
    ]


def test_event_is_on_time_if_any_duplicate_is_on_time(session, feed, tmp_path):
    job = event_time.HourlyActivity(session, f"{tmp_path}/job")
    job.catch_up(
        feed.deliver(
            make_rating_event(1, 0, delay=2 * DAY_S),
            make_rating_event(2, 0, delay=2 * DAY_S),
        )
    )
    assert collect_sorted_rows(job.result().select("events", "late_events")) == [(0, 2)]
    job.catch_up(
        feed.deliver(
            make_rating_event(1, 0), make_rating_event(2, 0, delay=900 * DAY_S)
        )
    )
    assert collect_sorted_rows(job.result().select("events", "late_events")) == [(1, 1)]


def test_same_arrival_time_across_batches_produces_one_change(session, feed, tmp_path):
    job = change_log.RatingChangeLog(session, f"{tmp_path}/job")
    job.catch_up(
        feed.deliver(
            make_rating_event(1, 0, stars=1.0),
            make_rating_event(1, 10, delay=5, stars=2.0),
        )
    )
    job.catch_up(
        feed.deliver(
            make_rating_event(1, 15, stars=3.0), make_rating_event(1, 20, stars=3.0)
        )
    )
    assert collect_sorted_rows(job.result().select("old_rating", "new_rating")) == [
        (None, 1.0),
        (1.0, 3.0),
    ]


def test_listings_join_ratings_when_movie_updates_stream_lags(session, feed, tmp_path):
    job = listings.ListingResponse(session, f"{tmp_path}/job")
    updates = LandingZone(session, tmp_path / "u", MOVIE_UPDATES_SCHEMA)
    offsets_s = [-1, 0, DAY_S - 1, DAY_S, 30 * DAY_S]
    job.catch_up(
        updates.stream,
        feed.deliver(*(make_rating_event(1, offset_s) for offset_s in offsets_s)),
    )
    job.catch_up(
        updates.deliver(
            (1, "One", None, make_arrival_time(0)),
            (2, "Two", None, make_arrival_time(0)),
        ),
        feed.stream,
    )
    assert collect_sorted_rows(job.result().drop("listed_at")) == [
        (1, 2, 4.0),
        (2, 0, None),
    ]


def test_initial_ratings_can_be_updated_but_are_not_loaded_into_state_store(
    session, feed, tmp_path
):
    movies_df = create_df(
        session, [(movie, "Reel", "A", None) for movie in (1, 2)], SILVER_MOVIES_SCHEMA
    )
    ratings_df = create_df(
        session,
        [(user, movie, 3.0, FEED_START_S) for user in range(10) for movie in (1, 2)],
        RATINGS_SCHEMA,
    )
    job = live_gold.LiveGenreRankings(session, f"{tmp_path}/job", movies_df, ratings_df)
    job.catch_up(
        feed.deliver(
            make_rating_event(1, -5, stars=1.0), make_rating_event(2, 5, stars=1.0)
        )
    )
    job = live_gold.LiveGenreRankings(session, job.folder, movies_df)
    job.catch_up(
        feed.deliver(
            make_rating_event(1, 5, stars=5.0), make_rating_event(2, 9, stars=4.0)
        )
    )
    assert collect_sorted_rows(
        job.result().select("movie_id", "note_moyenne", "nombre_votes")
    ) == [(1, 3.2, 10), (2, 3.1, 10)]
    assert session.read.format("statestore").load(job.checkpoint).count() == 2


def test_batch_does_not_shuffle_movies_or_initial_ratings(
    session, feed, large_stock, tmp_path
):
    job = live_gold.LiveGenreRankings(session, f"{tmp_path}/job", *large_stock)
    job.take_stock()
    metrics = measure_task_totals(
        session, lambda: job.catch_up(feed.deliver(make_rating_event(1, 5)))
    )
    assert (
        metrics["rows_shuffled"] < 1_100
    ), "Only the batch, the totals per film and the chart should move."
    assert collect_sorted_rows(
        job.result().select("rang", "movie_id", "note_moyenne")
    ) == [(1, 1, 3.1), (2, 0, 3.0)]


def test_handles_empty_invalid_and_duplicate_batches_in_one_run(
    session, feed, large_stock, tmp_path
):
    invalid_rows = [
        (None, 1, 5.0, FEED_START_S, make_arrival_time(0)),
        make_rating_event(None, 9),
        make_rating_event(1, 9, stars=None),
    ]
    null_timestamp_rows = [
        (1, 0, 0.5, None, make_arrival_time(0)),
        (77, 0, 4.1, None, make_arrival_time(0)),
    ]
    for rows in (
        [],
        invalid_rows,
        null_timestamp_rows * 2,
        [make_rating_event(1, 5, stars=1.0)] * 2,
        null_timestamp_rows,
    ):
        feed.deliver(*rows)
    job = live_gold.LiveGenreRankings(session, f"{tmp_path}/job", *large_stock)
    job.catch_up(
        stream_parquet(
            session, f"{tmp_path}/feed", RATING_FEED_SCHEMA, maxFilesPerTrigger="1"
        )
    )
    assert collect_sorted_rows(
        job.result().select("movie_id", "note_moyenne", "nombre_votes")
    ) == [(0, 3.1, 11), (1, 2.8, 10)]


def test_job_resumes_from_unbucketed_movies_table(session, feed, large_stock, tmp_path):
    previous_job = live_gold.LiveGenreRankings(session, f"{tmp_path}/job", *large_stock)
    previous_job._films = StoredTable(
        session, f"{previous_job.folder}/films", SILVER_MOVIES_SCHEMA
    )
    previous_job.take_stock()
    job = live_gold.LiveGenreRankings(
        session, previous_job.folder, create_df(session, [], SILVER_MOVIES_SCHEMA)
    )
    job.catch_up(feed.deliver(make_rating_event(1, 5)))
    assert collect_sorted_rows(
        job.result().select("rang", "movie_id", "note_moyenne")
    ) == [(1, 1, 3.1), (2, 0, 3.0)]
