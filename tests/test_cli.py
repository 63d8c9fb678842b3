import pyarrow.parquet as pq
import pytest

from reeltally.cli import main
from reeltally.jobs import JOBS
from reeltally.sources.line_archive import MOVIES_HEADER, RATINGS_HEADER
from reeltally.sources.schemas import RATING_FEED_SCHEMA
from reeltally.sources.silver import Silver
from tests.awkward_tables import make_arrival_time
from tests.support import create_arrow_table, list_data_files, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Build a fresh data lake and return a CLI runner that expands `@` to the test's temporary directory."""

    def run_command(command: str) -> int:
        return main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
        )

    (tmp_path / "movies.csv").write_text(f"{MOVIES_HEADER}\n1,One (1990),A")
    (tmp_path / "ratings.csv").write_text(f"{RATINGS_HEADER}\n1,1,2.0,5\n2,1,3.0,5")
    assert run_command("build --input @ --silver @silver --gold @gold") == 0
    return run_command


def test_all_jobs_are_listed_without_starting_spark(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_incremental_batch_is_merged_audited_and_published(run, tmp_path):
    (tmp_path / "new.csv").write_text(f"{RATINGS_HEADER}\n1,1,5.0,9")
    (tmp_path / "updates.csv").write_text(
        f"{MOVIES_HEADER},arrived_at\n1,One (1990),B,2025-01-01 10:00:00"
    )
    assert (
        run(
            "merge --silver @silver --format csv --ratings @new.csv --movie-updates @updates.csv"
        )
        == 0
    )
    assert run("audit --silver @silver") == 0
    assert run("publish --silver @silver --gold @gold") == 0
    assert collect_sorted_rows(pq.read_table(tmp_path / "gold/analyse_2")) == [
        ("B", 2, 4.0)
    ]


def test_audit_fails_on_duplicate_ratings(spark, run, tmp_path):
    valid_silver = Silver(spark, f"{tmp_path}/silver")
    Silver(spark, f"{tmp_path}/doubled").write(
        valid_silver.films(), valid_silver.votes().union(valid_silver.votes())
    )
    assert run("audit --silver @doubled") == 1


def test_job_runs_on_silver_and_writes_result(run, tmp_path):
    assert run("run silver_summary_counts --data @silver --out @counts") == 0
    assert collect_sorted_rows(pq.read_table(tmp_path / "counts")) == [(2, 1, 0)]


def test_table_writing_job_preserves_partitioning_in_output_directory(run, tmp_path):
    assert run("run silver_by_release_decade --data @silver --out @decades") == 0
    assert [file.parent.name for file in list_data_files(tmp_path / "decades")] == [
        "decade=1990"
    ]


def test_stream_bootstraps_from_silver(run, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        create_arrow_table([(3, 1, 4.0, 9, make_arrival_time(0))], RATING_FEED_SCHEMA),
        tmp_path / "landing/0.parquet",
    )
    assert (
        run(
            "stream genre-stats --ratings @landing --folder @live --silver @silver --batch-bytes 100000"
        )
        == 0
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "live/gold/analyse_2")) == [
        ("A", 3, 3.0)
    ]
