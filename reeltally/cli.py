"""Build, update and analyse a data lake of film ratings on Spark."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import JOBS, accepts_output_dir
from reeltally.plans.gold import Gold
from reeltally.plans.medallion import run_medallion
from reeltally.plans.upserts import merge_movie_updates, merge_ratings
from reeltally.quality.audit import audit
from reeltally.session import build_session
from reeltally.sources import schemas
from reeltally.sources.csv_files import read_csv, stream_csv
from reeltally.sources.silver import Silver
from reeltally.sources.sinks import write_table
from reeltally.sources.tables import read_parquet, stream_parquet
from reeltally.streaming.change_log import RatingChangeLog
from reeltally.streaming.event_time import HourlyActivity, LiveSessions, TrendingMovies
from reeltally.streaming.ingest import CsvIngest, LiveRatings
from reeltally.streaming.job import StreamJob
from reeltally.streaming.listings import ListingResponse
from reeltally.streaming.live_gold import LiveGenreRankings, LiveGenreStats
from reeltally.workspace import passing_scratch

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "csv-ingest": CsvIngest,
    "votes": LiveRatings,
    "genre-stats": LiveGenreStats,
    "genre-charts": LiveGenreRankings,
    "hourly-activity": HourlyActivity,
    "trending": TrendingMovies,
    "sessions": LiveSessions,
    "changes": RatingChangeLog,
    "listing-response": ListingResponse,
}
_SILVER_BOOTSTRAPPED_JOBS = (LiveGenreStats, LiveGenreRankings)
_PREVIEW_ROWS = 30


class AuditError(Exception):
    """Raised when the Silver layer fails a blocking data quality check."""


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver and Gold from CSV exports."""
    _show(run_medallion(spark, args.input, args.silver, args.gold, args.run_id).results)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of ratings or catalogue updates into Silver."""
    silver = Silver(spark, args.silver)
    read = read_csv if args.format == "csv" else read_parquet
    if args.ratings:
        merge_ratings(silver, read(spark, args.ratings, schemas.RATINGS_SCHEMA))
    if args.movie_updates:
        merge_movie_updates(
            silver, read(spark, args.movie_updates, schemas.MOVIE_UPDATES_SCHEMA)
        )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three Gold tables from the current Silver data."""
    gold = Gold(spark, args.gold)
    gold.publish(Silver(spark, args.silver))
    _show(gold.overview())


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Run data quality checks on Silver and fail on any blocking violation."""
    findings = audit(Silver(spark, args.silver)).collect()
    for finding in findings:
        print(f"{finding.table_name:8} {finding.check_name:20} {finding.failed_rows}")
    if any(finding.blocking and finding.failed_rows for finding in findings):
        raise AuditError(f"{args.silver} is not fit to publish from.")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the jobs shown by `list`."""
    job = JOBS[args.job]
    if accepts_output_dir(job):
        _show(job(spark, args.data, args.out))
    elif args.out:
        write_table(job(spark, args.data), args.out)
    else:
        _show(job(spark, args.data))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming files, resuming from its checkpoint."""
    job_class = STREAM_JOBS[args.job]
    if job_class in _SILVER_BOOTSTRAPPED_JOBS:
        silver = Silver(spark, args.silver)
        job = job_class(spark, args.folder, silver.films(), silver.votes())
    else:
        job = job_class(spark, args.folder)
    job.start(
        *_read_landing_streams(spark, job_class, args), every=args.every
    ).awaitTermination()
    _show(job.result())


def _read_landing_streams(
    spark: SparkSession, job_class: type[StreamJob], args: Namespace
) -> list[DataFrame]:
    read_options = (
        {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    )
    if job_class is CsvIngest:
        return [stream_csv(spark, args.ratings, schemas.RATINGS_SCHEMA, **read_options)]
    ratings = stream_parquet(
        spark, args.ratings, schemas.RATING_FEED_SCHEMA, **read_options
    )
    if job_class is ListingResponse:
        return [
            stream_parquet(
                spark, args.movie_updates, schemas.MOVIE_UPDATES_SCHEMA, **read_options
            ),
            ratings,
        ]
    return [ratings]


def _show(result: DataFrame) -> None:
    result.show(_PREVIEW_ROWS, truncate=60)


def _get_docstring_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name all jobs and say what each is for.")

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None], **paths: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for option, help_text in paths.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=help_text
            )
        return subparser

    silver_help = "the Silver layer"
    gold_help = "the Gold layer"
    build = add_command(
        "build",
        _build,
        input="CSV files named movies* and ratings*",
        silver=silver_help,
        gold=gold_help,
    )
    build.add_argument(
        "--run-id",
        help="start a stopped run again under its id to skip the tables it finished",
    )

    merge = add_command("merge", _merge, silver=silver_help)
    merge.add_argument(
        "--ratings", metavar="PATH", help="rows of user_id, movie_id, rating, epoch_s"
    )
    merge.add_argument(
        "--movie-updates",
        metavar="PATH",
        help="rows of movie_id, title, genres, arrived_at",
    )
    merge.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    add_command("publish", _publish, silver=silver_help, gold=gold_help)
    add_command("audit", _audit, silver=silver_help)

    run = add_command("run", _run, data="raw Parquet tables, or a Silver layer")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--out",
        metavar="FOLDER",
        help="replaced by what the job stores, or else by its result",
    )

    stream_commands = add_command("stream", _stream).add_subparsers(
        dest="job", required=True
    )
    for name, job_class in STREAM_JOBS.items():
        _add_stream_options(
            stream_commands.add_parser(name, help=_get_docstring_summary(job_class)),
            job_class,
        )
    return parser


def _add_stream_options(
    parser: argparse.ArgumentParser, job_class: type[StreamJob]
) -> None:
    parser.add_argument(
        "--ratings", required=True, metavar="FOLDER", help="where rating files land"
    )
    parser.add_argument(
        "--folder", required=True, help="the job's checkpoint and results"
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="cut a backlog into batches of about this size"
    )
    if job_class in _SILVER_BOOTSTRAPPED_JOBS:
        parser.add_argument(
            "--silver",
            required=True,
            metavar="FOLDER",
            help="the films and votes to start from",
        )
    if job_class is ListingResponse:
        parser.add_argument(
            "--movie-updates",
            required=True,
            metavar="FOLDER",
            help="where catalogue files land",
        )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the CLI and return the exit code, creating a Spark session if `spark` is not provided."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {_get_docstring_summary(job)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("reeltally")
    log.setLevel(logging.INFO)
    settings = {"spark.log.level": "WARN"} | dict(
        setting.split("=", 1) for setting in args.conf
    )
    try:
        with passing_scratch():
            args.action(
                spark or build_session(f"reeltally {args.command}", settings), args
            )
    except AuditError as error:
        log.error("%s", error)
        return 1
    return 0
