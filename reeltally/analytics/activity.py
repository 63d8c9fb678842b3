"""User activity over time: monthly metrics, cohort retention and sessionization."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_subtract,
    when,
)

from reeltally.functions.utc import has_valid_epoch, calendar_months_between, vote_month
from reeltally.functions.votes import VOTE_KEY, mean_rating
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.skew import find_heavy_keys
from reeltally.operators.totals import add_totals, aggregate_votes
from reeltally.plans.inputs import CLEAN_INPUTS_SQL, load_clean_ratings
from reeltally.plans.sizing import in_bounded_tasks

# Maximum inactivity gap within a session, in seconds (inclusive).
SESSION_GAP_S = 1_800
ACTIVE_USER_WINDOW_MONTHS = 12


def _aggregate_by_user_month(votes: DataFrame) -> DataFrame:
    """Aggregate votes by user and month. One row per month keeps downstream per-user window partitions bounded."""
    return aggregate_votes(
        votes.filter(has_valid_epoch()), "user_id", vote_month().alias("month_start")
    )


def compute_monthly_activity(votes: DataFrame) -> DataFrame:
    """Compute each month's vote count, mean rating, and exact counts of active, new and rolling 12-month users.

    Each active month counts a user for twelve months or until their next active month, whichever comes first.
    These spans do not overlap, so the rolling distinct count reduces to a sum.
    """
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    months_to_next = calendar_months_between(
        col("month_start"), lead("month_start").over(user_window)
    )
    spans = _aggregate_by_user_month(votes).withColumns(
        {
            "span": least(months_to_next, lit(ACTIVE_USER_WINDOW_MONTHS)),
            "is_new": row_number().over(user_window) == 1,
        }
    )
    spans = add_totals(
        spans,
        "month_start",
        "span",
        active_users=count("*"),
        new_users=count_if("is_new"),
    )

    monthly_metrics = ("votes", "rating_sum", "active_users", "new_users")
    monthly_totals = (
        spans.withColumn("ahead", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(add_months("month_start", col("ahead")).alias("month_start"))
        .agg(
            *(
                F.sum(when(col("ahead") == 0, col(name))).alias(name)
                for name in monthly_metrics
            ),
            F.sum("active_users").alias("users_12_months"),
        )
    )
    return monthly_totals.filter(col("votes").isNotNull()).select(
        "month_start",
        "votes",
        mean_rating().alias("mean_rating"),
        "active_users",
        "new_users",
        "users_12_months",
    )


def compute_cohort_retention(votes: DataFrame) -> DataFrame:
    """Compute monthly active users and retention per cohort, defined by the month of a user's first vote."""
    cohorts = _aggregate_by_user_month(votes).withColumn(
        "cohort_month", F.min("month_start").over(Window.partitionBy("user_id"))
    )
    cohort_activity = cohorts.groupBy("cohort_month", "month_start").agg(
        count("*").alias("active_users")
    )
    cohort_users = first("active_users").over(
        Window.partitionBy("cohort_month").orderBy("month_start")
    )
    return cohort_activity.select(
        "cohort_month",
        calendar_months_between(col("cohort_month"), col("month_start")).alias(
            "months_since"
        ),
        "active_users",
        cohort_users.alias("cohort_users"),
        (col("active_users") / cohort_users).alias("retention"),
    )


def sessionize_votes(votes: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Group each user's votes into sessions, numbered in time order. A gap over `gap_s` seconds starts a new one."""
    timestamped_votes = votes.filter(col("epoch_s").isNotNull())
    heavy_keys = find_heavy_keys(timestamped_votes, ["user_id"], VOTE_KEY)
    is_same_session = try_subtract("epoch_s", "previous_epoch_s") <= gap_s
    sessionized = (
        OrderedGroups.of(
            timestamped_votes.select("user_id", "epoch_s", "movie_id", "rating"),
            heavy_keys,
            ["epoch_s", "movie_id"],
        )
        .nearby(1, lambda window: {"previous_epoch_s": lag("epoch_s").over(window)})
        .running_sum(session_no=when(is_same_session, 0).otherwise(1))
    )
    totals = aggregate_votes(
        sessionized.rows,
        "user_id",
        "session_no",
        start=F.min("epoch_s"),
        end=F.max("epoch_s"),
    )
    return totals.select(
        "user_id",
        col("session_no").cast("int"),
        col("start").alias("start_epoch_s"),
        col("end").alias("end_epoch_s"),
        "votes",
        mean_rating().alias("mean_rating"),
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's votes, active users, new users and rolling 12-month active users."""
    return compute_monthly_activity(load_clean_ratings(spark, data_dir))


@in_bounded_tasks
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how many of each month's new users still vote in later months."""
    return compute_cohort_retention(load_clean_ratings(spark, data_dir))


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's votes into sessions separated by more than 30 minutes of inactivity."""
    return sessionize_votes(load_clean_ratings(spark, data_dir))


COHORT_VOTES_SQL = f"""{CLEAN_INPUTS_SQL},
cohort_votes AS (SELECT *, min(month_start) OVER (PARTITION BY user_id) AS cohort_month FROM dated_votes)"""

MONTHLY_ACTIVITY_SQL = f"""{COHORT_VOTES_SQL}
SELECT month_start, count(*) AS votes, avg(rating) AS mean_rating, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (cohort_month = month_start) AS new_users,
       (SELECT count(DISTINCT user_id) FROM dated_votes d
        WHERE d.month_start BETWEEN c.month_start - INTERVAL 11 MONTH AND c.month_start) AS users_12_months
FROM cohort_votes c GROUP BY month_start"""

COHORT_RETENTION_SQL = f"""{COHORT_VOTES_SQL},
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM cohort_votes GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM cohort_votes JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_users"""

# Sessionization query; expects a table named timed_ratings.
SESSIONS_SQL = """
SELECT user_id, session_no, min(epoch_s) AS start_epoch_s, max(epoch_s) AS end_epoch_s, count(*) AS votes,
       avg(rating) AS mean_rating
FROM (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY user_id ORDER BY epoch_s)::INTEGER AS session_no
    FROM (
        SELECT *, coalesce(epoch_s::HUGEINT - lag(epoch_s) OVER history > 1800, true) AS starts
        FROM timed_ratings WINDOW history AS (PARTITION BY user_id ORDER BY epoch_s)
    )
)
GROUP BY user_id, session_no"""

RATING_SESSIONS_SQL = f"{CLEAN_INPUTS_SQL}, timed_ratings AS (FROM votes WHERE epoch_s IS NOT NULL) {SESSIONS_SQL}"
