"""Rankings that supplement the published charts: over time, by decade, and across the full catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from reeltally.functions.films import release_decade
from reeltally.functions.latest import latest_rating
from reeltally.functions.utc import has_valid_epoch, vote_date, vote_month
from reeltally.functions.votes import (
    VOTE_KEY,
    is_valid_rating,
    mean_rating,
    rounded_mean,
)
from reeltally.operators.ranking import (
    score_desc,
    number_rows,
    top_k_overall,
    top_k_per_group,
)
from reeltally.operators.totals import get_rated_film_totals, aggregate_votes
from reeltally.plans.gold import (
    CHART_MIN_VOTES,
    CHART_SIZE,
    GROUP_RANKING_MIN_VOTES,
    GROUP_CHART_SIZE,
    exact_mean_sort_order,
    rounded_mean_sort_order,
)
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    CLEAN_INPUTS_WITH_FEED_SQL,
    ROUNDED_MEAN_SQL,
    load_clean_movies,
    load_clean_ratings,
)
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.sources.tables import read_raw
from reeltally.workspace import materialize


def compute_rank_changes(
    films: DataFrame, ratings: DataFrame, new_ratings: DataFrame
) -> DataFrame:
    """Compare the overall ranking before and after adding the raw `new_ratings` to the raw `ratings`.

    A single pass selects the latest rating per user and film, both with and without the new rows.
    """
    all_ratings = ratings.withColumn("is_old", lit(True)).unionByName(
        new_ratings, allowMissingColumns=True
    )
    votes = (
        all_ratings.filter(is_valid_rating())
        .groupBy(*VOTE_KEY)
        .agg(
            latest_rating("if(is_old, rating, NULL)").alias("old"),
            latest_rating().alias("new"),
        )
    )
    totals = votes.groupBy("movie_id").agg(
        *(
            struct(
                count(snapshot).alias("votes"), F.sum(snapshot).alias("rating_sum")
            ).alias(snapshot)
            for snapshot in ("old", "new")
        )
    )
    candidates = films.select("movie_id", "title").join(
        totals.filter(col("new.votes") >= CHART_MIN_VOTES), "movie_id"
    )
    candidates = materialize(candidates, "contenders")

    def rank_snapshot(snapshot: str) -> DataFrame:
        eligible = candidates.select("movie_id", "title", f"{snapshot}.*").filter(
            col("votes") >= CHART_MIN_VOTES
        )
        return top_k_overall(
            eligible, rounded_mean_sort_order(), CHART_SIZE, f"{snapshot}_place"
        ).drop("votes", "rating_sum")

    old_rank = col("old_place")
    new_rank = col("new_place")
    movement = (
        when(old_rank.isNull(), "entered")
        .when(new_rank.isNull(), "left")
        .when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
    )
    joined_ranks = rank_snapshot("old").join(
        rank_snapshot("new"), ["movie_id", "title"], "full"
    )
    return joined_ranks.withColumn("movement", movement.otherwise("same"))


def rank_by_bayesian_average(
    films: DataFrame, votes: DataFrame, prior_votes: int = CHART_MIN_VOTES
) -> DataFrame:
    """Rank all rated films by Bayesian average, using the overall mean as a prior with weight `prior_votes`."""
    film_totals = materialize(
        get_rated_film_totals(films.select("movie_id", "title"), votes), "rated-films"
    )
    overall_mean = film_totals.select(F.sum("rating_sum") / F.sum("votes")).scalar()
    score = (col("rating_sum") + prior_votes * overall_mean) / (
        col("votes") + prior_votes
    )
    scored = film_totals.select("movie_id", "title", "votes", score.alias("score"))
    return number_rows(
        scored, [score_desc("score"), desc("votes"), "movie_id"], "place"
    ).rows


def rank_films_by_decade(
    films: DataFrame,
    votes: DataFrame,
    top_k: int = GROUP_CHART_SIZE,
    min_votes: int = GROUP_RANKING_MIN_VOTES,
) -> DataFrame:
    """Return the top-rated films per release decade, excluding films with no release year."""
    dated_films = films.filter(col("annee_sortie").isNotNull()).withColumn(
        "decade", release_decade()
    )
    candidates = get_rated_film_totals(dated_films, votes).filter(
        col("votes") >= min_votes
    )
    return top_k_per_group(
        candidates, ["decade"], exact_mean_sort_order(), top_k
    ).select(
        "decade",
        "place",
        "movie_id",
        "title",
        "votes",
        mean_rating().alias("mean_rating"),
    )


def build_year_end_charts(
    films: DataFrame,
    votes: DataFrame,
    top_k: int = CHART_SIZE,
    min_votes: int = CHART_MIN_VOTES,
) -> DataFrame:
    """Build the overall ranking as of the end of each year that has votes.

    All years are computed in one pass by forward-filling each film's running totals until its next year with votes.
    """
    yearly_totals = aggregate_votes(
        votes.filter(has_valid_epoch()), "movie_id", F.year(vote_date()).alias("year")
    )
    yearly_totals = materialize(yearly_totals, "yearly-totals")
    chart_years = yearly_totals.select(collect_set("year")).scalar()

    film_window = Window.partitionBy("movie_id").orderBy("year")
    cumulative_window = film_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = yearly_totals.withColumns(
        {
            "votes": F.sum("votes").over(cumulative_window),
            "rating_sum": F.sum("rating_sum").over(cumulative_window),
            "next_year": lead("year", default=10_000).over(film_window),
        }
    )
    eligible = (
        running_totals.filter(col("votes") >= min_votes)
        .join(films, "movie_id")
        .withColumn("years", chart_years)
    )
    effective_years = F.filter(
        "years", lambda year: (year >= col("year")) & (year < col("next_year"))
    )
    candidates = eligible.select(
        explode(effective_years).alias("chart_year"),
        "movie_id",
        "title",
        "votes",
        "rating_sum",
    )
    return top_k_per_group(
        candidates, ["chart_year"], rounded_mean_sort_order(), top_k
    ).select(
        "chart_year",
        "place",
        "movie_id",
        "title",
        "votes",
        rounded_mean().alias("mean_rating"),
    )


def find_trending_films(
    films: DataFrame, votes: DataFrame, top_k: int = 10
) -> DataFrame:
    """Return each month's films with the largest month-over-month increase in vote count."""
    monthly_totals = aggregate_votes(
        votes.filter(has_valid_epoch()), "movie_id", vote_month().alias("month_start")
    )
    film_window = Window.partitionBy("movie_id").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(film_window) == add_months(
        "month_start", -1
    )
    previous_votes = when(
        is_consecutive_month, lag("votes").over(film_window)
    ).otherwise(0)
    growth = col("votes") - col("previous_votes")
    candidates = (
        monthly_totals.withColumn("previous_votes", previous_votes)
        .filter(growth > 0)
        .join(films, "movie_id")
    )
    return top_k_per_group(
        candidates, ["month_start"], [growth.desc(), desc("votes"), "movie_id"], top_k
    ).select("month_start", "place", "movie_id", "title", "votes", "previous_votes")


def chart_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 20 before and after applying the rating feed: entries, exits and rank changes."""
    ratings = read_raw(spark, data_dir, "ratings")
    feed = read_raw(spark, data_dir, "rating_feed")
    return compute_rank_changes(load_clean_movies(spark, data_dir), ratings, feed)


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every rated film, shrinking scores toward the overall mean instead of requiring a minimum vote count."""
    return rank_by_bayesian_average(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def top_movies_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five best-rated films of each release decade."""
    return rank_films_by_decade(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def year_end_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 20 for the end of every year."""
    return build_year_end_charts(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


@in_bounded_tasks
def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's ten films with the largest gain in votes."""
    return find_trending_films(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


CHART_SQL = """
SELECT movie_id, title, row_number() OVER (ORDER BY rounded_mean DESC, votes DESC, movie_id)::INTEGER AS place
FROM films JOIN movie_totals USING (movie_id) WHERE votes >= 50 QUALIFY place <= 20"""

CHART_MOVEMENTS_SQL = f"""
WITH o AS ({CLEAN_INPUTS_SQL} {CHART_SQL}), n AS ({CLEAN_INPUTS_WITH_FEED_SQL} {CHART_SQL})
SELECT movie_id, title, o.place AS old_place, n.place AS new_place,
       CASE WHEN o.place IS NULL THEN 'entered' WHEN n.place IS NULL THEN 'left' WHEN n.place < o.place THEN 'up'
            WHEN n.place > o.place THEN 'down' ELSE 'same' END AS movement
FROM o FULL JOIN n USING (movie_id, title)"""

WEIGHTED_MOVIE_RANKING_SQL = f"""{CLEAN_INPUTS_SQL},
scored AS (
    SELECT movie_id, title, votes,
           (rating_sum + 50 * (sum(rating_sum) OVER () / sum(votes) OVER ())) / (votes + 50) AS score
    FROM films JOIN movie_totals USING (movie_id)
)
SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, votes DESC, movie_id) AS place FROM scored"""

TOP_MOVIES_PER_DECADE_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT annee_sortie // 10 * 10 AS decade,
       row_number() OVER (PARTITION BY decade ORDER BY mean_rating DESC, votes DESC, movie_id)::INTEGER AS place,
       movie_id, title, votes, mean_rating
FROM films JOIN movie_totals USING (movie_id) WHERE votes >= 10 AND annee_sortie IS NOT NULL QUALIFY place <= 5"""

YEAR_END_CHARTS_SQL = f"""{CLEAN_INPUTS_SQL},
standings AS (
    SELECT chart_year, movie_id, title, count(*) AS votes, {ROUNDED_MEAN_SQL} AS mean_rating
    FROM dated_votes JOIN films USING (movie_id)
    JOIN (SELECT DISTINCT vote_year AS chart_year FROM dated_votes) ON vote_year <= chart_year
    GROUP BY chart_year, movie_id, title HAVING count(*) >= 50
)
SELECT chart_year,
       row_number() OVER (PARTITION BY chart_year ORDER BY mean_rating DESC, votes DESC, movie_id)::INTEGER AS place,
       movie_id, title, votes, mean_rating
FROM standings QUALIFY place <= 20"""

TRENDING_MOVIES_SQL = f"""{CLEAN_INPUTS_SQL},
monthly AS (
    SELECT month_start, movie_id, title, count(*) AS votes FROM dated_votes JOIN films USING (movie_id) GROUP BY ALL
),
compared AS (
    SELECT m.*, coalesce(p.votes, 0) AS previous_votes
    FROM monthly m LEFT JOIN monthly p ON m.movie_id = p.movie_id AND m.month_start = p.month_start + INTERVAL 1 MONTH
)
SELECT month_start, (row_number() OVER risers)::INTEGER AS place, movie_id, title, votes, previous_votes
FROM compared WHERE votes > previous_votes
WINDOW risers AS (PARTITION BY month_start ORDER BY votes - previous_votes DESC, votes DESC, movie_id)
QUALIFY place <= 10"""
