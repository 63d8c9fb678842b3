"""Statistics by genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    year,
)

from reeltally.functions.films import distinct_genres, release_decade
from reeltally.functions.utc import has_valid_epoch, vote_date
from reeltally.functions.votes import mean_rating
from reeltally.operators.audiences import count_distinct_users
from reeltally.operators.ranking import number_rows
from reeltally.operators.skew import join_dimension
from reeltally.operators.totals import (
    add_totals,
    get_all_film_totals,
    explode_distinct_genres,
    explode_raw_genres,
    get_rated_film_totals,
    aggregate_votes,
)
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_clean_movies,
    load_clean_ratings,
    load_materialized_ratings,
)
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.workspace import materialize

# Maps each histogram column name to its rating value, in half-star increments.
STAR_COLUMNS = {f"stars_{tenths:02d}": tenths / 10 for tenths in range(5, 51, 5)}


def _explode_genres_with_overall(df: DataFrame) -> DataFrame:
    """Explode to one row per genre, plus a null-`genre` row so that overall totals count each input row once."""
    overall = array(lit(None).cast("string"))
    return df.withColumn("genre", explode_outer(concat(distinct_genres(), overall)))


def build_rating_histogram(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Count votes per genre at each half-star rating. Ratings between those values are counted in `off_step`."""
    film_totals = aggregate_votes(
        votes,
        "movie_id",
        **{
            name: count_if(col("rating") == stars)
            for name, stars in STAR_COLUMNS.items()
        },
    )
    film_genres = explode_distinct_genres(films.join(film_totals, "movie_id"))
    genre_totals = add_totals(
        film_genres, "genre", **{name: F.sum(name) for name in STAR_COLUMNS}
    )
    off_step = col("votes") - sum(col(name) for name in STAR_COLUMNS)
    return genre_totals.select(
        "genre", *STAR_COLUMNS, off_step.alias("off_step"), "votes"
    )


def aggregate_by_genre_and_decade(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute votes, exact distinct users and mean rating per genre and decade, per genre, per decade and overall."""
    by_genre = col("genre").isNotNull()
    by_decade = col("by_decade")
    level = (
        when(by_genre & by_decade, "genre_decade")
        .when(by_genre, "genre")
        .when(by_decade, "decade")
    )
    decade = when(by_decade, release_decade())
    group_key = struct(
        by_decade,
        decade.alias("decade"),
        "genre",
        level.otherwise("all").alias("level"),
    )
    film_groups = (
        _explode_genres_with_overall(get_rated_film_totals(films, votes))
        .withColumn("by_decade", explode(lit([True, False])))
        .select("movie_id", "votes", "rating_sum", group_key.alias("group"))
    )
    film_groups = materialize(film_groups, "group-members")
    group_totals = number_rows(
        add_totals(film_groups, "group"), ["group"], "group_no"
    ).rows
    user_counts = count_distinct_users(
        votes,
        join_dimension(
            film_groups, group_totals.select("group", "group_no"), ["group"]
        ),
    )
    return group_totals.join(user_counts, "group_no").select(
        "group.level",
        "group.genre",
        "group.decade",
        "votes",
        "users",
        mean_rating().alias("mean_rating"),
    )


def compute_yearly_trend(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute vote count, mean rating, share of the year's votes and prior-year vote count per genre and year."""
    film_totals = aggregate_votes(
        votes.filter(has_valid_epoch()),
        "movie_id",
        year(vote_date()).alias("vote_year"),
    )
    totals = add_totals(
        _explode_genres_with_overall(film_totals.join(films, "movie_id")),
        "genre",
        "vote_year",
    )
    year_votes = F.sum(when(col("genre").isNull(), col("votes"))).over(
        Window.partitionBy("vote_year")
    )
    prior_year_window = (
        Window.partitionBy("genre").orderBy("vote_year").rangeBetween(-1, -1)
    )
    return totals.select(
        "genre",
        "vote_year",
        "votes",
        mean_rating().alias("mean_rating"),
        (col("votes") / year_votes).alias("share"),
        coalesce(F.sum("votes").over(prior_year_window), lit(0)).alias(
            "previous_votes"
        ),
    ).filter(col("genre").isNotNull())


def compute_genre_pair_stats(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute film count, vote count, mean rating and `lift` for each pair of co-occurring genres.

    Films are pre-aggregated by distinct genre combination, so the number of generated pairs depends on the genre
    vocabulary rather than the size of the catalogue.
    """
    film_totals = get_all_film_totals(films.filter(col("genres").isNotNull()), votes)
    combinations = add_totals(
        film_totals, sort_array(distinct_genres()).alias("labels"), films=count("*")
    )
    combinations = materialize(combinations, "genre-combinations")
    exploded = combinations.select("*", posexplode("labels").alias("index", "genre_a"))
    genre_b = explode(F.slice("labels", col("index") + 2, size("labels")))
    pairs = add_totals(
        exploded.withColumn("genre_b", genre_b),
        "genre_a",
        "genre_b",
        films=F.sum("films"),
    )

    genre_counts = exploded.groupBy("genre_a").agg(
        F.sum("films").cast("double").alias("films_a")
    )
    pair_counts = pairs.join(genre_counts, "genre_a").join(
        genre_counts.toDF("genre_b", "films_b"), "genre_b"
    )
    film_count = combinations.select(F.sum("films").cast("double")).scalar()
    lift = col("films") * film_count / (col("films_a") * col("films_b"))
    return pair_counts.select(
        "genre_a",
        "genre_b",
        "films",
        "votes",
        mean_rating().alias("mean_rating"),
        lift.alias("lift"),
    )


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the genres column into one row per film and genre."""
    return explode_raw_genres(load_clean_movies(spark, data_dir)).select(
        "movie_id", "title", "annee_sortie", "genre"
    )


def genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate vote counts by genre and star rating."""
    return build_rating_histogram(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


@in_bounded_tasks
def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate votes and distinct users by genre and release decade, with subtotals that count each vote once."""
    return aggregate_by_genre_and_decade(
        load_clean_movies(spark, data_dir),
        load_materialized_ratings(spark, data_dir, "rating"),
    )


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's vote count, vote share and mean rating by year."""
    return compute_yearly_trend(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which genres co-occur more often than expected by chance, and how those films are rated."""
    return compute_genre_pair_stats(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


MOVIE_GENRE_ROWS_SQL = (
    f"{CLEAN_INPUTS_SQL} SELECT movie_id, title, annee_sortie, genre FROM film_pieces"
)

GENRE_RATING_HISTOGRAM_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT genre, {", ".join(f"count(*) FILTER (rating = {stars}) AS {name}" for name, stars in STAR_COLUMNS.items())},
       count(*) FILTER (rating * 2 <> floor(rating * 2)) AS off_step, count(*) AS votes
FROM votes JOIN film_genres USING (movie_id) GROUP BY genre"""

GENRE_DECADE_TOTALS_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT if(grouping(decade) = 0, 'genre_decade', 'genre') AS level, genre, decade, count(*) AS votes,
       count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM votes JOIN (SELECT *, annee_sortie // 10 * 10 AS decade FROM film_genres) USING (movie_id)
GROUP BY genre, ROLLUP (decade)
UNION ALL
SELECT if(grouping(decade) = 0, 'decade', 'all'), NULL, decade, count(*), count(DISTINCT user_id), avg(rating)
FROM votes JOIN (SELECT *, annee_sortie // 10 * 10 AS decade FROM films) USING (movie_id)
GROUP BY ROLLUP (decade) HAVING count(*) > 0"""

GENRE_YEAR_TREND_SQL = f"""{CLEAN_INPUTS_SQL},
cells AS (
    SELECT genre, vote_year, count(*) AS votes, avg(rating) AS mean_rating
    FROM dated_votes JOIN film_genres USING (movie_id) GROUP BY ALL
),
years AS (SELECT vote_year, count(*) AS year_votes FROM dated_votes JOIN films USING (movie_id) GROUP BY ALL)
SELECT c.*, c.votes / year_votes AS share, coalesce(p.votes, 0) AS previous_votes
FROM cells c JOIN years USING (vote_year) LEFT JOIN cells p ON p.genre = c.genre AND p.vote_year = c.vote_year - 1"""

GENRE_PAIR_STATS_SQL = f"""{CLEAN_INPUTS_SQL},
sized AS (SELECT movie_id, genre, count(*) OVER (PARTITION BY genre) AS n FROM film_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS films, coalesce(sum(t.votes), 0)::BIGINT AS votes,
       sum(rating_sum) / sum(t.votes) AS mean_rating, count(*) * (SELECT count(genres) FROM films) / (a.n * b.n) AS lift
FROM sized a JOIN sized b USING (movie_id) LEFT JOIN movie_totals t USING (movie_id)
WHERE a.genre < b.genre GROUP BY a.genre, b.genre, a.n, b.n"""
