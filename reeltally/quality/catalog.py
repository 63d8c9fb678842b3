"""Catalogue checks for missing and duplicate entries that cause votes to be dropped or misattributed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    first,
    struct,
    when,
)

from reeltally.functions.films import normalise_text, is_valid_film
from reeltally.functions.votes import mean_rating
from reeltally.operators.cleaning import clean_votes
from reeltally.operators.skew import join_dimension
from reeltally.operators.totals import (
    add_totals,
    get_all_film_totals,
    explode_distinct_genres,
    aggregate_votes,
)
from reeltally.plans.gold import CHART_MIN_VOTES, GROUP_RANKING_MIN_VOTES
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_clean_movies,
    load_clean_ratings,
    load_materialized_ratings,
)
from reeltally.sources.tables import read_raw
from reeltally.workspace import materialize


def find_orphan_movie_ids(movies: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the rated movie ids that have no valid row in the raw `movies` catalogue, with the `cause`."""
    catalog_ids = movies.groupBy("movie_id").agg(
        bool_or(is_valid_film()).alias("has_title")
    )
    cause = when(col("has_title").isNull(), "not_listed").when(
        ~col("has_title"), "invalid_title"
    )
    vote_totals = aggregate_votes(votes, "movie_id").join(
        catalog_ids, "movie_id", "left"
    )
    classified = vote_totals.select(
        "movie_id", cause.alias("cause"), "votes", mean_rating().alias("mean_rating")
    )
    return classified.filter(col("cause").isNotNull())


def compute_genre_coverage(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Count the films in each genre: in total, unrated, and meeting each ranking's vote threshold."""
    return (
        explode_distinct_genres(get_all_film_totals(films, votes))
        .groupBy("genre")
        .agg(
            count("*").alias("films"),
            count_if(col("votes") == 0).alias("unrated"),
            *(
                count_if(col("votes") >= min_votes).alias(f"with_{min_votes}_votes")
                for min_votes in (GROUP_RANKING_MIN_VOTES, CHART_MIN_VOTES)
            ),
        )
    )


def find_duplicate_titles(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Return films with duplicate titles, ignoring case and spacing, and each group's canonical (most voted) id."""
    titles = get_all_film_totals(films, votes).select(
        "movie_id", "title", "votes", normalise_text("title").alias("match")
    )
    titles = materialize(titles.filter(col("match") != ""), "titles")
    title_groups = titles.groupBy("match").agg(
        count("*").alias("members"),
        F.sum("votes").alias("group_votes"),
        F.min(struct(-col("votes"), "movie_id"))["movie_id"].alias("main_movie_id"),
    )
    duplicates = join_dimension(
        titles, title_groups.filter(col("members") > 1), ["match"]
    )
    return duplicates.select(
        "movie_id", "title", "votes", "group_votes", "main_movie_id"
    )


def compute_merged_title_stats(duplicates: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute rating statistics per `find_duplicate_titles` group after remapping its votes to the canonical id.

    A user who rated several ids in a group keeps one vote, chosen by the standard deduplication rule.
    """
    duplicates = materialize(duplicates, "shared-titles")
    mapped_votes = join_dimension(
        votes, duplicates.select("movie_id", "main_movie_id"), ["movie_id"]
    )
    merged = aggregate_votes(
        clean_votes(mapped_votes.withColumn("movie_id", col("main_movie_id"))),
        "movie_id",
    )
    original_totals = duplicates.select(
        "movie_id", "title", col("votes").alias("own_votes"), "group_votes"
    )
    return merged.join(original_totals, "movie_id").select(
        "movie_id",
        "title",
        "own_votes",
        "votes",
        (col("group_votes") - col("votes")).alias("doubled_votes"),
        mean_rating().alias("mean_rating"),
    )


def find_genre_label_variants(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Return genre labels that differ only in case or spacing, with the spelling used by the most films."""
    genre_totals = add_totals(
        explode_distinct_genres(get_all_film_totals(films, votes)),
        "genre",
        films=count("*"),
    )
    genre_window = Window.partitionBy(normalise_text("genre"))
    return (
        genre_totals.withColumn("spellings", count("*").over(genre_window))
        .withColumn(
            "main_genre",
            first("genre").over(genre_window.orderBy(desc("films"), "genre")),
        )
        .filter(col("spellings") > 1)
        .select("genre", "films", "votes", "main_genre")
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated movie ids missing from the cleaned catalogue, whose votes are excluded from analysis."""
    return find_orphan_movie_ids(
        read_raw(spark, data_dir, "movies"), load_clean_ratings(spark, data_dir)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many films in each genre have enough votes to be ranked."""
    return compute_genre_coverage(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films whose votes are split across several ids, and identify the canonical id."""
    return find_duplicate_titles(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def merged_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vote count and mean rating that each duplicated film would have if its ids were merged."""
    votes = load_materialized_ratings(spark, data_dir, "rating", "epoch_s")
    return compute_merged_title_stats(
        find_duplicate_titles(load_clean_movies(spark, data_dir), votes), votes
    )


def genre_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genres whose statistics are split across several spellings, and identify the canonical spelling."""
    return find_genre_label_variants(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


ORPHAN_RATINGS_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT movie_id,
       CASE WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'invalid_title' ELSE 'not_listed' END AS cause,
       votes, mean_rating
FROM movie_totals ANTI JOIN films USING (movie_id)"""

CATALOG_COVERAGE_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT genre, count(*) AS films, count(*) - count(votes) AS unrated,
       count(*) FILTER (votes >= 10) AS with_10_votes, count(*) FILTER (votes >= 50) AS with_50_votes
FROM film_genres LEFT JOIN movie_totals USING (movie_id) GROUP BY genre"""

DUPLICATE_TITLES_SQL = f"""{CLEAN_INPUTS_SQL},
titled AS (
    SELECT movie_id, title, coalesce(votes, 0) AS votes,
           trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS plain
    FROM films LEFT JOIN movie_totals USING (movie_id)
)
SELECT movie_id, title, votes, sum(votes) OVER (PARTITION BY plain)::BIGINT AS group_votes,
       first_value(movie_id) OVER (PARTITION BY plain ORDER BY votes DESC, movie_id) AS main_movie_id
FROM titled WHERE plain <> '' QUALIFY count(*) OVER (PARTITION BY plain) > 1"""

MERGED_TITLE_RATINGS_SQL = f"""{CLEAN_INPUTS_SQL},
shared AS ({DUPLICATE_TITLES_SQL}),
merged AS (
    SELECT main_movie_id AS movie_id, rating FROM votes JOIN shared USING (movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, main_movie_id ORDER BY epoch_s DESC NULLS LAST, rating) = 1
)
SELECT movie_id, title, s.votes AS own_votes, count(*) AS votes, group_votes - count(*) AS doubled_votes,
       avg(rating) AS mean_rating
FROM merged JOIN shared s USING (movie_id) GROUP BY movie_id, title, s.votes, group_votes"""

GENRE_LABEL_VARIANTS_SQL = f"""{CLEAN_INPUTS_SQL},
labels AS (
    SELECT genre, count(*) AS films, coalesce(sum(votes), 0)::BIGINT AS votes,
           trim(regexp_replace(lower(genre), ' +', ' ', 'g'), ' ') AS plain
    FROM film_genres LEFT JOIN movie_totals USING (movie_id) GROUP BY genre
)
SELECT genre, films, votes, first_value(genre) OVER (PARTITION BY plain ORDER BY films DESC, genre) AS main_genre
FROM labels QUALIFY count(*) OVER (PARTITION BY plain) > 1"""
