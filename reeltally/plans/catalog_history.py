"""Film catalogue version history (SCD Type 2) and point-in-time lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lead, lit, struct

from reeltally.functions.votes import is_valid_rating
from reeltally.operators.cleaning import clean_listings
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.skew import find_heavy_keys
from reeltally.plans.inputs import VALID_FILM_SQL, VALID_RATING_SQL
from reeltally.sources.stored import overwrite_and_reload
from reeltally.sources.tables import read_raw
from reeltally.workspace import create_scratch_folder


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the initial films (with a null `arrived_at`) and their updates."""
    movies = read_raw(spark, data_dir, "movies")
    updates = read_raw(spark, data_dir, "movie_updates")
    return clean_listings(movies.unionByName(updates, allowMissingColumns=True))


def build_version_history(listings: DataFrame) -> DataFrame:
    """Return the `listings` that changed a film's title or genres, each with a version number and validity period."""
    heavy_keys = find_heavy_keys(
        listings, ["movie_id"], unique=["movie_id", "arrived_at"]
    )
    tracked_fields = struct("title", "genres")
    with_previous = OrderedGroups.of(listings, heavy_keys, ["arrived_at"]).nearby(
        1, lambda w: {"before": lag(tracked_fields).over(w)}
    )
    changed = with_previous.rows.filter(~tracked_fields.eqNullSafe(col("before"))).drop(
        "before"
    )
    versions = (
        OrderedGroups.of(changed, heavy_keys, ["arrived_at"])
        .nearby(1, lambda w: {"valid_to": lead("arrived_at").over(w)})
        .running_sum(version=lit(1))
    )
    return versions.rows.select(
        "movie_id",
        col("version").cast("int"),
        "title",
        "genres",
        col("arrived_at").alias("valid_from"),
        "valid_to",
    )


def with_listing_as_of(
    events: DataFrame, listings: DataFrame, position: Column | None = None
) -> DataFrame:
    """As-of join `events` to `listings`, adding the film's title and genres at each event's `arrived_at`.

    Both tables are unioned into one timeline per film, and the latest listing is forward-filled. The work is
    linear, whereas a range join would compare every event with every version of its film. The optional `position`
    (an event's row index in its file) lets many events with the same timestamp be split evenly across tasks.
    """
    listing_structs = listings.select(
        "movie_id",
        "arrived_at",
        struct("arrived_at", "title", "genres").alias("listing"),
    )
    indexed_events = events.withColumn(
        "position", lit(0) if position is None else position
    )
    timeline = OrderedGroups.of(
        indexed_events.unionByName(listing_structs, allowMissingColumns=True),
        find_heavy_keys(
            events.select("movie_id").union(listings.select("movie_id")), ["movie_id"]
        ),
        ["arrived_at", col("listing").isNull(), "position"],
    )
    forward_filled = timeline.earlier_max(current=col("listing")).rows
    return forward_filled.filter(col("listing").isNull()).select(
        *events.columns, "current.title", "current.genres"
    )


def movie_version_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every version of each film's title and genres, and return the stored history."""
    return overwrite_and_reload(
        build_version_history(load_listings(spark, data_dir)),
        out or create_scratch_folder(spark, "history"),
    )


def feed_with_catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid row of the rating feed with its film's title and genres as of the row's arrival time."""
    feed = read_raw(spark, data_dir, "rating_feed").filter(is_valid_rating())
    return with_listing_as_of(
        feed.drop("epoch_s"), load_listings(spark, data_dir), col("_metadata.row_index")
    )


LISTINGS_SQL = f"""
listings AS (
    SELECT * FROM (FROM movies UNION ALL BY NAME FROM movie_updates) WHERE {VALID_FILM_SQL}
    QUALIFY row_number() OVER (PARTITION BY movie_id, arrived_at ORDER BY title, genres NULLS LAST) = 1
),
latest_listings AS (
    SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY arrived_at DESC NULLS LAST) = 1
)"""

MOVIE_VERSION_HISTORY_SQL = f"""
WITH {LISTINGS_SQL},
changed AS (
    SELECT * FROM listings WINDOW w AS (PARTITION BY movie_id ORDER BY arrived_at NULLS FIRST)
    QUALIFY title IS DISTINCT FROM lag(title) OVER w OR genres IS DISTINCT FROM lag(genres) OVER w
)
SELECT movie_id, (row_number() OVER v)::INTEGER AS version, title, genres, arrived_at AS valid_from,
       lead(arrived_at) OVER v AS valid_to
FROM changed WINDOW v AS (PARTITION BY movie_id ORDER BY arrived_at NULLS FIRST)"""

FEED_WITH_CATALOG_AS_OF_SQL = f"""
SELECT f.user_id, f.movie_id, f.rating, f.arrived_at, h.title, h.genres
FROM (FROM rating_feed WHERE {VALID_RATING_SQL}) f LEFT JOIN ({MOVIE_VERSION_HISTORY_SQL}) h
ON f.movie_id = h.movie_id AND coalesce(h.valid_from <= f.arrived_at, true)
   AND coalesce(f.arrived_at < h.valid_to, true)"""
