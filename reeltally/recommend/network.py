"""Metrics on the bipartite user-film rating graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, stack, when

from reeltally.functions.votes import mean_rating
from reeltally.operators.bipartite import run_alternating_updates
from reeltally.operators.cooccurrence import cooccurrence
from reeltally.operators.graphs import connected_components, propagate_labels
from reeltally.operators.ranking import top_k_per_group
from reeltally.operators.skew import join_dimension, with_group_aggregates
from reeltally.operators.totals import aggregate_votes
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_materialized_likes,
    load_materialized_ratings,
)
from reeltally.recommend.liked_together import LIKED_PAIRS_SQL
from reeltally.workspace import materialize

ITERATIONS = 10


def compute_debiased_scores(
    votes: DataFrame, iterations: int = ITERATIONS, damping: int = 5
) -> DataFrame:
    """Compute each film's rating adjusted for user bias.

    Film and user biases relative to the global mean are fitted alternately. `damping` is a pseudo-count of
    neutral votes that shrinks biases based on few ratings towards zero.
    """
    global_mean = lit(votes.agg(avg("rating")).first()[0]).cast("double")
    bias = F.sum(col("rating") - global_mean - col("value")) / (count("*") + damping)
    initial_biases = (
        votes.withColumn("value", lit(0.0)).groupBy("movie_id").agg(bias.alias("value"))
    )
    film_biases = run_alternating_updates(
        votes, initial_biases, bias, bias, iterations - 1
    )
    adjusted = film_biases.select(
        "movie_id", (global_mean + col("value")).alias("adjusted_rating")
    )
    unadjusted = aggregate_votes(votes, "movie_id").select(
        "movie_id", "votes", mean_rating().alias("mean_rating")
    )
    return unadjusted.join(adjusted, "movie_id")


def compute_pagerank(
    likes: DataFrame, iterations: int = ITERATIONS, reset_prob: float = 0.15
) -> DataFrame:
    """Compute PageRank for liked films, using a film -> user -> film random walk over the likes."""
    films = materialize(
        likes.groupBy("movie_id").agg(count("*").alias("likes")), "liked-films"
    )
    uniform_score = 1 / max(films.count(), 1)
    contributions = run_alternating_updates(
        likes,
        films.select("movie_id", (uniform_score / col("likes")).alias("value")),
        user_update=avg("value"),
        film_update=(reset_prob * uniform_score + (1 - reset_prob) * F.sum("value"))
        / count("*"),
        iterations=iterations,
    )
    return (
        films.join(contributions, "movie_id")
        .withColumn("score", col("value") * col("likes"))
        .drop("value")
    )


def find_connected_components(votes: DataFrame) -> DataFrame:
    """Return each rated film with the id and size of its connected component.

    Each user is contracted into an anchor, the smallest movie id they rated, so the graph contains only film nodes.
    """
    anchors = votes.groupBy("user_id").agg(F.min("movie_id").alias("other"))
    anchor_edges = join_dimension(
        votes.select("user_id", col("movie_id").alias("node")), anchors, ["user_id"]
    )
    edges = materialize(anchor_edges.groupBy("node", "other").count(), "edges")
    num_users = F.sum(when(col("node") == col("other"), col("count")))
    films = materialize(
        connected_components(
            edges.groupBy("node").agg(num_users.alias("users")), edges
        ),
        "components",
    )
    return with_group_aggregates(
        films.withColumnRenamed("node", "movie_id"),
        "label",
        component_id=F.min("movie_id"),
        component_movies=count("*"),
        component_users=F.sum("users"),
    ).drop("label", "users")


def detect_communities(
    likes: DataFrame, top_k: int = 10, min_common: int = 3, iterations: int = ITERATIONS
) -> DataFrame:
    """Detect film communities by label propagation on a mutual nearest-neighbour graph.

    Two films are linked when each is in the other's `top_k` by Jaccard similarity of the users who like them.
    """
    pairs = cooccurrence(likes, min_common)
    jaccard = col("common_users") / (
        col("users") + col("other_users") - col("common_users")
    )
    neighbours = top_k_per_group(
        pairs, ["movie_id"], [jaccard.desc(), "other_movie_id"], top_k
    )
    edge_key = least("movie_id", "other_movie_id").alias("low"), greatest(
        "movie_id", "other_movie_id"
    ).alias("high")
    mutual_pairs = neighbours.groupBy(*edge_key).count().filter(col("count") == 2)
    edges = mutual_pairs.select(
        stack(lit(2), "low", "high", "high", "low").alias("node", "other")
    )
    labelled = propagate_labels(edges, iterations).toDF(
        "movie_id", "links", "community_id"
    )
    return with_group_aggregates(labelled, "community_id", community_size=count("*"))


def debiased_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rated film after correcting for user rating bias."""
    return compute_debiased_scores(load_materialized_ratings(spark, data_dir, "rating"))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films by PageRank centrality in the graph of likes."""
    return compute_pagerank(load_materialized_likes(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components, which collaborative filtering cannot recommend across."""
    return find_connected_components(load_materialized_ratings(spark, data_dir))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films that are liked by the same users, regardless of genre labels."""
    return detect_communities(load_materialized_likes(spark, data_dir))


DEBIASING_STEPS_SQL = ",".join(f"""
    film_{step} AS MATERIALIZED (
        SELECT movie_id, sum(centred - value) / (count(*) + 5) AS value
        FROM centred_votes JOIN user_{step - 1} USING (user_id) GROUP BY movie_id
    ),
    user_{step} AS MATERIALIZED (
        SELECT user_id, sum(centred - value) / (count(*) + 5) AS value
        FROM centred_votes JOIN film_{step} USING (movie_id) GROUP BY user_id
    )""" for step in range(1, ITERATIONS + 1))

DEBIASED_MOVIE_SCORES_SQL = f"""{CLEAN_INPUTS_SQL},
centred_votes AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS centred FROM votes),
user_0 AS (SELECT DISTINCT user_id, 0 AS value FROM votes), {DEBIASING_STEPS_SQL}
SELECT movie_id, t.votes, mean_rating, (SELECT avg(rating) FROM votes) + value AS adjusted_rating
FROM movie_totals t JOIN film_{ITERATIONS} USING (movie_id)"""

WALK_STEPS_SQL = ",".join(f"""
    user_{step} AS MATERIALIZED (
        SELECT user_id, sum(score / f.likes) / count(*) AS share FROM likes JOIN film_{step - 1} f USING (movie_id)
        GROUP BY user_id
    ),
    film_{step} AS MATERIALIZED (
        SELECT movie_id, count(*) AS likes, 0.15 / count(*) OVER () + 0.85 * sum(share) AS score
        FROM likes JOIN user_{step} USING (user_id) GROUP BY movie_id
    )""" for step in range(1, ITERATIONS + 1))

MOVIE_WALK_RANK_SQL = f"""{CLEAN_INPUTS_SQL},
film_0 AS (SELECT movie_id, count(*) AS likes, 1 / count(*) OVER () AS score FROM likes GROUP BY movie_id),
{WALK_STEPS_SQL}
SELECT * FROM film_{ITERATIONS}"""

RATING_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS ({CLEAN_INPUTS_SQL} SELECT user_id, movie_id FROM votes),
labels (movie_id, component_id) USING KEY (movie_id) AS (
    SELECT DISTINCT movie_id, movie_id FROM links
    UNION ALL
    SELECT movie_id, min(offer)
    FROM (SELECT user_id, min(component_id) AS offer FROM labels JOIN links USING (movie_id) GROUP BY user_id)
    JOIN links USING (user_id) JOIN recurring.labels USING (movie_id) WHERE offer < component_id GROUP BY movie_id
),
sizes AS (
    SELECT component_id, count(DISTINCT movie_id) AS component_movies, count(DISTINCT user_id) AS component_users
    FROM labels JOIN links USING (movie_id) GROUP BY component_id
)
SELECT movie_id, component_id, component_movies, component_users FROM labels JOIN sizes USING (component_id)"""

LABEL_STEPS_SQL = ",".join(f"""
    labels_{step} AS MATERIALIZED (
        SELECT c.movie_id, label FROM circles c JOIN labels_{step - 1} l ON l.movie_id = c.other_movie_id
        GROUP BY c.movie_id, label QUALIFY row_number() OVER (PARTITION BY c.movie_id ORDER BY count(*) DESC, label) = 1
    )""" for step in range(1, ITERATIONS + 1))

MOVIE_COMMUNITIES_SQL = f"""{CLEAN_INPUTS_SQL}, {LIKED_PAIRS_SQL},
picks AS (
    SELECT movie_id, other_movie_id FROM liked_pairs WHERE users >= 3
    WINDOW best_first AS (PARTITION BY movie_id ORDER BY users / (likers + other_likers - users) DESC, other_movie_id)
    QUALIFY row_number() OVER best_first <= 10
),
mutual AS (FROM picks INTERSECT SELECT other_movie_id, movie_id FROM picks),
circles AS MATERIALIZED (FROM mutual UNION SELECT movie_id, movie_id FROM mutual),
labels_0 AS (SELECT DISTINCT movie_id, movie_id AS label FROM mutual), {LABEL_STEPS_SQL}
SELECT movie_id, count(*) AS links, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM mutual JOIN labels_{ITERATIONS} USING (movie_id) GROUP BY movie_id, label"""
