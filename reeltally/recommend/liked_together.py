"""Association rules and frequent itemsets of any size for films that are liked together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from reeltally.functions.votes import VOTE_KEY
from reeltally.operators.cooccurrence import cooccurrence
from reeltally.operators.skew import join_dimension
from reeltally.plans.inputs import CLEAN_INPUTS_SQL, load_materialized_likes
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.workspace import materialize


def mine_association_rules(
    likes: DataFrame, min_users: int = 10, min_confidence: float = 0.2
) -> DataFrame:
    """Return association rules `movie_id` -> `other_movie_id`, with their support, confidence and lift."""
    confidence = col("common_users") / col("users")
    lift = (
        confidence
        * likes.select(count_distinct("user_id")).scalar()
        / col("other_users")
    )
    rules = cooccurrence(likes, min_users).filter(confidence >= min_confidence)
    return rules.select(
        "movie_id",
        "other_movie_id",
        col("common_users").alias("users"),
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def mine_frequent_itemsets(
    likes: DataFrame, min_users: int = 10, support_divisor: int = 2_000
) -> DataFrame:
    """Return all frequent itemsets of two or more films.

    An itemset must be liked by at least `min_users` users and at least 1 / `support_divisor` of all users in `likes`.

    Itemsets grow by one film per pass. Each user is represented only by projections: a frequent prefix (`stem`)
    that they like and their remaining films that could extend it (`rest`). Unlike FP-growth, this never collects
    all of a film's users in one task, and it scales to long user histories.
    """
    min_support = max(
        min_users,
        math.ceil(likes.select("user_id").distinct().count() / support_divisor),
    )
    is_rarer_first = array("users", "movie_id") < array("other_users", "other_movie_id")
    pairs = cooccurrence(likes, min_support).filter(is_rarer_first)
    itemsets = pairs.select(array("movie_id"), "other_movie_id", "common_users").toDF(
        "stem", "added", "users"
    )
    all_itemsets = itemsets = materialize(itemsets, "frequent-sets")
    projections = _build_initial_projections(likes, itemsets)
    while not itemsets.isEmpty():
        projections = materialize(
            _extend_projections(itemsets, projections), "set-holders"
        )
        candidates = projections.select("stem", explode("rest").alias("added"))
        support_counts = candidates.groupBy("stem", "added").agg(
            count("*").alias("users")
        )
        itemsets = materialize(
            support_counts.filter(col("users") >= min_support), "frequent-sets"
        )
        all_itemsets = all_itemsets.unionByName(itemsets)

    items = sort_array(array_append("stem", col("added")))
    return all_itemsets.select(
        array_join(items.cast("array<string>"), ",").alias("movie_ids"),
        size(items).alias("set_size"),
        "users",
    )


def _build_initial_projections(likes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Project each like of a frequent pair's prefix film onto the extensions that the same user also likes.

    No step is keyed by user alone. The less frequent film is a pair's prefix, so popular films have few extensions.
    """
    extensions = pairs.select(col("stem")[0].alias("movie_id"), "added")
    candidates = join_dimension(likes.select(*VOTE_KEY), extensions, ["movie_id"])
    matched = candidates.join(
        likes.select("user_id", col("movie_id").alias("added")),
        ["user_id", "added"],
        "semi",
    )
    projections = (
        matched.groupBy(*VOTE_KEY)
        .agg(collect_list("added").alias("rest"))
        .filter(size("rest") > 1)
    )
    return projections.select(array("movie_id").alias("stem"), "rest")


def _extend_projections(
    itemsets: DataFrame, prefix_projections: DataFrame
) -> DataFrame:
    """Derive the projections of `itemsets` from the projections of their prefixes.

    A prefix's extensions are sorted by ascending support and each keeps only those after it, so no itemset is
    generated twice.
    """
    items_by_support = sort_array(collect_list(struct("users", "added")))["added"]
    extensions = (
        itemsets.groupBy("stem")
        .agg(items_by_support.alias("options"))
        .filter(size("options") > 1)
    )
    suffix = F.slice("rest", col("index") + 2, size("rest"))
    return (
        join_dimension(prefix_projections, extensions, ["stem"])
        .select("stem", array_intersect("options", "rest").alias("rest"))
        .select("*", posexplode_outer("rest").alias("index", "added"))
        .filter(col("index") < size("rest") - 1)
        .select(array_append("stem", col("added")).alias("stem"), suffix.alias("rest"))
    )


@in_bounded_tasks
def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find association rules of the form "users who like film A also like film B"."""
    return mine_association_rules(load_materialized_likes(spark, data_dir))


def frequent_liked_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of liked films, as candidates for collections."""
    return mine_frequent_itemsets(load_materialized_likes(spark, data_dir))


LIKED_PAIRS_SQL = """
counted_likes AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS likers FROM likes),
liked_pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, a.likers, b.likers AS other_likers, count(*) AS users
    FROM counted_likes a JOIN counted_likes b USING (user_id) WHERE a.movie_id <> b.movie_id GROUP BY ALL
)"""

LIKED_TOGETHER_RULES_SQL = f"""{CLEAN_INPUTS_SQL}, {LIKED_PAIRS_SQL}
SELECT movie_id, other_movie_id, users, users / likers AS confidence,
       confidence * (SELECT count(DISTINCT user_id) FROM likes) / other_likers AS lift
FROM liked_pairs WHERE users >= 10 AND users / likers >= 0.2"""

FREQUENT_LIKED_SETS_SQL = f"""
WITH RECURSIVE liked AS ({CLEAN_INPUTS_SQL} SELECT * FROM likes),
holders AS (
    SELECT DISTINCT user_id, []::BIGINT[] AS members, 0::BIGINT AS users FROM liked
    UNION ALL
    SELECT user_id, list_append(members, movie_id), count(*) OVER (PARTITION BY members, movie_id) AS common
    FROM holders JOIN liked USING (user_id) WHERE coalesce(movie_id > members[-1], true)
    QUALIFY common >= (SELECT greatest(10, ceil(count(DISTINCT user_id) / 2000)) FROM liked)
)
SELECT DISTINCT array_to_string(members, ',') AS movie_ids, len(members)::INTEGER AS set_size, users
FROM holders WHERE len(members) >= 2"""
