"""Column expressions for rating rows with the columns `user_id`, `movie_id`, `rating` and `epoch_s`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, try_divide, when

VOTE_KEY = ["user_id", "movie_id"]

# The valid rating range, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0


def is_valid_rating() -> Column:
    """Check that the row has both ids and a rating in range. Never returns null; NaN is out of range."""
    has_fields = (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").isNotNull()
    )
    return has_fields & col("rating").between(MIN_RATING, MAX_RATING)


def rating_rejection_reason() -> Column:
    """Return the first `is_valid_rating` check that the row fails, or null if it is valid."""
    return (
        when(col("user_id").isNull(), "missing_user")
        .when(col("movie_id").isNull(), "missing_movie")
        .when(col("rating").isNull(), "missing_rating")
        .when(~is_valid_rating(), "out_of_range")
    )


def is_like() -> Column:
    return col("rating") >= LIKE_THRESHOLD


def vote_precedence(rating: str = "rating", seconds: str = "epoch_s") -> Column:
    """Build the sort key for deduplicating by user and film. Its maximum is the latest row, then the lowest rating.

    Null timestamps sort as oldest. In a `groupBy`, `latest_rating` selects the same rating faster.
    """
    return struct(col(seconds).alias("epoch_s"), (-col(rating)).alias("negated_rating"))


def extract_rating(precedence_value: Column) -> Column:
    """Extract the rating from a `vote_precedence` struct."""
    return -precedence_value["negated_rating"]


def mean_rating() -> Column:
    """Compute the mean from the aggregated `rating_sum` and `votes` columns, or null if there are no votes."""
    return try_divide("rating_sum", "votes")


def rounded_mean() -> Column:
    """Round `mean_rating` half-up to two decimals.

    Floating-point error is rounded off first, so a mean of exactly 3.005 gives 3.01 regardless of summation order.
    """
    return F.round(F.round(mean_rating(), 12), 2)


def clip_rating(rating: Column) -> Column:
    """Clip `rating` to the valid range."""
    return least(greatest(rating, lit(MIN_RATING)), lit(MAX_RATING))
