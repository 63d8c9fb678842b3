"""The aggregate used to deduplicate ratings: keep the latest, breaking ties by lowest rating.

The straightforward approach, `max` over a struct, makes Spark sort all rows on both sides of the shuffle. A numeric
`max` uses hash aggregation instead and takes about 60% of the time. Each row's timestamp and rating are therefore
encoded as one integer sort key that increases with the timestamp and decreases with the rating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Larger than any rating difference, so the timestamp always takes precedence in the sort key.
_TIMESTAMP_MULTIPLIER = 8

# At quarter-star precision the key fits in 64 bits, for timestamps within this many seconds of the Unix epoch.
_COARSE_RATING_SCALE = 4
_COARSE_SECONDS_LIMIT = 2**57

# The rare remaining rows need a slower 38-digit key. This factor scales any double in the rating range to an integer.
_FINE_RATING_SCALE = 2**53
_NULL_TIMESTAMP_SENTINEL = -(2**63) - 1


def latest_rating(rating: str = "rating", seconds: str = "epoch_s") -> Column:
    """Return the `rating` with the greatest `seconds`, treating null as oldest. Both arguments are SQL expressions.

    Ratings must be within the valid range or null. Rows with a null rating are ignored.
    """
    is_quarter_star = f"({rating}) * {_COARSE_RATING_SCALE} = rint(({rating}) * {_COARSE_RATING_SCALE})"
    fits_coarse_key = f"{is_quarter_star} AND ({seconds}) BETWEEN {-_COARSE_SECONDS_LIMIT} AND {_COARSE_SECONDS_LIMIT}"
    non_null_seconds = (
        f"coalesce({_cast_to_decimal(seconds)}, {_NULL_TIMESTAMP_SENTINEL})"
    )

    coarse_max = f"max(if({fits_coarse_key}, {_encode_sort_key(rating, seconds, _COARSE_RATING_SCALE)}, NULL))"
    fine_max = f"max(if({fits_coarse_key}, NULL, {_encode_sort_key(rating, non_null_seconds, _FINE_RATING_SCALE)}))"
    use_coarse = f"{fine_max} IS NULL OR {_cast_to_decimal(coarse_max)} * {_FINE_RATING_SCALE // _COARSE_RATING_SCALE} > {fine_max}"
    return F.expr(
        f"if({use_coarse}, {_decode_rating(coarse_max, _COARSE_RATING_SCALE)}, {_decode_rating(fine_max, _FINE_RATING_SCALE)})"
    )


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(19, 0))"


def _encode_sort_key(rating: str, seconds: str, scale: int) -> str:
    return (
        f"({seconds}) * {_TIMESTAMP_MULTIPLIER * scale}L - bigint(({rating}) * {scale})"
    )


def _decode_rating(sort_key: str, scale: int) -> str:
    units_per_second = _TIMESTAMP_MULTIPLIER * scale
    return (
        f"({units_per_second} - bigint(pmod({sort_key}, {units_per_second}))) / {scale}"
    )
