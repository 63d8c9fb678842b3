"""Column expressions for catalogue rows with the columns `movie_id`, `title` and `genres`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    trim,
    when,
)

# A release year is four ASCII digits in parentheses; genre labels are pipe-delimited.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"
GENRE_SEPARATOR_PATTERN = r"\|"


def is_valid_film() -> Column:
    """Check that the row has an id and a non-empty title. Whitespace-only titles are valid."""
    return col("movie_id").isNotNull() & col("title").isNotNull() & (col("title") != "")


def film_rejection_reason() -> Column:
    """Return the first `is_valid_film` check that the row fails, or null if it is valid."""
    return when(col("movie_id").isNull(), "missing_id").when(
        ~is_valid_film(), "missing_title"
    )


def release_year() -> Column:
    """Extract the first parenthesised year from the title, or null if there is none."""
    return regexp_extract("title", RELEASE_YEAR_PATTERN, 1).try_cast("int")


def release_decade() -> Column:
    """Round the release year (`annee_sortie`) down to the start of its decade."""
    return col("annee_sortie") - col("annee_sortie") % 10


def split_genres(genres: Column | str = "genres") -> Column:
    """Split `genres` into labels, keeping empty and duplicate ones. Null input returns null."""
    return split(genres, GENRE_SEPARATOR_PATTERN)


def distinct_genres() -> Column:
    """Return the deduplicated genre labels. Comparison is case- and whitespace-sensitive."""
    return array_distinct(split_genres())


def normalise_text(column: str) -> Column:
    """Lowercase `column`, collapse repeated spaces and trim leading and trailing spaces."""
    return trim(regexp_replace(lower(column), " +", " "))
