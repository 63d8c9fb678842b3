"""Small synthetic raw tables covering malformed data, boundary values and key skew."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from reeltally.functions.utc import DAY_S, FIRST_EPOCH_S, LAST_EPOCH_S
from reeltally.sources.line_archive import MOVIES_HEADER, RATINGS_HEADER

LEAST_LONG, GREATEST_LONG = -(2**63), 2**63 - 1
FEED_START_S = 1_735_689_600
HOT_FILM, HOT_USER = 1, 999

_GENRE_LABELS = [
    "Heist",
    "heist",
    "Heist ",
    "Fable",
    "Épopée",
    "",
    "01",
    "a/b=c%",
    "__HIVE_DEFAULT_PARTITION__",
    "ﬁ",
    "🎬",
]
_RATING_VALUES = [0.5, 1.0, 2.0, 2.25, 2.5, 3.0, 3.0, 3.5, 4.0, 4.0, 4.5, 5.0]


def make_arrival_time(seconds: float) -> datetime:
    """Return the naive timestamp `seconds` after the start of the feed."""
    return datetime(1970, 1, 1) + timedelta(seconds=FEED_START_S + seconds)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    movies = _generate_movies(rng)
    ratings = _generate_ratings(rng)
    tables = {
        "movies": movies,
        "ratings": ratings,
        "movie_updates": _generate_movie_updates(rng, movies),
        "rating_feed": _generate_rating_feed(rng),
        "movie_lines": _generate_csv_lines(
            rng, MOVIES_HEADER, movies, _MALFORMED_MOVIE_LINES
        ),
        "rating_lines": _generate_csv_lines(
            rng, RATINGS_HEADER, filter(_is_finite, ratings), _MALFORMED_RATING_LINES
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_movies(rng: random.Random) -> list[tuple]:
    base_rows = [
        (
            movie_id,
            f"Reel {movie_id} ({rng.randrange(1975, 2025)})",
            "|".join(rng.choices(_GENRE_LABELS, k=movie_id % 4)),
        )
        for movie_id in range(1, 41)
    ]
    duplicate_titles = [
        (movie_id, rng.choice(["Twin (2001)", " twin  (2001) "]), "Fable")
        for movie_id in range(41, 47)
    ]
    return (
        base_rows
        + duplicate_titles
        + base_rows[:3]
        + [
            (2, "", "Fable"),
            (3, base_rows[2][1], None),
            (5, 'A, "quoted" \\ title (300) (1999) (2004)', "Fable|Heist|Fable|"),
            (6, "A range (2006–2008) in full width (１９９９)", None),
            (47, " ", "Fable"),
            (48, "  ", "Fable"),
            (49, "￮ before the astral plane (0000)", "Heist"),
            (49, "\U0001f3ac", "Heist"),
            (50, None, "Heist"),
            (None, "No id (1990)", "Heist"),
            (0, "ÉTÉ " + "long " * 2_000 + "(9999)", "Fable"),
            (-1, "été " + "long " * 2_000 + "(9999)", None),
            (LEAST_LONG, "Least (1950)", "Fable"),
            (GREATEST_LONG, "Greatest (1950)", "Fable"),
        ]
    )


def _generate_ratings(rng: random.Random) -> list[tuple]:
    rows = []
    for user_id in [*range(-1, 130), LEAST_LONG, GREATEST_LONG]:
        epoch_s = rng.randrange(1_400_000_000, 1_500_000_000)
        for movie_id in rng.sample([*range(-1, 54), LEAST_LONG, GREATEST_LONG], 57):
            if rng.random() < (
                0.6 if 1 <= movie_id <= 8 else 0.3 if user_id % 9 == 0 else 0.08
            ):
                epoch_s += rng.choice([0, 40, 1_800, 1_801, 40 * DAY_S, 370 * DAY_S])
                rows.append(
                    (
                        user_id,
                        movie_id,
                        rng.choice(_RATING_VALUES),
                        epoch_s if rng.random() < 0.97 else None,
                    )
                )
    conflicting_ratings = [
        (user_id, movie_id, rng.choice(_RATING_VALUES), epoch_s)
        for user_id, movie_id, _, epoch_s in rng.sample(rows, 60)
    ]
    duplicate_accounts = [
        (2_000 + user_id, *rest)
        for user_id, *rest in rows
        if user_id in (9, 18) and rng.random() < 0.9
    ]
    rating_burst = [
        (3_000 + n, HOT_FILM, rng.choice(_RATING_VALUES), 1_450_000_000 + n // 50)
        for n in range(500)
    ]
    bot_ratings = [
        (HOT_USER, movie_id, 4.0, 17_000 * DAY_S - 20 + 2 * movie_id)
        for movie_id in range(1, 400)
    ]
    duplicate_keys = [
        (7, 7, rng.choice([2.0, 3.0]), rng.choice([None, 1_600_000_000]))
        for _ in range(500)
    ]
    chain_component = [
        (5_000 + n, 9_000 - n - step, 4.5, n) for n in range(12) for step in (0, 1)
    ]
    epoch_boundaries = [
        LEAST_LONG,
        FIRST_EPOCH_S - 1,
        FIRST_EPOCH_S,
        -1,
        0,
        LAST_EPOCH_S,
        LAST_EPOCH_S + 1,
        GREATEST_LONG,
    ]
    boundary_time_rows = [
        (27, 60 + n, 3.3, epoch_s)
        for n, epoch_s in enumerate([*epoch_boundaries, 1_130_634_000, 1_130_635_800])
    ]
    max_gap_rows = [(6_000, 1, 3.0, LEAST_LONG), (6_000, 2, 3.0, GREATEST_LONG)]
    invalid_ratings = [
        (1, 1, rating, GREATEST_LONG)
        for rating in (None, math.nan, math.inf, -0.0, 0.0, 0.49, 5.01)
    ]
    null_key_rows = [(None, 1, 3.0, 5), (1, None, 3.0, 5), (None, None, None, None)] * 2
    skewed_rows = rating_burst + bot_ratings + duplicate_keys + chain_component
    return (
        rows
        + conflicting_ratings
        + duplicate_accounts
        + skewed_rows
        + boundary_time_rows
        + max_gap_rows
        + invalid_ratings
        + null_key_rows
    )


def _generate_rating_feed(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        user_id = rng.choice([7, rng.randrange(40)])
        movie_id = rng.choice([HOT_FILM, rng.randrange(60)])
        offset_s = rng.randrange(0, 5 * DAY_S, 900) + rng.choice([0, 0, 1])
        delay_s = rng.choice(
            [-60, 0, 5, 5, 5, 7_200, DAY_S, DAY_S + 0.000001, 3 * DAY_S]
        )
        rows.append(
            (
                user_id,
                movie_id,
                rng.choice(_RATING_VALUES),
                FEED_START_S + offset_s,
                make_arrival_time(offset_s + delay_s),
            )
        )
    redelivered_rows = [
        (*row[:4], row[4] + timedelta(hours=rng.choice([0, 1, 24, 50])))
        for row in rows[:150]
    ]
    outlier_epochs = [
        None,
        LEAST_LONG,
        -1,
        0,
        FEED_START_S + 400 * DAY_S,
        LAST_EPOCH_S,
        FEED_START_S * 1_000,
    ]
    outlier_time_rows = [
        (8, 2 + n % 2, 3.5, epoch_s, make_arrival_time(n * 600))
        for n, epoch_s in enumerate(outlier_epochs * 2)
    ]
    invalid_rows = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (1, 1, None),
        (1, 1, math.nan),
        (7, HOT_FILM, 9.0),
    ]
    return (
        rows
        + redelivered_rows
        + outlier_time_rows
        + [
            (*row, FEED_START_S + 9 * DAY_S, make_arrival_time(100))
            for row in invalid_rows
        ]
    )


def _generate_movie_updates(rng: random.Random, movies: list[tuple]) -> list[tuple]:
    flapping_updates = [
        (
            HOT_FILM,
            rng.choice(["Cut A (2020)", "Cut B"]),
            rng.choice(["Heist", None]),
            make_arrival_time(n // 2 * 7_200),
        )
        for n in range(90)
    ]
    return flapping_updates + [
        (*movies[1], make_arrival_time(0)),
        (4, "Renamed (1980)", "Only here", make_arrival_time(900)),
        (*movies[3], make_arrival_time(1_800)),
        (7, "Regrouped", "New|New", make_arrival_time(DAY_S)),
        (8, "", "Ignored", make_arrival_time(DAY_S)),
        (50, "Titled at last (1960)", "Fable", make_arrival_time(2 * DAY_S)),
        (55, "New (2025)", None, make_arrival_time(20 * DAY_S)),
        (None, "No id", "Fable", make_arrival_time(5)),
    ]


# Synthetic, deliberately malformed CSV lines.
_MALFORMED_MOVIE_LINES = [
    "",
    MOVIES_HEADER,
    "70",
    "71,Comma, unquoted (1990),Fable",
    '"72","Needless quotes",""',
    "x,Bad id,Fable",
    "73.0,Fraction,Fable",
    "+74,Signed,",
    "９,Full width,Fable",
    "9223372036854775808,Too large,Fable",
    '75,"Ends in a backslash\\",Fable',
    "#76,Not a comment,Fable",
    ",,",
    '""',
]
_MALFORMED_RATING_LINES = [
    "",
    RATINGS_HEADER,
    "1,2",
    "140,2,4,5,6,7",
    '141,2,"3,5",5',
    "142,2,n/a,5",
    "143,2,4f,5",
    "144,2,.5,2020-01-01",
    '"145","2","4.0",""',
    "146.0,2,4.0,5",
    "147,2,4.0,5" + ",x" * 30_000,
    ",,,",
]


def _is_finite(rating_row: tuple) -> bool:
    return math.isfinite(rating_row[2] or 0)


def _generate_csv_lines(
    rng: random.Random, header: str, rows: list[tuple], malformed_lines: list[str]
) -> list[tuple]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    files = {
        name: [header]
        for name in ("a b+c%20.csv", "_under.csv", "é/x=*~.csv", "E.csv", "e.csv")
    }
    for line in [*buffer.getvalue().split("\n"), *malformed_lines]:
        rng.choice(list(files.values())).append(line)
    files["header only.csv"] = [header]
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
