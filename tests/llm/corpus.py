"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from reeltally.llm.documents import TABLES
from tests.support import create_df

_SYLLABLES = "ba co di fu ga he ji ko lu ma ne po ra se ti vu wé zö".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "x",
    "Two words",
    "naïve ÉCOLE İstanbul ß 日本語 🎬🎬 é ٣½",
    "nul\x00inside\x1c\x85\xa0 \u3000 spaces\x0b\x0c end ",
    "it's we'll 'RE ''s <|endoftext|> <|endof",
    "a" * 3_000,
    "echo " * 900,
]


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic pseudo-word text that is unique to `seed` at any length."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with a single source and sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, rows, TABLES["documents"]).repartition(3)


def collect_sorted_by_doc_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)
