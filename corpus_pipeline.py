"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
only the columns of the `documents` schema. Every stage accepts empty input, and no row is dropped because of nulls in
`doc_id`, `lang`, `source` or `n_chars`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from reeltally.llm.byte_bpe import decode_documents, encode_documents
from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.documents import read_table, sanitised_text
from reeltally.llm.quality_rules import apply_quality_rules
from reeltally.llm.secret_scan import scan_secrets
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.session import build_session
from reeltally.workspace import materialize_with_cleanup

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts, and strip boilerplate."""
    return _replace_text(
        apply_quality_rules(docs.select(*COLUMNS)).filter("kept"), "clean_text"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts without words form a single group."""
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. All rows are kept, and null text becomes an empty string."""
    return _replace_text(scan_secrets(docs.select(*COLUMNS)), "redacted_text")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with `token_ids`, token offsets and `n_tokens`. All rows are kept; null text has no tokens.

    `round_trip` indicates whether decoding the ids reproduces the bytes of the text.
    """
    decoded = decode_documents(encode_documents(docs, with_offsets=True))
    round_trip = (col("decoded_bytes") == sanitised_text().cast("binary")).alias(
        "round_trip"
    )
    token_columns = ("n_tokens", "token_ids", "token_starts", "token_ends")
    return decoded.select(
        "doc_id", "lang", "source", "n_chars", *token_columns, round_trip
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _replace_text(docs: DataFrame, column: str) -> DataFrame:
    return docs.withColumns(
        {"text": col(column), "n_chars": length(column).cast("long")}
    ).select(*COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="a new folder for the encoded documents",
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
