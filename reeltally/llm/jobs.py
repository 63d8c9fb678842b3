"""Report jobs that run each corpus operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from reeltally.llm.byte_bpe import decode_documents, encode_documents, pack_token_ids
from reeltally.llm.cotraining import classify_documents
from reeltally.llm.decontamination import flag_contaminated
from reeltally.llm.documents import read_table
from reeltally.llm.language_model import score_documents
from reeltally.llm.license_scan import scan_licenses
from reeltally.llm.quality_rules import apply_quality_rules
from reeltally.llm.repeats import remove_duplicate_substrings
from reeltally.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets
from reeltally.llm.simhash import group_near_duplicates
from reeltally.llm.token_counts import count_tokens


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out trigram score and perplexity of each document."""
    return score_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and report the matched items and spans."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning token offsets and digests of the token ids and decoded bytes."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), with_offsets=True
    )
    decoded = pack_token_ids(decode_documents(encoded))
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2(
        "decoded_bytes", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests, "token_starts", "token_ends")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition and boilerplate metrics, and whether it passes the quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id", *metric_columns, "n_removed_lines", "n_removed_words", "depleted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document's text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "similarity", "licenses"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 1,024-token context window."""
    return count_tokens(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts by kind and the spans of secrets in each document, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = {
        kind: size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in KINDS
    }
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(counts[kind] for kind in PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        counts["random"],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality and toxicity probabilities for each document. The quality score determines `kept`."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return classify_documents(docs, labels, targets=("quality", "toxic")).select(
        "doc_id",
        "quality_score",
        (col("quality_score") >= 0.5).alias("kept"),
        "quality_by_content",
        "quality_by_metadata",
        "toxic_score",
        (col("toxic_score") > 0.5).alias("toxic"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 or more bytes, reporting the amount removed and a digest of the remaining text."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
