"""Quality rules for repetition within a document and for boilerplate lines shared across a host's documents."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from reeltally.llm.batches import with_row_columns
from reeltally.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_and_free_shuffle,
    sanitised_text,
    join_metrics_struct,
)
from reeltally.operators.skew import join_dimension

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_WINDOW_WORDS = 5
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    A line is boilerplate if its document frequency within a host exceeds both `max_line_documents` (a count) and
    `max_line_share` (a fraction of the host's documents).
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_remaining_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Compute quality metrics for each document, remove its boilerplate lines and flag whether to keep it.

    Words are split on ASCII whitespace and lines on line feeds. For boilerplate detection, lines are lowercased and
    runs of whitespace and digits are normalised. Documents with a null `host_col` are treated as one host. Adds:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by 5-grams that occur more than once in the text;
    - `base_failed`: the text has too few words (including null or empty text) or too many repeated words;
    - `clean_text`, `n_removed_lines` and `n_removed_words`: the text without boilerplate, and the counts removed;
    - `depleted`: boilerplate removal left fewer than `min_words`, or less than `min_remaining_share` of the words;
    - `kept`: neither `base_failed` nor `depleted`.

    A value exactly at a threshold passes. Duplicate rows count as one document, and other columns pass through.
    """
    host_hash = xxhash64(docs[host_col])
    boilerplate = _find_boilerplate(docs, host_hash, thresholds)
    docs_with_metrics = with_row_columns(
        docs,
        sanitised_text(),
        _compute_metrics,
        ", ".join(f"{name} long" for name in _METRIC_COLUMNS),
    )

    # The boilerplate table grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting the texts.
    joined, boilerplate_col = join_metrics_struct(
        docs_with_metrics, boilerplate.hint("shuffle_hash"), host_hash
    )

    removed_indices = coalesce(col(boilerplate_col)["places"], array())
    removed_words = coalesce(col(boilerplate_col)["words"], lit(0))
    total_words = col("n_words")
    remaining_words = col("n_words") - removed_words
    base_failed = (total_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * total_words
    )
    too_few_remaining = (removed_words > 0) & (
        (remaining_words < thresholds.min_words)
        | (remaining_words < thresholds.min_remaining_share * total_words)
    )
    return joined.withColumns(
        {
            "base_failed": base_failed,
            "clean_text": _remove_lines(sanitised_text(), removed_indices),
            "n_removed_lines": size(removed_indices).cast("long"),
            "n_removed_words": removed_words,
            "depleted": too_few_remaining,
            "kept": ~base_failed & ~too_few_remaining,
        }
    ).drop(boilerplate_col)


def _compute_metrics(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_whitespace, n_symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITESPACE, _SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return _WINDOW_WORDS + sum(
        min(_WINDOW_WORDS, next_start - start)
        for start, next_start in zip(starts, starts[1:])
    )


def _find_boilerplate(
    docs: DataFrame, host_hash: Column, thresholds: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line indices (`places`) and their total word count (`words`) per affected document.

    Lines are hashed before the shuffle. Map-side partial aggregation keeps a hot host or line from overloading a task.
    """
    lines = docs.select(
        *document_key(host_hash),
        host_hash.alias("host"),
        split(sanitised_text(), "\n").alias("lines"),
    ).select(*DOCUMENT_KEY_COLUMNS, "host", posexplode("lines").alias("place", "line"))
    normalised_line = trim(
        regexp_replace("line", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    lines = lines.withColumn("line", normalised_line)
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    lines = lines.withColumns(
        {
            "words": when(col("line") == "", 0).otherwise(n_spaces + 1),
            "line": xxhash64(lower(regexp_replace("line", "[0-9]+", "0"))),
        }
    )
    lines = materialize_and_free_shuffle(lines, "lines")

    host_counts = (
        lines.filter(col("place") == 0)
        .groupBy("host")
        .agg(count_distinct(*DOCUMENT_KEY_COLUMNS).alias("host_documents"))
    )
    candidate_lines = (
        lines.filter(col("words") > 0)
        .groupBy("host", "line")
        .agg(count_distinct(*DOCUMENT_KEY_COLUMNS).alias("documents"))
        .filter(col("documents") > thresholds.max_line_documents)
    )
    exceeds_max_share = col("documents") > thresholds.max_line_share * col(
        "host_documents"
    )
    frequent_lines = materialize_and_free_shuffle(
        join_dimension(candidate_lines, host_counts, ["host"])
        .filter(exceeds_max_share)
        .select("host", "line"),
        "frequent-lines",
    )
    boilerplate_lines = (
        join_dimension(lines, frequent_lines, ["host", "line"], "left_semi")
        .select(*DOCUMENT_KEY_COLUMNS, "place", "words")
        .distinct()
    )
    metrics = boilerplate_lines.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_list("place").alias("places"), F.sum("words").alias("words")
    )
    return materialize_and_free_shuffle(metrics, "boilerplate")


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Bind the lines to a lambda variable via a one-element array, so the text is split once rather than once per line.
    return when(size(line_indices) == 0, text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )
