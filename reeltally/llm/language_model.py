"""Stupid Backoff scoring (Brants et al., 2007) using hash-partitioned n-gram count tables.

For each n-gram length, the n-grams are exploded, aggregated into a count table and joined back to that table. Scores
are then summed per document. Two optimizations reduce shuffle size and skew. First, n-grams are pre-aggregated within
blocks of documents, so even the most frequent n-gram contributes only one entry per block. Second, a block's n-grams
for each hash shard are packed into a single row, and the join returns only their counts, in the same order.
"""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, try_divide

from reeltally.llm.batches import (
    chain_hashes,
    flatten_lists,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from reeltally.llm.documents import materialize_and_free_shuffle, sanitised_text
from reeltally.session import get_shuffle_partitions
from reeltally.workspace import drop_materialized

_BLOCK_BYTES = 6 << 20
_WORDS_PER_SHARD = 1 << 20
_BLOCKS = "doc_ids array<long>, lengths array<long>, n_words long, vocabulary binary, words binary"
_SCORES = "doc_id long, n_words long, log10_score double, matched array<long>"


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each row of `docs` using n-gram counts from `corpus`, or leave-one-out counts from `docs` if omitted.

    Text is lowercased and split on ASCII whitespace. A word's score is count(n-gram) / count(context) for the longest
    known n-gram ending at that word, multiplied by `backoff` for each longer n-gram in the document that is unknown.
    An out-of-vocabulary word backs off once more and gets a count of 1. No pruning or sampling is applied.

    Returns one row per input row with `doc_id`, `n_words`, `log10_score` (summed over words), `matched` (word counts
    by matched order: unknown, unigram, bigram and so on) and `perplexity`. Null or empty text has no words, a score
    of 0 and a null perplexity. Ids are only passed through and may be null or duplicated: each row is a separate
    document, so duplicates contribute to each other's counts. Other columns are ignored, and empty input produces
    empty output.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1."
        )
    blocks = _tokenize_into_blocks(docs.select(col("doc_id").cast("long"), "text"))
    leave_one_out = corpus is None
    corpus_blocks = (
        blocks
        if leave_one_out
        else _tokenize_into_blocks(
            corpus.select(lit(None).cast("long").alias("doc_id"), "text")
        )
    )
    n_corpus_words = _count_words(corpus_blocks)
    n_total_words = (
        n_corpus_words if leave_one_out else n_corpus_words + _count_words(blocks)
    )
    n_shards = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_total_words / _WORDS_PER_SHARD),
    )

    # An n-gram that occurs once appears in no other row, so leave-one-out scoring can omit it from the count table.
    min_count = 2 if leave_one_out else 1
    joined_counts = []
    for length in range(order, 0, -1):
        counts = _build_count_table(
            _explode_ngrams(corpus_blocks, length, n_shards), min_count
        )
        joined = _join_counts(_explode_ngrams(blocks, length, n_shards), counts)
        joined_counts.append(
            materialize_and_free_shuffle(
                joined.withColumn("length", lit(length)), "joined-counts"
            )
        )
        drop_materialized(counts)

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _sum_scores(block, counts, order, backoff, n_corpus_words, leave_one_out)

    counts_by_block = functools.reduce(DataFrame.unionByName, joined_counts).groupBy(
        "block"
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(counts_by_block)
        .applyInArrow(score_block, _SCORES)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _tokenize_into_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize once and materialize one row per block of documents, dictionary-encoded against its word hashes.

    The indices are byte-shuffled (all least significant bytes first, and so on) so that the high bytes compress well.
    """

    def tokenize(batch: pa.RecordBatch) -> dict:
        tokens = pc.ascii_split_whitespace(pc.utf8_lower(batch["text"]))
        is_non_empty = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_non_empty).dictionary_encode()
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return {
            "doc_ids": [batch["doc_id"].to_pylist()],
            "lengths": [
                np.bincount(
                    tokens.value_parent_indices().filter(is_non_empty),
                    minlength=len(batch),
                )
            ],
            "n_words": [len(words)],
            "vocabulary": [b"".join(map(xxhash.xxh3_64_digest, vocabulary))],
            "words": [
                words.indices.to_numpy().view(np.uint8).reshape(-1, 4).tobytes("F")
            ],
        }

    blocks = map_batches(
        docs.withColumn("text", sanitised_text()), tokenize, _BLOCKS, _BLOCK_BYTES
    )
    return materialize_and_free_shuffle(
        blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _hash_ngrams(
    block: pa.RecordBatch | pa.Table, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word position of each n-gram in `block` that does not cross a document boundary."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    index_bytes = np.frombuffer(block["words"][0].as_py(), np.uint8).reshape(4, -1)
    word_hashes = vocabulary.take(np.stack(index_bytes, axis=1).view(np.int32).ravel())
    doc_lengths, _ = flatten_lists(block["lengths"])
    hashes = word_hashes
    for shift in range(1, length):
        hashes = chain_hashes(hashes[:-1], word_hashes[shift:])
    starts = concat_ranges(
        lengths_to_offsets(doc_lengths)[:-1], np.maximum(doc_lengths - length + 1, 0)
    )
    return hashes[starts].view(np.int64), starts + (length - 1)


def _explode_ngrams(blocks: DataFrame, length: int, n_shards: int) -> DataFrame:
    """Return one row per block and hash shard, with the distinct n-grams in ascending order and their block counts."""

    def explode_block(block: pa.RecordBatch) -> dict:
        ngrams, counts = np.unique(_hash_ngrams(block, length)[0], return_counts=True)
        shard_ids = ((ngrams >> 32) * n_shards) >> 32
        shard_starts, shard_sizes = find_runs(shard_ids)
        return {
            "block": np.full(len(shard_starts), block["block"][0].as_py()),
            "shard": shard_ids[shard_starts],
            "ngrams": to_list_array(ngrams, lengths_to_offsets(shard_sizes)),
            "counts": to_list_array(
                counts.astype(np.int32), lengths_to_offsets(shard_sizes)
            ),
        }

    return map_batches(
        blocks,
        explode_block,
        "block long, shard int, ngrams array<long>, counts array<int>",
        max_bytes=0,
    )


def _build_count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    """Materialize a (`shard`, `ngram`, `count`) table of the n-grams that occur at least `min_count` times."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        partial_counts = pa.table(
            {
                "ngram": pc.list_flatten(shard["ngrams"]),
                "count": pc.list_flatten(shard["counts"]),
            }
        )
        totals = partial_counts.group_by("ngram", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
        shard_ids = pa.repeat(shard["shard"][0], len(totals))
        return pa.table(
            {"shard": shard_ids, "ngram": totals["ngram"], "count": totals["count_sum"]}
        )

    return materialize_and_free_shuffle(
        exploded.groupBy("shard").applyInArrow(
            aggregate_shard, "shard int, ngram long, count long"
        ),
        "ngram-counts",
    )


def _join_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Hash-join the exploded n-grams to the count table within each shard. Unmatched n-grams get a count of zero."""

    def join_shard(probe: pa.Table, lookup: pa.Table) -> pa.Table:
        ngrams, offsets = flatten_lists(probe["ngrams"])
        counts = (
            lookup["count"]
            .take(pc.index_in(ngrams, lookup["ngram"].combine_chunks()))
            .fill_null(0)
        )
        return probe.select(["block", "shard"]).append_column(
            "counts", to_list_array(counts.to_numpy(), offsets)
        )

    cogrouped = (
        exploded.drop("counts").groupBy("shard").cogroup(count_table.groupBy("shard"))
    )
    return cogrouped.applyInArrow(
        join_shard, "block long, shard int, counts array<long>"
    )


def _sum_scores(
    block: pa.Table,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score each word in `block` by its longest known n-gram, and sum the scores per document."""
    doc_lengths, _ = flatten_lists(block["lengths"])
    doc_indices = np.arange(len(doc_lengths)).repeat(doc_lengths)
    context_counts = np.maximum(n_corpus_words - doc_lengths * leave_one_out, 1)[
        doc_indices
    ]
    ratios = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int8)
    for length in range(1, order + 1):
        ngrams, ends = _hash_ngrams(block, length)
        ngram_indices = np.unique(ngrams, return_inverse=True)[1]
        totals, _ = flatten_lists(
            joined_counts.filter(pc.equal(joined_counts["length"], length)).sort_by(
                "shard"
            )["counts"]
        )
        counts = np.zeros(len(doc_indices), np.int64)
        counts[ends] = totals[ngram_indices] - (
            _count_occurrences(doc_indices[ends] * len(totals) + ngram_indices)
            if leave_one_out
            else 0
        )
        is_known = (counts > 0) & (context_counts > 0)
        np.divide(counts, context_counts, out=ratios, where=is_known)
        matched_order[is_known] = length
        context_counts = np.roll(counts, 1)

    max_order = np.minimum(concat_ranges(np.ones_like(doc_lengths), doc_lengths), order)
    scores = np.log10(ratios) + (max_order - matched_order) * math.log10(backoff)
    histogram = np.bincount(
        doc_indices * (order + 1) + matched_order,
        minlength=len(doc_lengths) * (order + 1),
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": doc_lengths,
            "log10_score": np.bincount(doc_indices, scores, len(doc_lengths)).astype(
                float
            ),
            "matched": to_list_array(
                histogram, np.arange(len(doc_lengths) + 1) * (order + 1)
            ),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element of `values`, the number of times it occurs in the array."""
    _, inverse_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return counts[inverse_indices]
