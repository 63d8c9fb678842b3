"""Exact substring deduplication with suffix arrays, partitioned so that each task holds a small part of the corpus.

A window is a substring of `min_bytes` bytes. Its anchor is its minimizer: the smallest hash among its substrings of a
fixed, shorter length. Equal windows have equal anchors, so a separate suffix array can be built per anchor. Adjacent
windows usually share an anchor and are shuffled together as one text segment.

1. Count the anchors. A segment whose anchor occurs only once is never shuffled.
2. Group the remaining segments by anchor and deduplicate identical ones, keeping the earliest.
3. Split anchors that still have too many segments using longer anchors, and ultimately whole windows.
4. Build a suffix array per anchor, which makes equal windows adjacent, and find the first occurrence of each.
5. Join the first-occurrence positions back to each document. All its other windows are duplicates.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
)

from reeltally.llm.batches import (
    to_binary_array,
    chain_hashes,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    with_batch_columns,
)
from reeltally.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_and_free_shuffle,
    sanitised_text,
    join_metrics_struct,
)
from reeltally.llm.suffix_array import build_suffix_arrays
from reeltally.operators.skew import join_dimension
from reeltally.workspace import drop_materialized

# Maximum windows per segment at each level. This is also the number of substrings an anchor is chosen from.
_SEGMENT_WINDOWS = (64, 8, 1)

# A span of consecutive windows (the `stretch` column) is packed into one integer: start * _STRETCH + length.
_STRETCH = 128

_PIECE_BYTES = 1 << 18
_SORTED_BYTES = 1 << 21
_ORIGIN = (*DOCUMENT_KEY_COLUMNS, "start")
_SEGMENTS = (
    "anchor long, segment binary, recurs boolean, doc long, variant long, start long"
)
_STRETCHES = "doc long, variant long, stretch long"
_RESULT = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, anchor_limit: int = 16
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Texts are compared as UTF-8 bytes. Matches may overlap
    but never cross documents, and all are computed on the original input. Adds `n_bytes`, `n_removed`, the merged
    `removed_spans` (byte offsets, end exclusive) and `kept_bytes`. A removal may split a multi-byte character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows count as one document
    and are not deduplicated against each other. Different texts with the same id are ordered by hash, and null ids sort
    last. Other columns pass through. `anchor_limit` caps the segments per suffix array and does not affect the result.
    """
    if min_bytes < 1 or anchor_limit < 1:
        raise ValueError("The window length and the anchor limit must be positive.")
    widths = sorted(
        {min(width, max(1, 2 * min_bytes // 3)) for width in _SEGMENT_WINDOWS},
        reverse=True,
    )
    chunks = _chunk_documents(docs, min_bytes)
    unique_spans = _collect_spans_per_chunk(
        _find_unique_spans(chunks, min_bytes, widths[0])
    )

    pending = join_dimension(chunks, unique_spans, _ORIGIN, "left")
    materialized_dfs = []
    segment_dfs = []
    for width in widths:
        extract_segments = functools.partial(
            _extract_segments, min_bytes=min_bytes, width=width
        )
        materialized_dfs.append(
            segments := _find_earliest_segments(
                map_batches(pending, extract_segments, _SEGMENTS, _PIECE_BYTES)
            )
        )
        anchor_counts = segments.groupBy("anchor").count()
        hot_anchors = (
            materialize_and_free_shuffle(
                anchor_counts.filter(col("count") > anchor_limit).select("anchor"),
                "crowded",
            )
            if width > 1
            else None
        )
        if hot_anchors is None or hot_anchors.isEmpty():
            segment_dfs.append(segments)
            break
        segment_dfs.append(
            join_dimension(segments, hot_anchors, ["anchor"], "left_anti")
        )
        pending = join_dimension(segments, hot_anchors, ["anchor"], "left_semi")

    by_anchor = (
        functools.reduce(DataFrame.unionByName, segment_dfs)
        .repartition("anchor")
        .groupBy("anchor")
    )
    anchor_segments = by_anchor.agg(
        sort_array(collect_list(struct(*_ORIGIN, "segment", "recurs"))).alias(
            "segments"
        )
    )
    find_first_occurrences = functools.partial(
        _find_first_occurrences, min_bytes=min_bytes
    )
    first_occurrences = unique_spans.unionByName(
        _collect_spans_per_chunk(
            map_batches(
                anchor_segments, find_first_occurrences, _STRETCHES, _SORTED_BYTES
            )
        )
    ).groupBy(*DOCUMENT_KEY_COLUMNS)
    drop_materialized(*materialized_dfs)

    joined, spans_col = join_metrics_struct(
        docs,
        first_occurrences.agg(flatten(collect_list("stretches")).alias("stretches")),
    )
    input_struct = struct(
        sanitised_text().alias("text"), col(spans_col)["stretches"].alias("stretches")
    )
    return with_batch_columns(
        joined,
        input_struct,
        functools.partial(_remove_duplicate_spans, min_bytes=min_bytes),
        _RESULT,
    ).drop(spans_col)


def _chunk_documents(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into size-limited chunks (`segment`) with `start` offsets. Each window lies in exactly one chunk."""
    texts = docs.select(*document_key(), sanitised_text().cast("binary").alias("text"))
    starts = sequence(
        lit(0), greatest(F.length("text") - min_bytes, lit(0)), lit(_PIECE_BYTES)
    )
    chunk = col("text").substr(col("start") + 1, lit(_PIECE_BYTES + min_bytes - 1))
    chunks = texts.withColumn("start", explode(starts))
    return chunks.select(
        *DOCUMENT_KEY_COLUMNS, col("start").cast("long"), chunk.alias("segment")
    )


def _find_unique_spans(chunks: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Return the spans of segments whose anchor occurs only once. A single aggregation avoids skew from hot anchors."""

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        rows, starts, lengths, anchors, has_repeated_anchor = _compute_segments(
            *flatten_bytes(batch["segment"]), min_bytes, width
        )
        packed_spans = (batch["start"].to_numpy()[rows] + starts) * _STRETCH + lengths
        return {
            "anchor": anchors,
            "uses": 1 + has_repeated_anchor,
            "stretch": packed_spans,
        } | {key: batch[key].take(rows) for key in DOCUMENT_KEY_COLUMNS}

    by_anchor = map_batches(
        chunks, extract_anchors, f"anchor long, uses int, {_STRETCHES}", _PIECE_BYTES
    ).groupBy("anchor")
    anchor_counts = by_anchor.agg(
        F.sum("uses").alias("uses"),
        *(F.max(name).alias(name) for name in (*DOCUMENT_KEY_COLUMNS, "stretch")),
    )
    return anchor_counts.filter(col("uses") == 1)


def _collect_spans_per_chunk(spans: DataFrame) -> DataFrame:
    """Collect spans into one list per chunk.

    A chunk's spans are scattered across partitions, so partial aggregation before the shuffle would not help.
    """
    chunk_start = floor(col("stretch") / (_STRETCH * _PIECE_BYTES)) * _PIECE_BYTES
    by_chunk = (
        spans.select(*DOCUMENT_KEY_COLUMNS, chunk_start.alias("start"), "stretch")
        .repartition(*_ORIGIN)
        .groupBy(*_ORIGIN)
    )
    return materialize_and_free_shuffle(
        by_chunk.agg(collect_list("stretch").alias("stretches")), "stretches"
    )


def _find_earliest_segments(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("anchor", "segment", "recurs").agg(
        F.min(struct(*_ORIGIN)).alias("origin")
    )
    return materialize_and_free_shuffle(
        earliest.select("anchor", "segment", "recurs", "origin.*"), "segments"
    )


def _compute_segments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, width: int
) -> tuple[np.ndarray, ...]:
    """Split a batch of texts into segments of up to `width` consecutive windows that share an anchor.

    Returns each segment's row index, start offset, window count and anchor, and whether the anchor may repeat in it.
    """
    hashes = _reduce_sliding_windows(
        data.astype(np.uint64), min_bytes - width + 1, chain_hashes
    )
    anchors = _reduce_sliding_windows(hashes, width, np.minimum)
    ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.union1d(find_runs(anchors)[0], np.concatenate([offsets, ends]))
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    segment_counts = np.where(
        boundaries[:-1] < ends[rows], -(-np.diff(boundaries) // width), 0
    )
    starts = boundaries[:-1].repeat(segment_counts) + width * concat_ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    lengths = np.minimum(boundaries[1:].repeat(segment_counts) - starts, width)
    rows = rows.repeat(segment_counts)

    # A segment can only contain two equal windows if its anchor occurs at more than one position within it.
    hash_counts = lengths + width - 1
    is_anchor = hashes[concat_ranges(starts, hash_counts)] == anchors[starts].repeat(
        hash_counts
    )
    has_repeated_anchor = (
        np.diff(
            np.searchsorted(np.flatnonzero(is_anchor), lengths_to_offsets(hash_counts))
        )
        > 1
    )
    return (
        rows,
        starts - offsets[rows],
        lengths,
        anchors[starts].view(np.int64),
        has_repeated_anchor,
    )


def _reduce_sliding_windows(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `length` values with `combine`, doubling the covered span at each step."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(batch: pa.RecordBatch, min_bytes: int, width: int) -> dict:
    """Extract segments from chunks, skipping their unique spans (`stretches`), or subdivide hot anchors' segments."""
    data, offsets = flatten_bytes(batch["segment"])
    rows, starts, lengths, anchors, has_repeated_anchor = columns = _compute_segments(
        data, offsets, min_bytes, width
    )
    if "stretches" in batch.schema.names:
        is_candidate = ~np.isin(
            offsets[rows] + starts,
            _compute_span_bounds(batch["stretches"], offsets)[0],
            kind="table",
        )
        rows, starts, lengths, anchors, has_repeated_anchor = (
            column[is_candidate] for column in columns
        )
    sizes = lengths + min_bytes - 1
    return {
        "anchor": anchors,
        "segment": to_binary_array(
            data[concat_ranges(offsets[rows] + starts, sizes)],
            lengths_to_offsets(sizes),
        ),
        "recurs": has_repeated_anchor,
        **{name: batch[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
        "start": batch["start"].to_numpy()[rows] + starts,
    }


def _compute_span_bounds(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each text's spans into sorted start and end offsets within the concatenated texts."""
    packed_spans, list_offsets = flatten_lists(spans)
    starts, lengths = np.divmod(
        np.sort(packed_spans + _STRETCH * offsets[:-1].repeat(np.diff(list_offsets))),
        _STRETCH,
    )
    return starts, starts + lengths


def _find_first_occurrences(batch: pa.RecordBatch, min_bytes: int) -> dict:
    """Return the spans of first-occurrence windows, given each anchor's segments in corpus order."""
    segments = batch["segments"].flatten()
    segment_counts = batch["segments"].value_lengths().to_numpy()
    data, offsets = flatten_bytes(segments.field("segment"))
    is_first = np.zeros(len(data), bool)
    is_first[concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = True

    # Skip anchors that occur just once in a single segment, as they cannot have duplicate windows.
    group_offsets = lengths_to_offsets(segment_counts)
    may_have_duplicates = (segment_counts > 1) | segments.field("recurs").to_numpy(
        zero_copy_only=False
    )[group_offsets[:-1]]
    sizes = np.diff(offsets[group_offsets])[may_have_duplicates]
    positions = concat_ranges(offsets[group_offsets[:-1]][may_have_duplicates], sizes)
    suffixes = positions[
        build_suffix_arrays(data[positions], lengths_to_offsets(sizes))
    ]
    suffixes = suffixes[is_first[suffixes]]
    windows = (
        sliding_window_view(data, min_bytes)[suffixes].view(f"S{min_bytes}").ravel()
    )
    is_first[suffixes] = False
    is_first[np.minimum.reduceat(suffixes, find_runs(windows)[0])] = True

    first_positions = np.flatnonzero(is_first)
    rows = np.searchsorted(offsets, first_positions, "right") - 1
    run_starts, lengths = find_runs(
        first_positions - np.arange(len(first_positions)) + rows
    )
    rows = rows[run_starts]
    starts = (
        segments.field("start").to_numpy()[rows]
        + first_positions[run_starts]
        - offsets[rows]
    )
    return {
        **{name: segments.field(name).take(rows) for name in DOCUMENT_KEY_COLUMNS},
        "stretch": starts * _STRETCH + lengths,
    }


def _remove_duplicate_spans(
    documents: pa.StructArray, min_bytes: int
) -> list[pa.Array]:
    data, offsets = flatten_bytes(documents.field("text"))
    first_occurrence_starts, first_occurrence_ends = _compute_span_bounds(
        documents.field("stretches"), offsets
    )

    # The gaps between a text's first-occurrence spans are its duplicate windows.
    starts = np.sort(np.concatenate([offsets[:-1], first_occurrence_ends]))
    ends = np.sort(
        np.concatenate(
            [
                first_occurrence_starts,
                np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1]),
            ]
        )
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + min_bytes - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]

    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = to_binary_array(
        np.delete(data, concat_ranges(starts, ends - starts)),
        offsets - cumulative_removed,
    )
    return [
        pa.array(np.diff(offsets)),
        pa.array(np.diff(cumulative_removed)),
        to_list_array(spans, span_offsets),
        kept_bytes,
    ]
