"""Benchmark decontamination using the q-gram lemma and banded alignment.

A passage of m characters that matches a substring of a text with k edits shares at least m + 1 - q(k + 1) q-grams
with it, on at most k + 1 adjacent diagonals. Shared q-grams are therefore counted in a sliding window along
overlapping bands of diagonals, and only passages that reach this lower bound are aligned. The filter has no false
negatives within the edit budget, regardless of where the passage starts in its benchmark item.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, sort_array, struct

from reeltally.llm.batches import (
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from reeltally.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    attach_metrics,
    document_key,
    materialize_and_free_shuffle,
    sanitised_text,
    exclude_by_keys,
)
from reeltally.workspace import ship_library

_MATCHES = "doc long, variant long, item_id long, edits int, start int, end int"
_SPACE, _GAP = ord(" "), 0
_CHARS_PER_SEARCH = 1 << 19
_HITS_PER_SORT = 1 << 19
_BANDS_PER_ALIGNMENT = 1 << 12
_SHORT_Q = 4
_PLACE = 0xFFFFFFFF


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching thresholds for detecting benchmark leakage.

    An item of up to `passage_chars` characters is a single passage. In a longer item, every substring of that length
    is a passage; the default is about 13 short words. A passage has leaked if it matches a substring of a document
    within `error_rate` edits per character. Items shorter than `min_chars` are too short to be evidence of leakage.
    """

    passage_chars: int = 64
    min_chars: int = 32
    error_rate: float = 0.1
    q: int = 8

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length, capped so that at least one q-gram must match."""
        return np.minimum(
            (lengths * self.error_rate + 1e-9).astype(np.int64), lengths // self.q - 1
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per `document_key` and leaked item of `benchmark` (`item_id`, `text`).

    `edits` is the edit distance of the closest passage. `start` (inclusive) and `end` (exclusive) are code point
    offsets into the text that span all matched passages. Matching is case-insensitive and treats each run of
    non-alphanumeric characters as one space. The benchmark is broadcast in blocks of about `block_chars` characters,
    and `docs` is scanned once per block.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(*document_key(), sanitised_text().alias("text"))
    block_matches = []
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        index = spark.sparkContext.broadcast(PassageIndex(items, config))
        matches = map_batches(
            texts, functools.partial(_search_batch, index), _MATCHES, _CHARS_PER_SEARCH
        )
        block_matches.append(materialize_and_free_shuffle(matches, "leaks"))
        index.unpersist()
    matches = functools.reduce(DataFrame.unionByName, block_matches).groupBy(
        *DOCUMENT_KEY_COLUMNS, "item_id"
    )
    return matches.agg(
        F.min("edits").alias("edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `leaks` array (the `find_leaks` results, sorted by item) and a `contaminated` flag to each document.

    Null or empty text on either side never matches, and an empty benchmark flags no documents. Duplicate items count
    once, and items with a null id are grouped under a single null id. Duplicate rows get the same result, and other
    columns pass through.
    """
    leak = struct("item_id", "edits", "start", "end")
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    flagged = attach_metrics(
        docs, materialize_and_free_shuffle(leaks, "leaks"), {"leaks": array()}
    )
    return flagged.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `flag_contaminated` would flag, leaving the rest unchanged."""
    return exclude_by_keys(
        docs,
        materialize_and_free_shuffle(
            find_leaks(docs, benchmark, config)
            .select(*DOCUMENT_KEY_COLUMNS)
            .distinct(),
            "leaking",
        ),
    )


class PassageIndex:
    """Inverted index from q-grams to their positions in a block of concatenated benchmark items.

    A passage is identified by its start position. Each (band, position) pair is packed into one integer with the band
    in the high 32 bits, so that sorting orders by band and then by position.
    """

    def __init__(self, items: list[tuple[int | None, str]], config: MatchConfig):
        normalised = ((item_id, _normalise(text)) for item_id, text in items)
        valid_items = [
            (item_id, text)
            for item_id, text in normalised
            if len(text) >= max(config.min_chars, config.q)
        ]
        item_lengths = np.array([len(text) for _, text in valid_items], np.int64)
        self.q = config.q
        self.short_q = min(config.q, _SHORT_Q)
        self.longest = config.passage_chars
        self.characters = np.concatenate(
            [np.empty(0, np.uint32), *(text for _, text in valid_items)]
        )
        self.item_at = np.arange(len(valid_items), dtype=np.int32).repeat(item_lengths)
        self.short_grams = self._short_grams(self.characters)

        self.item_ids = pa.array([item_id for item_id, _ in valid_items], pa.int64())
        self.lengths = np.minimum(item_lengths, self.longest)
        self.budgets = config.budget(self.lengths)
        self.first_passages = lengths_to_offsets(item_lengths)[:-1]
        self.last_passages = self.first_passages + item_lengths - self.lengths

        # A band is two adjacent bins, each wider than any edit budget, so every alignment lies within some band.
        self.bin_bits = int(self.budgets.max(initial=0)).bit_length()
        self.band_width = 2 << self.bin_bits

        positions = concat_ranges(self.first_passages, item_lengths - config.q + 1)
        self.slot_bits = min(24, (16 * len(positions) + 1).bit_length())
        slots = _hash_qgrams(self.characters, self.q, self.slot_bits)[positions]
        self.offsets = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self.slot_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.offsets) > 0
        self.postings = positions[np.argsort(slots, kind="stable")]

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of (item, edits, start, end) matches in `text`, which must have `margin` gaps at both ends."""
        short_grams = sliding_window_view(self._short_grams(text), self.band_width)
        for offset in range(0, len(text), _CHARS_PER_SEARCH):
            for hits in self._hits(
                text[offset : offset + _CHARS_PER_SEARCH + self.margin], offset
            ):
                for candidate_ranges in _iter_alignment_batches(
                    self._promising_stretches(hits)
                ):
                    for passages in _iter_alignment_batches(
                        self._promising_passages(short_grams, *candidate_ranges.T)
                    ):
                        yield self._align(
                            text, passages & _PLACE, self._positions(passages)
                        )

    @property
    def margin(self) -> int:
        """Number of gap characters needed between two texts so that no band spans both."""
        return self.longest + self.band_width

    def _needed(self, q: int) -> np.ndarray:
        """Return the q-gram lemma's minimum number of shared q-grams for the passages of each item."""
        return self.lengths + 1 - q * (self.budgets + 1)

    def _short_grams(self, text: np.ndarray) -> np.ndarray:
        return _hash_qgrams(text, self.short_q, 16).astype(np.uint16)

    def _positions(self, packed: np.ndarray) -> np.ndarray:
        """Convert packed (band, position) pairs to text positions on the first diagonal of each band."""
        return (packed >> 32 << self.bin_bits) + (packed & _PLACE)

    def _hits(self, text: np.ndarray, offset: int) -> Iterator[np.ndarray]:
        """Yield packed q-gram hits in sorted chunks that overlap by `margin`. Each hit appears in both of its bands."""
        slots = _hash_qgrams(text, self.q, self.slot_bits)
        text_positions = np.flatnonzero(
            self.occupied.take(slots) & (text[: len(slots)] != _GAP)
        )
        posting_starts = self.offsets.take(slots[text_positions])
        counts = self.offsets.take(slots[text_positions] + 1) - posting_starts
        text_positions = text_positions + offset
        hit_offsets = lengths_to_offsets(counts)
        splits = np.unique(
            np.searchsorted(
                hit_offsets, np.arange(0, hit_offsets[-1], _HITS_PER_SORT), "right"
            )
            - 1
        )
        for start, stop in zip(
            splits, [*splits[1:] + self.margin, len(text_positions)]
        ):
            chunk = slice(start, stop)
            postings = self.postings.take(
                concat_ranges(posting_starts[chunk], counts[chunk])
            )
            hits = (
                (text_positions[chunk].repeat(counts[chunk]) - postings)
                >> self.bin_bits
                << 32
            ) + postings
            hits = np.concatenate([hits, hits - (1 << 32)])
            hits.sort()
            yield hits

    def _promising_stretches(self, hits: np.ndarray) -> np.ndarray:
        """Return packed (first, last) ranges of candidate passages that contain a hit and enough subsequent hits."""
        min_hits = self._needed(self.q)
        shifted_hits = hits[min_hits.min() - 1 :]
        start_indices = np.flatnonzero(
            shifted_hits - hits[: len(shifted_hits)] <= self.longest - self.q
        )
        positions = hits[start_indices] & _PLACE
        bands = hits[start_indices] - positions
        items = self.item_at[positions]
        end_indices = start_indices + min_hits[items] - 1
        min_starts = hits.take(end_indices, mode="clip") + self.q - self.lengths[items]
        min_starts = np.maximum(min_starts, bands + self.first_passages[items])
        max_starts = bands + np.minimum(positions, self.last_passages[items])
        return np.stack([min_starts, max_starts], axis=1)[
            (end_indices < len(hits)) & (min_starts <= max_starts)
        ]

    def _promising_passages(
        self, short_grams: np.ndarray, min_starts: np.ndarray, max_starts: np.ndarray
    ) -> np.ndarray:
        """Return the passages in these ranges that also meet the bound for a shorter q.

        This prunes candidates that share only a word or two with the text.
        """
        counts = self.lengths - self.short_q + 1
        gram_positions = _union_ranges(
            min_starts, max_starts + counts[self.item_at[max_starts & _PLACE]]
        )
        band_grams = short_grams[
            self._positions(gram_positions).clip(0, len(short_grams) - 1)
        ]
        cumulative_hits = lengths_to_offsets(
            (band_grams == self.short_grams[gram_positions & _PLACE, None]).any(axis=1)
        )
        passages = _union_ranges(min_starts, max_starts + 1)
        indices = np.searchsorted(gram_positions, passages)
        items = self.item_at[passages & _PLACE]
        return passages[
            cumulative_hits[indices + counts[items]] - cumulative_hits[indices]
            >= self._needed(self.short_q)[items]
        ]

    def _align(
        self, text: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run semi-global alignment of `passages` against `text` and return the matches within the edit budget.

        The computation is vectorized across bands. Each cell stores `edits * band_width + start_column`, so the
        start of a match can be recovered without a traceback.
        """
        items = self.item_at[passages]
        width = self.band_width
        lengths = self.lengths[items]
        columns = np.arange(width, dtype=np.int32)[:, None]
        window = text.take(
            np.arange(self.longest + width)[:, None] + diagonals, mode="clip"
        )
        cells = np.repeat(columns, len(passages), axis=1)
        for row in range(self.longest):
            characters = self.characters.take(passages + row, mode="clip")
            next_cells = cells + np.int32(width) * (
                window[row : row + width] != characters
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            for left, cell in zip(next_cells, next_cells[1:]):
                np.minimum(cell, left + width, out=cell)
            cells = np.where(row < lengths, next_cells, cells)
        edits, start_columns = np.divmod(cells.min(axis=0), width)
        matches = np.stack(
            [
                items,
                edits,
                diagonals + start_columns,
                diagonals + cells.argmin(axis=0) + lengths,
            ],
            axis=1,
        )
        return matches[edits <= self.budgets[items]]


def _search_batch(broadcast: Broadcast, batch: pa.RecordBatch) -> dict:
    index: PassageIndex = broadcast.value
    texts = batch["text"].to_pylist()
    lengths = np.array([len(text) for text in texts])
    doc_starts = lengths_to_offsets(lengths + index.margin) + index.margin
    characters = _fold_characters((" " * index.margin).join(["", *texts, ""]))
    characters[
        concat_ranges(doc_starts - index.margin, np.full(len(doc_starts), index.margin))
    ] = _GAP
    source_positions = _non_repeated_space_indices(characters)

    merged_matches = [np.empty((0, 5), int)]
    for matches in index.search(characters[source_positions]):
        midpoints = source_positions[matches[:, 2:].sum(axis=1) // 2]
        merged_matches.append(
            _merge_matches_per_item(
                np.searchsorted(doc_starts, midpoints, "right") - 1, matches
            )
        )
    row_indices, items, edits, match_starts, match_ends = np.concatenate(
        merged_matches
    ).T
    return {
        **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS},
        "item_id": index.item_ids.take(items),
        "edits": edits,
        "start": np.maximum(
            source_positions[match_starts] - doc_starts[row_indices], 0
        ),
        "end": np.minimum(
            source_positions[match_ends - 1] + 1 - doc_starts[row_indices],
            lengths[row_indices],
        ),
    }


def _merge_matches_per_item(row_indices: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Aggregate `matches` by document and item into rows of (row index, item, min edits, min start, max end)."""
    group_keys = (row_indices << 32) + matches[:, 0]
    order = np.argsort(group_keys)
    group_starts = find_runs(group_keys[order])[0]
    matches = np.column_stack([row_indices, matches])[order]
    return np.column_stack(
        [
            np.minimum.reduceat(matches[:, :-1], group_starts),
            np.maximum.reduceat(matches[:, -1], group_starts),
        ]
    )


def _hash_qgrams(text: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash each q-gram. Collisions only add hits, so they can cause extra alignments but never missed matches."""
    count = max(0, len(text) - q + 1)
    hashes = np.zeros(count, np.uint32)
    for shift in range(q):
        hashes += text[shift : shift + count]
        hashes *= np.uint32(0x9E3779B1)
    return hashes >> np.uint32(32 - bits)


def _union_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the distinct integers in the ranges `[start, end)`. Both `starts` and `ends` must be non-decreasing."""
    starts = np.maximum(starts, np.concatenate([starts[:1], ends[:-1]]))
    return concat_ranges(starts, ends - starts)


def _iter_alignment_batches(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _BANDS_PER_ALIGNMENT]
        for start in range(0, len(values), _BANDS_PER_ALIGNMENT)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield benchmark items in blocks, holding one block in memory at a time. Always yields at least one block."""
    block, size = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("long"), sanitised_text()
    ).toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


def _normalise(text: str) -> np.ndarray:
    characters = _fold_characters(f" {text} ")
    return characters[_non_repeated_space_indices(characters)][1:-1]


def _fold_characters(text: str) -> np.ndarray:
    """Return the lowercased code points of `text`, with non-alphanumeric characters replaced by spaces."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return _build_folding_table(int(code_points.max()).bit_length()).take(code_points)


@functools.cache
def _build_folding_table(bits: int) -> np.ndarray:
    characters = map(chr, range(min(1 << bits, 0x110000)))
    return np.array(
        [ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters],
        np.uint32,
    )


def _non_repeated_space_indices(characters: np.ndarray) -> np.ndarray:
    """Return the indices of the characters that remain after collapsing consecutive spaces."""
    is_non_space = characters != _SPACE
    return np.flatnonzero(is_non_space | np.concatenate([[True], is_non_space[:-1]]))
