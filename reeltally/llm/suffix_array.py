"""Batched suffix array construction by Lyndon grouping (Baier, 2016).

The Lyndon prefix of a suffix is its longest prefix that is smaller than all its own suffixes; it ends where the next
smaller suffix starts. The first phase sorts suffixes into groups of equal Lyndon prefix, and the second orders each
group by what follows that prefix. The algorithm needs no recursion and builds no reduced text. Every suffix is
visited once per phase; each step processes one group from every text, so the work can be vectorized with NumPy.
"""

from typing import NamedTuple

import numpy as np

from reeltally.llm.batches import concat_ranges, find_runs


class _FinishedGroup(NamedTuple):
    """One finalized group per text. Each member is its Lyndon prefix `repeats` times, then the suffix at `rests`."""

    members: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    rests: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a suffix array for each byte string in `data`, delimited by `offsets`.

    Returns positions in `data`; the slice between a text's start and end offsets is that text's suffix array.
    """
    lengths = np.diff(offsets)
    size = len(data) + len(offsets)
    length_bound = int(lengths.max(initial=0)) + 1
    if size * size * length_bound >= 2**63:
        raise ValueError("These texts are too long to be sorted in one batch.")

    # Delimit every text on both sides with a sentinel that is treated as smaller than any byte.
    sentinels = offsets + np.arange(len(offsets))
    positions = concat_ranges(sentinels[:-1] + 1, lengths)
    symbols = np.zeros(size, np.int64)
    symbols[sentinels] = 257
    symbols = symbols.cumsum()
    symbols[positions] += data.astype(np.int64) + 1

    ranks = np.zeros(size, np.int32)
    for members, group_ids, repeats, tail_starts in reversed(
        _build_lyndon_groups(symbols, sentinels, length_bound)
    ):
        order = np.argsort(
            (group_ids.astype(np.int64) * length_bound + repeats) * size
            + ranks[tail_starts],
            kind="stable",
        )
        run_starts, sizes = find_runs(group_ids)
        ranks[members[order]] = concat_ranges(group_ids[run_starts], sizes)

    suffixes = np.empty(size, np.int64)
    suffixes[ranks[positions]] = np.arange(len(data))
    return suffixes[positions]


def _build_lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray, length_bound: int
) -> list[_FinishedGroup]:
    """Finalize the groups in descending order, appending each group's prefix to that of its members' parents.

    A suffix's parent is the previous smaller suffix. Unprocessed suffixes form a linked list in text order, so the
    parent is the nearest suffix to the left that is not in the group.
    """
    groups = _SuffixGroups(symbols)
    prev_suffix, next_suffix = (
        np.arange(shift, len(symbols) + shift, dtype=np.int32) for shift in (-1, 1)
    )
    is_text = np.ones(len(symbols), bool)
    is_text[sentinels] = False

    finished_groups, end_slots = [], sentinels[1:] - 1
    while len(end_slots := end_slots[is_text[end_slots]]):
        highest_groups = groups.ending_at[end_slots]
        members, member_group_ids = groups.members(highest_groups)
        end_slots = highest_groups - 1

        # Members that are adjacent in the linked list repeat the same prefix and share a parent.
        predecessors = prev_suffix[members]
        is_boundary = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_boundary[1:-1])
        bounds = is_boundary.nonzero()[0]
        parents = predecessors[bounds[:-1]]
        tail_starts = next_suffix[members[bounds[1:] - 1]]
        child_counts = bounds[1:] - bounds[:-1]
        next_suffix[parents], prev_suffix[tail_starts] = tail_starts, parents

        repeats = bounds[1:].repeat(child_counts) - np.arange(len(members))
        finished_groups.append(
            _FinishedGroup(
                members,
                member_group_ids,
                repeats.astype(np.int32),
                tail_starts.repeat(child_counts),
            )
        )
        is_text_parent = is_text[parents]
        groups.promote(
            parents[is_text_parent], child_counts[is_text_parent], length_bound
        )
    return finished_groups


class _SuffixGroups:
    """Suffix groups, each identified by its first slot in the suffix array. Initially grouped by first symbol.

    A group's member list is written once, in text order, on creation. Members that have moved are skipped on read.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.group_of, self.sizes, self.ending_at, self._firsts, self._listed = (
            np.empty((5, size), np.int32)
        )
        self._lists = np.empty(2 * size, np.int32)
        self._used = 0
        order = np.argsort(symbols * size + np.arange(size))
        run_starts, sizes = find_runs(symbols[order])
        self._add(order, run_starts, sizes, run_starts)

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current members of the given groups and each member's group id."""
        list_lengths = self._listed[group_ids]
        members = self._lists[concat_ranges(self._firsts[group_ids], list_lengths)]
        member_group_ids = group_ids.repeat(list_lengths)
        is_current = self.group_of[members] == member_group_ids
        return members[is_current], member_group_ids[is_current]

    def promote(
        self, parents: np.ndarray, child_counts: np.ndarray, length_bound: int
    ) -> None:
        """Move `parents` to new groups at the upper end of their old groups, in ascending order of child count."""
        keys = self.group_of[parents].astype(np.int64) * length_bound + child_counts
        order = keys.argsort(kind="stable")
        parents = parents[order]
        old_groups = self.group_of[parents]
        run_starts, moved_counts = find_runs(old_groups)
        old_groups = old_groups[run_starts]
        self.sizes[old_groups] = remaining_counts = (
            self.sizes[old_groups] - moved_counts
        )
        is_nonempty = remaining_counts > 0
        self.ending_at[(old_groups + remaining_counts - 1)[is_nonempty]] = old_groups[
            is_nonempty
        ]
        run_starts, sizes = find_runs(keys[order])
        self._add(
            parents,
            run_starts,
            sizes,
            concat_ranges(old_groups + remaining_counts, moved_counts)[run_starts],
        )

    def _add(
        self,
        members: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
        group_ids: np.ndarray,
    ) -> None:
        self.group_of[members] = group_ids.repeat(sizes)
        self.sizes[group_ids] = self._listed[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._firsts[group_ids] = self._used + run_starts
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)
