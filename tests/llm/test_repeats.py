import random
import re

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from reeltally.llm import repeats
from reeltally.llm.batches import flatten_bytes
from reeltally.llm.repeats import remove_duplicate_substrings
from reeltally.llm.suffix_array import build_suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support import create_df


def find_repeats_brute_force(texts: list[str | None], min_bytes: int) -> list[tuple]:
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                len(data),
                sum(removed_mask),
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
                kept_bytes,
            )
        )
    return results


def to_result_tuples(rows) -> list[tuple]:
    return [
        (
            row.n_bytes,
            row.n_removed,
            [tuple(span) for span in row.removed_spans],
            row.kept_bytes,
        )
        for row in rows
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes) | st.binary(),
        min_size=1,
        max_size=6,
    )
)
@example(
    [
        b"mississippi",
        b"",
        b"a" * 40,
        b"ab" * 30,
        b"abaababaabaab" * 5,
        bytes(range(256)),
        bytes(range(256))[::-1],
    ]
)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    suffixes = build_suffix_arrays(data, offsets)
    for text, start in zip(texts, offsets):
        assert list(suffixes[start : start + len(text)] - start) == sorted(
            range(len(text)), key=lambda i: text[i:]
        )


def test_removes_repeats_at_100_byte_threshold_without_crossing_document_boundaries(
    session,
):
    shared = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        f"<{shared}>",
        f"({shared[:99]})",
        f"é{shared}]",
        shared[:50],
        shared[50:],
        "z" * 101,
    ]
    rows = collect_sorted_by_doc_id(
        remove_duplicate_substrings(create_documents_df(session, texts))
    )
    assert [row.n_removed for row in rows] == [0, 0, 100, 0, 0, 100]
    assert to_result_tuples(rows)[2] == (103, 100, [(2, 102)], "é]".encode())


@pytest.mark.parametrize(
    "min_bytes, limit, piece",
    [(100, 16, 1 << 18), (100, 1, 256), (12, 2, 64), (1, 16, 1_024)],
)
def test_substring_deduplication_matches_brute_force(
    session, sample_texts, monkeypatch, min_bytes, limit, piece
):
    monkeypatch.setattr(repeats, "_PIECE_BYTES", piece)
    rng = random.Random(2)
    base = generate_text("base", 80)
    boilerplate = generate_text("banner", 13)
    variants = [
        base[: rng.randrange(500)] + rng.choice("#é") + base[rng.randrange(500) :]
        for _ in range(60)
    ]
    with_boilerplate = [
        f"{generate_text(seed, 9)} {boilerplate} {generate_text(-seed, 9)}"
        for seed in range(1, 120)
    ]
    periodic = [
        generate_text(seed, 3) + generate_text("unit", 30)[: rng.randint(1, 120)] * 6
        for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *with_boilerplate,
        *periodic,
        base,
        base,
        *sample_texts[:25],
    ]
    rng.shuffle(texts)
    rows = collect_sorted_by_doc_id(
        remove_duplicate_substrings(
            create_documents_df(session, texts), min_bytes, limit
        )
    )
    assert to_result_tuples(rows) == find_repeats_brute_force(texts, min_bytes)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(session):
    text = generate_text(1, 40)
    docs_df = create_df(
        session,
        [(None, text), (7, text), (7, text), (8, text)],
        "doc_id long, text string",
    )
    empty_flags = [
        (row.doc_id, row.kept_bytes == b"")
        for row in remove_duplicate_substrings(docs_df).collect()
    ]
    assert sorted(empty_flags, key=str) == [
        (7, False),
        (7, False),
        (8, True),
        (None, True),
    ]
