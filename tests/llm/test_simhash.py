import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reeltally.llm.documents import TABLES
from reeltally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    fingerprint,
    golay_index,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def compute_reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(components[node]) for node in nodes}


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "An even number here", generate_text(1, 300)],
    ids=len,
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text, 3) % 2**64 == compute_reference_simhash(text)


def test_word_and_one_bit_neighbours_decode_to_one_or_six_golay_codewords():
    words = np.random.default_rng(1).integers(0, 1 << 23, 3_000)
    indices = golay_index(
        words[:, None] ^ np.array([0, *(1 << bit for bit in range(23))])
    )
    assert (
        {len(set(row)) for row in indices} == {1, 6}
        and 0 <= indices.min()
        and indices.max() < 4_096
    )


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(2, 1_000), (2, 3), (2, 0), (1, 3)]
)
def test_edges_yield_same_components_as_brute_force(
    session, max_distance, bucket_limit
):
    rng = random.Random(2)

    def flip_random_bits(centre: int, num_bits: int) -> int:
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(200)]
    nodes = {
        *centres,
        *(flip_random_bits(centre, rng.randint(1, 3)) for centre in centres),
    }
    nodes = [
        node - 2**63
        for node in nodes
        | {flip_random_bits(centres[0] ^ 0xFFFF, rng.randint(2, 4)) for _ in range(300)}
    ]
    reference_edges = [
        pair
        for pair in combinations(nodes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    edges = collect_sorted_rows(
        find_near_duplicate_edges(
            create_df(session, zip(nodes), "node long"), max_distance, bucket_limit
        )
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_reference_components(nodes, edges) == find_reference_components(
        nodes, reference_edges
    )


def test_near_duplicate_groups_match_brute_force(session, sample_texts):
    long_text = generate_text(3, 1_500)
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts[:60],
        long_text,
        long_text.upper(),
        *(f"{long_text} {generate_text(seed, seed)}" for seed in range(25)),
    ]
    fingerprints = [compute_reference_simhash(text or "") for text in texts]
    reference_edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = find_reference_components(range(len(texts)), reference_edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in reference_edges)
    rows = collect_sorted_by_doc_id(
        group_near_duplicates(create_documents_df(session, texts))
    )
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == list(
        zip(fingerprints, expected.values())
    )
    assert [row.doc_id for row in rows if row.representative] == sorted(
        set(expected.values())
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(session):
    a, b, c, d = (generate_text(seed, 30) for seed in range(4))
    rows = [
        (5, a, "fr"),
        (5, a, "en"),
        (5, a, "en"),
        (None, a, "de"),
        (5, b, None),
        (None, c, "en"),
        (None, c, "en"),
    ]
    rows += [(9, d, "en"), (-3, d, "es")]
    docs_df = create_df(
        session, [(*row, None, None) for row in rows], TABLES["documents"]
    )
    deduplicated_rows = [row[:3] for row in drop_near_duplicates(docs_df).collect()]
    assert sorted(deduplicated_rows, key=str) == sorted(
        [rows[1], rows[4], rows[5], rows[8]], key=str
    )
