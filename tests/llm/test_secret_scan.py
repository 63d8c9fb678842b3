"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import hashlib
import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from reeltally.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
)

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_pattern_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_leftmost_and_short_matches_are_dropped(session):
    rng = random.Random(1)
    fragments = [
        "Token",
        "api_KEY",
        "paſſwd",
        "secret=",
        " : ",
        "abc",
        "AKIA",
        "X" * 8,
        "0123456789ab",
        *'=" 🎬',
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)),
    ]
    rows = collect_sorted_by_doc_id(scan_secrets(create_documents_df(session, texts)))
    detected_spans = [
        [tuple(secret) for secret in row.secrets if secret.kind != "random"]
        for row in rows
    ]
    assert detected_spans == [find_pattern_spans(text or "") for text in texts]
    assert {kind for spans in detected_spans for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_strings_by_tokenization(session):
    rng = random.Random(2)
    keys = [
        base64.urlsafe_b64encode(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(300)
    ]
    rows = collect_sorted_by_doc_id(
        scan_secrets(
            create_documents_df(session, [f"é uses {key}, it says" for key in keys])
        )
    )
    detected = [
        row.secrets == [("random", 7, 7 + len(key))] for row, key in zip(rows, keys)
    ]
    assert sum(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "alphabet",
    [
        ascii_uppercase + "234567",
        ascii_lowercase + digits,
        ascii_lowercase,
        ascii_uppercase,
    ],
)
def test_single_case_keys_are_not_misclassified_as_identifiers(session, alphabet):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=32)) for _ in range(500)
    ]  # Fake keys for testing.
    rows = collect_sorted_by_doc_id(
        scan_secrets(
            create_documents_df(session, [f"é uses {key}, it says" for key in keys])
        )
    )
    detected = [
        row.secrets == [("random", 7, 39)]
        and row.redacted_text == "é uses [REDACTED], it says"
        for row in rows
    ]
    assert sum(detected) >= 0.95 * len(keys)


def test_no_false_positives_on_digests_uuids_identifiers_or_prose(
    session, sample_texts
):
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        "/orders/3f2b8c1e-9d4a-4e7b-a6c5-0b1d2e3f4a5b",
        "parseHTTPResponseHeaders_v2 MAX_RETRIES_PER_REQUEST usr/share/xkcd/qzvbnm/index",
        "Donaudampfschifffahrtsgesellschaft 123456789012345678901",
        "one1two2three3four4five5six6",
    ]
    prose_only = [text for text in sample_texts if not find_pattern_spans(text)]
    assert [
        row.text
        for row in scan_secrets(
            create_documents_df(session, non_secrets + prose_only)
        ).collect()
        if row.secrets
    ] == []


def test_overlapping_secrets_share_one_placeholder(session):
    texts = [
        f"🎬 token = {'ab12' * 7} and AKIA{'Z9' * 8}.",
        "passwd:hunter22",
        "nothing here",
        None,
    ]
    redacted = [
        row.redacted_text
        for row in collect_sorted_by_doc_id(
            scan_secrets(create_documents_df(session, texts), placeholder="#")
        )
    ]
    assert redacted == ["🎬 # and #.", "#", "nothing here", ""]
