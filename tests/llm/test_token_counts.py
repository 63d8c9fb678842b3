import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import token_counts
from reeltally.llm.batches import flatten_bytes
from reeltally.llm.token_counts import count_tokens, scan_counts
from reeltally.llm.transducer import CountingTransducer
from reeltally.llm.vocabulary import TOKENIZER_FILE, read_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u3000\x1c'<|>strevlmd1!é日🎬-=",
    "  ",
    "'re",
    "aaa",
    "The",
    "<|endoftext|>",
    "<|endoftext|",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_vocabulary(None, TOKENIZER_FILE))


@pytest.fixture(scope="module")
def agrees(library):
    transducer = CountingTransducer(read_vocabulary(None, TOKENIZER_FILE))

    def assert_counts_match(texts: list[str], chunk_bytes: int = 256) -> None:
        counts = scan_counts(transducer, *flatten_bytes(pa.array(texts)), chunk_bytes)
        assert counts.tolist() == [len(library.encode(text)) for text in texts]

    return assert_counts_match


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    ),
    chunk_bytes=st.sampled_from([1, 3, 16, 256]),
)
def test_counts_match_reference_tokenizer_for_any_chunk_size(
    agrees, texts, chunk_bytes
):
    agrees(texts, chunk_bytes)


def test_counts_match_for_long_runs_with_prefix_dependent_state(agrees):
    agrees(
        [
            prefix + unit * 3_001 + "x"
            for unit in (*"a-=0 \né", "ab", "'s")
            for prefix in ("", " x")
        ]
    )


def test_counts_match_for_consecutive_vocabulary_tokens(agrees, library):
    agrees(
        [
            library.decode(list(range(start, start + 200)))
            for start in range(0, 50_000, 200)
        ]
    )


def test_state_cache_eviction_does_not_change_counts(agrees, sample_texts, monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_STATES", 10)
    monkeypatch.setattr(token_counts, "_CHUNKS_PER_SCAN", 5)
    agrees([*sample_texts[:3], *EDGE_CASE_TEXTS[1:]], chunk_bytes=32)


def test_counts_documents_without_truncation_and_flags_over_limit(
    session, library, sample_texts
):
    texts = [" the" * 1_024, " the" * 1_025, *EDGE_CASE_TEXTS, *sample_texts]
    rows = collect_sorted_by_doc_id(count_tokens(create_documents_df(session, texts)))
    expected = [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in texts
    ]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected
    assert [row.over_limit for row in rows[:3]] == [False, True, False]


def test_rejects_non_byte_level_tokenizer(session):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(session, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )
