import os
import random
import struct

import pytest
import tiktoken
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from reeltally.llm.byte_bpe import decode_documents, encode_documents, pack_token_ids
from reeltally.llm.vocabulary import (
    RANK_FILE,
    SPLIT_PATTERN,
    TOKENIZER_FILE,
    parse_ranks,
    read_vocabulary,
    token_to_unicode,
    unspell,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
)
from tests.support import get_final_plan, create_df

TEXT_FRAGMENTS = [*" \n\t\xa0 \u3000\x1c'sa1!é日🎬-", "  ", "'ll", "The", "—", "aaaa"]


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    code_points = [
        code_point
        for code_point in range(0, 0x32000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))) for _ in range(1_000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "".join(
            f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
        ),
    ]


def test_byte_to_unicode_mapping_is_printable_and_reversible():
    encoded = token_to_unicode(bytes(range(256)))
    assert (
        encoded.isprintable()
        and token_to_unicode(b" a\n") == "ĠaĊ"
        and unspell(encoded) == bytes(range(256))
    )


@pytest.mark.parametrize("rank_name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(session, sample_texts, rank_name):
    path = f"{os.environ['TOKENIZER_DIR']}/{rank_name}"
    texts = generate_edge_case_texts() + sample_texts
    ranks = parse_ranks(read_vocabulary(path, rank_name))
    reference_tokenizer = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = collect_sorted_by_doc_id(
        pack_token_ids(
            decode_documents(
                encode_documents(create_documents_df(session, texts), path), path
            )
        )
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        assert row.token_ids == reference_tokenizer.encode_ordinary(text)
        assert row.packed_ids == struct.pack(f"<{row.n_tokens}I", *row.token_ids)
        assert (row.decoded_bytes, row.decoded_text) == (text.encode(), text)


def test_offsets_match_huggingface_tokenizers(session):
    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary(None, TOKENIZER_FILE))
    reference_tokenizer.encode_special_tokens = True
    for row in encode_documents(
        create_documents_df(session, generate_edge_case_texts()[:300]),
        with_offsets=True,
    ).collect():
        assert (
            list(zip(row.token_starts, row.token_ends))
            == reference_tokenizer.encode(row.text or "").offsets
        )


def test_decode_preserves_bytes_of_partial_utf8_characters(session):
    (token_ids,) = (
        encode_documents(create_documents_df(session, ["a🎬"]))
        .select("token_ids")
        .first()
    )
    tokens_df = create_df(
        session,
        enumerate([token_ids[:-1], token_ids[-1:], None, [None, token_ids[0]]]),
        "doc_id int, token_ids array<int>",
    )
    head, tail, null_array, null_element = collect_sorted_by_doc_id(
        decode_documents(tokens_df)
    )
    assert head.decoded_bytes + tail.decoded_bytes == "a🎬".encode()
    assert [row.decoded_text for row in (head, tail, null_array, null_element)] == [
        "a\ufffd",
        "\ufffd",
        "",
        "a",
    ]


def test_round_trip_uses_one_python_worker_per_task(session):
    decoded_df = decode_documents(
        encode_documents(create_documents_df(session, ["one two"]), with_offsets=True)
    )
    assert get_final_plan(decoded_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("token_id", [-1, 10**6])
def test_decode_raises_on_out_of_vocabulary_id(session, token_id):
    with pytest.raises(PySparkException, match=f"no token {token_id}"):
        decode_documents(
            create_df(session, [([0, token_id],)], "token_ids array<int>")
        ).collect()
