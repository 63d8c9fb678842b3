"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches and without a shuffle."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    raise_error,
    split,
    transform,
    unhex,
    when,
)
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from reeltally.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    with_batch_columns,
)
from reeltally.llm.documents import sanitised_text
from reeltally.llm.vocabulary import (
    RANK_FILE,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    token_to_unicode,
    unspell,
)

_WORDS_PER_CALL = 2_000

# Lookup table of the possible UTF-8 leading bytes of a Unicode whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3])


def encode_documents(
    docs: DataFrame, rank_path: str | None = None, with_offsets: bool = False
) -> DataFrame:
    """Tokenize each text using a tiktoken rank file, without special tokens, and add `token_ids` and `n_tokens`.

    `with_offsets` adds `token_starts` and `token_ends`: each token's character span in code points, end exclusive.
    If a character is split across tokens, each of their spans includes it. Null or empty text has no tokens.
    Rows are processed independently, so ids and duplicates do not matter; other columns pass through.
    """
    rank_file = read_vocabulary(rank_path, RANK_FILE)

    def encode(texts: pa.Array) -> list[pa.Array]:
        data, text_offsets = flatten_bytes(texts)
        ids, offsets = _encode(rank_file, data, text_offsets)
        spans = (
            _compute_character_spans(
                data, text_offsets, _get_token_sizes(rank_file)[ids], offsets
            )
            if with_offsets
            else ()
        )
        return [
            to_list_array(ids, offsets),
            pa.array(np.diff(offsets)),
            *(to_list_array(bounds, offsets) for bounds in spans),
        ]

    schema = (
        "token_ids array<int>, n_tokens long"
        + ", token_starts array<int>, token_ends array<int>" * with_offsets
    )
    return with_batch_columns(docs, sanitised_text(), encode, schema)


def decode_documents(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Decode `token_ids`, adding the exact bytes as `decoded_bytes` and the text as `decoded_text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids begin
    or end mid-character, its bytes are kept and the text shows U+FFFD. Null ids are skipped and null lists decode
    to empty output; an out-of-vocabulary id raises an error.

    The lookup is a Spark expression, so a task that encodes and decodes needs no second Python worker.
    """
    tokens = _build_token_bytes(read_vocabulary(rank_path, RANK_FILE)).to_pylist()
    hex_tokens = split(lit(",".join(token.hex() for token in tokens)), ",")

    def lookup_token_hex(token_id: Column) -> Column:
        unknown_id_error = raise_error(
            concat(lit("The vocabulary has no token "), token_id.cast("string"))
        )
        return coalesce(
            get(hex_tokens, token_id), when(token_id.isNotNull(), unknown_id_error)
        )

    joined_hex = coalesce(
        array_join(transform("token_ids", lookup_token_hex), ""), lit("")
    )
    decoded = encoded.withColumn("decoded_bytes", unhex(joined_hex))
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def pack_token_ids(encoded: DataFrame) -> DataFrame:
    """Add `packed_ids`: `token_ids` serialized as little-endian uint32, the layout training loaders memory-map."""

    def pack(id_lists: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_lists(id_lists)
        return [to_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)]

    return with_batch_columns(encoded, col("token_ids"), pack, "packed_ids binary")


@functools.lru_cache(maxsize=2)
def build_tokenizer(rank_file: bytes) -> Tokenizer:
    """Build a tokenizer that, like tiktoken, merges the adjacent pair whose concatenated bytes have the lowest rank."""
    vocab = _build_vocab(rank_file)
    splits = (
        (token[:i], token[i:])
        for token in sorted(vocab, key=vocab.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in vocab and right in vocab
    ]
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def _build_vocab(rank_file: bytes) -> dict[str, int]:
    return {
        token_to_unicode(token): rank for token, rank in parse_ranks(rank_file).items()
    }


@functools.lru_cache(maxsize=2)
def _build_token_bytes(rank_file: bytes) -> pa.Array:
    """Build an array of token bytes indexed by id, by inverting the vocabulary's byte-to-Unicode mapping."""
    tokens = {
        token_id: unspell(token) for token, token_id in _build_vocab(rank_file).items()
    }
    return pa.array(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        pa.large_binary(),
    )


def _get_token_sizes(rank_file: bytes) -> np.ndarray:
    return np.diff(flatten_bytes(_build_token_bytes(rank_file))[1])


def _encode(
    rank_file: bytes, data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text's ids.

    The split pattern always starts a pre-token at a space followed by a non-whitespace character. Splitting there
    lets a batch encode each distinct word once, and keeps tokenizer calls small regardless of text length.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    tokenizer = build_tokenizer(rank_file)
    distinct_words = words.dictionary.cast(pa.string())
    ids = []
    for start in range(0, len(distinct_words), _WORDS_PER_CALL):
        word_batch = (
            distinct_words.slice(start, _WORDS_PER_CALL)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids += tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        ).ids
    ids = np.array(ids, np.int32)

    id_offsets = np.searchsorted(
        lengths_to_offsets(_get_token_sizes(rank_file)[ids]),
        flatten_bytes(distinct_words)[1],
    )
    word_indices = words.indices.to_numpy()
    token_counts = np.diff(id_offsets)[word_indices]
    return (
        ids[concat_ranges(id_offsets[word_indices], token_counts)],
        lengths_to_offsets(token_counts)[np.searchsorted(word_offsets, text_offsets)],
    )


def _compute_character_spans(
    data: np.ndarray,
    text_offsets: np.ndarray,
    token_sizes: np.ndarray,
    id_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert the byte sizes of consecutive tokens to start and end code point offsets within each text."""
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80).astype(np.int32)
    byte_offsets = lengths_to_offsets(token_sizes)
    text_starts = char_offsets[text_offsets[:-1]].repeat(np.diff(id_offsets))
    return (
        char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
        char_offsets[byte_offsets[1:]] - text_starts,
    )
