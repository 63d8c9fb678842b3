"""Secret detection using known credential patterns and a tokenizer-based randomness check. Requires no shuffle."""

import functools
import re
from collections.abc import Iterator

import tiktoken
from pyspark.sql import DataFrame

from reeltally.llm.batches import with_row_columns
from reeltally.llm.documents import sanitised_text
from reeltally.llm.vocabulary import (
    RANK_FILE,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Known credential patterns: assignments to a sensitive name, AWS access key ids and long hexadecimal strings.
_ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_CHARS = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# Allowlist of random-looking strings that are not secret: common digests (bare or prefixed), UUIDs and ULIDs.
_DIGEST = re.compile(
    r"(?ai)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:md5|sha1|sha256|sha384|sha512)[-=].+"
)
_PUBLIC_ID = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|\b0[0-9A-HJKMNP-TV-Z]{25}\b"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MIN_MEAN_NAME_PART = 4

_CHARS_PER_CALL = 1_000
_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int>>, redacted_text string"
)

Span = tuple[str, int, int]


def scan_secrets(
    docs: DataFrame,
    rank_path: str | None = None,
    min_chars: int = 20,
    max_chars_per_token: float = 2.0,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Detect secrets in each text, adding `secrets` and a `redacted_text` with each one replaced by `placeholder`.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points. Secrets are sorted by start, then by
    `KINDS` order. Different kinds may overlap, and overlapping or adjacent secrets share one placeholder.

    A `random` secret is a run of at least `min_chars` Base64 or Base64URL characters that averages fewer than
    `max_chars_per_token` characters per token (prose averages about four, Base64 about 1.4). Digests, public ids,
    numbers, identifiers and runs covered by a pattern match are excluded. A run counts as an identifier only if its
    alphabetic parts are long on average and themselves reach `max_chars_per_token`.

    Null or empty text yields no secrets and an empty `redacted_text`. Rows are processed independently, so ids and
    duplicates have no effect. Other columns pass through.
    """
    rank_file = read_vocabulary(rank_path, RANK_FILE)
    candidate_pattern = re.compile(
        rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}"
    )

    def is_compressible(parts: list[str]) -> bool:
        encoding = _load_encoding(rank_file)
        return sum(map(len, parts)) >= max_chars_per_token * sum(
            _count_word_tokens(part, encoding) for part in parts
        )

    def is_random(word: str) -> bool:
        if _is_public(word) or is_compressible([word]):
            return False
        # Separators and digits inflate the token count of identifiers such as `parseHttpResponse_v2`, so check the
        # alphabetic parts alone. An identifier's parts are long and compressible, a single-case key's are long but
        # not compressible, and a number has none.
        parts = _NAME_PART.findall(word)
        return sum(map(len, parts)) < _MIN_MEAN_NAME_PART * len(
            parts
        ) or not is_compressible(parts)

    def scan(text: str) -> tuple[list[Span], str]:
        random_spans = (
            ("random", *match.span())
            for match in candidate_pattern.finditer(text)
            if is_random(match[0])
        )
        spans = list(
            _sort_and_filter_spans([*_find_pattern_spans(text), *random_spans])
        )
        return spans, _redact(text, spans, placeholder)

    return with_row_columns(docs, sanitised_text(), scan, _SCHEMA)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    yield from (
        ("assign", *match.span())
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_VALUE_CHARS
    )
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX_RUN.finditer(text))


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans sorted by start and kind, dropping `random` spans contained in a pattern match."""
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind in PATTERN_KINDS or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _is_public(word: str) -> bool:
    """Return whether `word` is a digest or contains a UUID or ULID."""
    return bool(_DIGEST.fullmatch(word) or _PUBLIC_ID.search(word))


def _count_word_tokens(word: str, encoding: tiktoken.Encoding) -> int:
    """Count the tokens in `word`, encoding it in chunks because BPE can take quadratic time in the input length."""
    starts = range(0, len(word), _CHARS_PER_CALL)
    return sum(
        len(encoding.encode_ordinary(word[start : start + _CHARS_PER_CALL]))
        for start in starts
    )


@functools.lru_cache(maxsize=2)
def _load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = parse_ranks(rank_file)
    return tiktoken.Encoding(
        "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    unredacted_parts, max_end = [], 0
    for _, start, end in spans:
        if start > max_end or not unredacted_parts:
            unredacted_parts.append(text[max_end:start])
        max_end = max(max_end, end)
    return placeholder.join([*unredacted_parts, text[max_end:]])
