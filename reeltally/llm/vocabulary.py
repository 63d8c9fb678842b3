"""Vocabulary files for byte-level tokenizers. Files are read on the driver and shipped to executors with the tasks."""

import base64
import os
from pathlib import Path

# Pre-tokenization regex. Byte-level BPE only merges within the pieces it produces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def _build_byte_characters() -> str:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point above Latin-1."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return "".join(
        chr(256 + invisible_bytes.index(byte)) if byte in invisible_bytes else chr(byte)
        for byte in range(256)
    )


BYTE_CHARACTERS = _build_byte_characters()
_CHARACTER_BYTES = {
    ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
}


def token_to_unicode(token: bytes) -> str:
    """Convert a token to the string form used in vocabulary files, with one character per byte."""
    return token.decode("latin-1").translate(BYTE_CHARACTERS)


def unspell(spelling: str) -> bytes:
    """Convert a vocabulary string back to token bytes. Inverse of `token_to_unicode`."""
    return spelling.translate(_CHARACTER_BYTES).encode("latin-1")


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` under the TOKENIZER_DIR environment variable if no path is given."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a tiktoken rank file into a token-to-rank mapping. Ranks also serve as token ids."""
    lines = (line.split() for line in rank_file.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
