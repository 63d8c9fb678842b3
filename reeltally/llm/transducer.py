"""Compile a byte-level BPE tokenizer into a deterministic transducer that emits token counts.

The transducer composes two state machines. The pre-tokenizer finds piece boundaries, buffering a few bytes of
lookahead. The merger tracks every tokenization that is still possible for the current piece; it is determinized by
subset construction and emits a token as soon as all candidates have one more. The full product automaton has far more
states than any corpus visits, so each transition is compiled lazily on first use and then costs one table lookup.
"""

import functools
import json
import math
from collections import defaultdict
from enum import Enum, auto

import numpy as np
from tokenizers import Tokenizer

from reeltally.llm.vocabulary import token_to_unicode, unspell

# End-of-text marker. This byte never occurs in valid UTF-8.
END = 0xFF

# A transition table entry is the next state's row offset (its index times 256) plus the emitted token count.
_STATE_STRIDE = 256
START_STATE = _STATE_STRIDE

# Contractions that the split pattern treats as separate pieces.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class _Kind(Enum):
    LETTER, NUMBER, OTHER, SPACE, SPECIAL, END = (auto() for _ in range(6))


# Control symbols that the pre-tokenizer emits alongside bytes: a piece boundary and a special token.
_CUT, _SPECIAL = -1, -2

# Pre-tokenizer state: the character kind that would continue the current piece, and the lookahead buffer.
SplitState = tuple[_Kind | None, bytes]

# Merger state: the last token and pending token count if the piece ended now, plus the partial token matches.
# Each partial match holds its prefix, a bitmask of candidate tokens, and the pending token count before it.
MergeState = tuple[bytes | None, int, tuple[tuple[bytes, int, int], ...]]
_NO_PIECE: MergeState = (None, 0, ())


class CountingTransducer:
    """Token-counting transducer for a `tokenizers` file with a plain byte-level BPE model."""

    def __init__(self, tokenizer_file: bytes):
        config = json.loads(tokenizer_file)
        tokenizer = Tokenizer.from_buffer(tokenizer_file)
        check_supported(config)
        self._splitter = _PreTokenizer(
            tokenizer, [token["content"].encode() for token in config["added_tokens"]]
        )
        self._merger = _BpeMerger(tokenizer, config["model"]["merges"])
        self._states: list = [None, ((None, b""), _NO_PIECE)]
        self.forget_all_but(START_STATE)

    def forget_all_but(self, state: int) -> int:
        """Clear the compiled states and return the new id of `state`. Invalidates all other ids but `START_STATE`."""
        retained_state, self._states = (
            self._states[state // _STATE_STRIDE],
            self._states[:2],
        )
        self._numbers = {self._states[1]: START_STATE}
        self._table = np.zeros(1024 * _STATE_STRIDE, np.int32)
        return self._number(retained_state)

    def __len__(self) -> int:
        return len(self._numbers)

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all byte chunks at once, each from its own state, and return the final states and token counts."""
        token_counts = np.zeros(len(chunks), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            table_indices = states + column
            entries = self._table.take(table_indices)
            if not entries.all():
                for table_index in set(table_indices[entries == 0].tolist()):
                    self._compile(table_index)
                entries = self._table.take(table_indices)
            token_counts += entries & (_STATE_STRIDE - 1)
            states = entries & -_STATE_STRIDE
        return states, token_counts

    def _compile(self, table_index: int) -> None:
        split_state, merge_state = self._states[table_index // _STATE_STRIDE]
        split_state, symbols = self._splitter.step(
            split_state, table_index % _STATE_STRIDE
        )
        total_tokens = 0
        for symbol in symbols:
            if symbol in (_CUT, _SPECIAL):
                merge_state, token_count = _NO_PIECE, merge_state[1] + (
                    symbol == _SPECIAL
                )
            else:
                merge_state, token_count = self._merger.step(merge_state, symbol)
            total_tokens += token_count
        if total_tokens >= _STATE_STRIDE:
            raise ValueError(
                "This vocabulary needs more lookahead than the transition table can record."
            )
        self._table[table_index] = (
            self._number((split_state, merge_state)) + total_tokens
        )

    def _number(self, state: tuple[SplitState, MergeState]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states) * _STATE_STRIDE)
        if state_id == len(self._states) * _STATE_STRIDE:
            self._states.append(state)
            if state_id == len(self._table):
                self._table.resize(state_id + 8192 * _STATE_STRIDE, refcheck=False)
        return state_id


def check_supported(config: dict) -> None:
    """Raise ValueError if the tokenizer uses a feature that the transducer would silently miscount."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[key]
        for token in config["added_tokens"]
        for key in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be compiled.")


class _PreTokenizer:
    """Byte-level state machine that applies the split pattern and matches special tokens."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[bytes]):
        self._pieces_of = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self.step = functools.lru_cache(maxsize=1 << 16)(self._step)

    def _step(self, state: SplitState, byte: int) -> tuple[SplitState, list[int]]:
        piece_kind, buffer = state[0], state[1] + bytes([byte])
        symbols: list[int] = []
        while current := self._first(buffer):
            kind, size = current
            continues_piece = kind is piece_kind
            next_kind = kind
            if kind is _Kind.SPACE:
                if not (lookahead := self._first(buffer[size:])):
                    break
                # The last whitespace before a visible character is split from its run; a space joins the next piece.
                if lookahead[0] in (_Kind.LETTER, _Kind.NUMBER, _Kind.OTHER):
                    continues_piece = False
                    next_kind = lookahead[0] if buffer.startswith(b" ") else None
            elif (
                buffer.startswith(b"'") and kind is _Kind.OTHER and not continues_piece
            ):
                if any(
                    contraction.startswith(buffer) and contraction != buffer
                    for contraction in _CONTRACTIONS
                ):
                    break
                if contraction := next(filter(buffer.startswith, _CONTRACTIONS), None):
                    size, next_kind = len(contraction), None
            if kind in (_Kind.SPECIAL, _Kind.END):
                symbols.append(_SPECIAL if kind is _Kind.SPECIAL else _CUT)
                next_kind = None
            else:
                symbols += buffer[:size] if continues_piece else [_CUT, *buffer[:size]]
            piece_kind, buffer = next_kind, buffer[size:]

        # End the piece early if the buffered character cannot continue it, so lookahead states need not track it.
        if current and current[0] is not piece_kind:
            symbols.append(_CUT)
            piece_kind = None
        return (piece_kind, buffer), symbols

    def _first(self, buffer: bytes) -> tuple[_Kind, int] | None:
        """Return the kind and byte length of the first character or special token, or None if more bytes are needed."""
        if not buffer or any(
            special.startswith(buffer) and special != buffer
            for special in self._specials
        ):
            return None
        if special := next(filter(buffer.startswith, self._specials), None):
            return _Kind.SPECIAL, len(special)
        if buffer[0] == END:
            return _Kind.END, 1
        size = 1 + sum(buffer[0] >= lead_byte for lead_byte in (0xC0, 0xE0, 0xF0))
        if len(buffer) < size:
            return None

        # Classify the character by which sample `tokenizers` joins it to, so that both use the same Unicode version.
        character = buffer[:size].decode(errors="replace")
        samples = {_Kind.LETTER: "a", _Kind.NUMBER: "1", _Kind.OTHER: "!"}
        kinds = (
            kind
            for kind, sample in samples.items()
            if len(self._pieces_of(sample + character)) == 1
        )
        return next(kinds, _Kind.SPACE), size


class _BpeMerger:
    """Applies BPE within a piece. A token sequence is the BPE output if and only if every adjacent pair is valid."""

    def __init__(self, tokenizer: Tokenizer, merges: list):
        self._ranks = {bytes([byte]): -1 for byte in range(256)}
        self._right_parts: dict[bytes, bytes] = {}
        self._extensions: dict[bytes, list[bytes]] = defaultdict(list)
        for rank, merge in enumerate(merges):
            left, right = map(
                unspell, merge.split(" ") if isinstance(merge, str) else merge
            )
            token = left + right
            if (
                token in self._ranks
                or left not in self._ranks
                or right not in self._ranks
            ):
                raise ValueError(
                    "Each merge must make a new token from two earlier ones."
                )
            self._ranks[token], self._right_parts[token] = rank, right
            self._extensions[left].append(token)

        # Once sorted, tokens that share a prefix form a contiguous range, so any subset is a bitmask over that range.
        tokenize = tokenizer.model.tokenize
        self._tokens = sorted(
            token
            for token in self._ranks
            if len(tokenize(token_to_unicode(token))) == 1
        )
        self._ranges: dict[bytes, tuple[int, int]] = {}
        for index, token in enumerate(self._tokens):
            for length in range(1, len(token) + 1):
                self._ranges[token[:length]] = (
                    self._ranges.get(token[:length], (index,))[0],
                    index + 1,
                )
        self._followers = functools.lru_cache(maxsize=1 << 16)(self._find_followers)
        self._grown_from = functools.cache(self._find_grown_from)

    def step(self, state: MergeState, byte: int) -> tuple[MergeState, int]:
        last_token, pending_count, partial_matches = state
        next_byte, extended_matches = bytes([byte]), []
        for prefix, allowed_mask, pending_before in partial_matches:
            if span := self._ranges.get(prefix + next_byte):
                allowed_mask = (allowed_mask >> (span[0] - self._ranges[prefix][0])) & (
                    (1 << (span[1] - span[0])) - 1
                )
                extended_matches.append(
                    (prefix + next_byte, allowed_mask, pending_before)
                )
        extended_matches.append(
            (next_byte, self._followers(last_token, next_byte), pending_count)
        )

        active_matches = []
        for prefix, allowed_mask, pending_before in extended_matches:
            if allowed_mask & 1 and self._tokens[self._ranges[prefix][0]] == prefix:
                last_token, pending_count, allowed_mask = (
                    prefix,
                    pending_before + 1,
                    allowed_mask ^ 1,
                )
            if allowed_mask:
                active_matches.append((prefix, allowed_mask, pending_before))
        emit_count = min(
            [
                pending_count,
                *(pending_before for _, _, pending_before in active_matches),
            ]
        )
        partial_matches = tuple(
            (prefix, allowed_mask, pending_before - emit_count)
            for prefix, allowed_mask, pending_before in active_matches
        )
        return (last_token, pending_count - emit_count, partial_matches), emit_count

    def _find_followers(self, last_token: bytes | None, next_byte: bytes) -> int:
        """Return a bitmask of the tokens that start with `next_byte` and can follow `last_token`.

        A token is excluded if a subtoken at its left edge would merge with one at the right edge of `last_token`
        before either has been merged within its own token.
        """
        start, stop = self._ranges[next_byte]
        allowed_mask = (1 << (stop - start)) - 1
        right_edge = last_token
        parent_rank = math.inf
        while right_edge:
            for merged_token in self._extensions.get(right_edge, ()):
                if (
                    merged_token[len(right_edge)] == next_byte[0]
                    and self._ranks[merged_token] < parent_rank
                ):
                    allowed_mask &= ~self._grown_from(
                        self._right_parts[merged_token], self._ranks[merged_token]
                    )
            right_edge, parent_rank = (
                self._right_parts.get(right_edge),
                self._ranks[right_edge],
            )
        return allowed_mask

    def _find_grown_from(self, left_edge: bytes, rank: int) -> int:
        """Return a bitmask of the tokens whose leftmost subtoken is still `left_edge` when merge `rank` is reached."""
        index = self._ranges.get(left_edge, (0,))[0]
        token_mask = (
            1 << (index - self._ranges[left_edge[:1]][0])
            if self._tokens[index] == left_edge
            else 0
        )
        for extension in self._extensions.get(left_edge, ()):
            if self._ranks[extension] >= rank:
                token_mask |= self._grown_from(extension, 0)
        return token_mask
