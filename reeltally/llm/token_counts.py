"""Token counting with a compiled transducer, without materializing tokens or shuffling.

Texts are split into fixed-size chunks that run through the transducer as one batch. Each chunk yields a map from
its entry state to its exit state and emitted token count. Map composition is associative, so a parallel prefix scan
combines a text's chunks in a logarithmic number of rounds.
"""

import functools
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reeltally.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    with_batch_columns,
)
from reeltally.llm.documents import sanitised_text
from reeltally.llm.transducer import (
    END,
    START_STATE,
    CountingTransducer,
    check_supported,
)
from reeltally.llm.vocabulary import TOKENIZER_FILE, read_vocabulary

_CHUNK_BYTES = 256
_CONTEXT_BYTES = 24
_CHUNKS_PER_SCAN = 2_048

# A worker clears its compiled state cache above this many states, which take about 1.5 kB each.
_MAX_STATES = 100_000

# A chunk index and a state are packed into one integer, with the state in these low bits.
_STATE_BITS = 32
_STATE_MASK = (1 << _STATE_BITS) - 1


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = 1024
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) for each full text.

    Counts match the `tokenizers` library for a byte-level BPE file, with no tokens added and no truncation. A
    special token's string counts as one token. A null or empty text has zero bytes and zero tokens. Rows are
    processed independently, so ids and duplicates have no effect; other columns pass through.
    """
    tokenizer_file = read_vocabulary(tokenizer_path, TOKENIZER_FILE)
    check_supported(json.loads(tokenizer_file))

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        data, offsets = flatten_bytes(texts)
        return [
            pa.array(np.diff(offsets)),
            pa.array(scan_counts(_compile_transducer(tokenizer_file), data, offsets)),
        ]

    docs_with_counts = with_batch_columns(
        docs, sanitised_text(), count_batch, "n_bytes long, n_tokens long"
    )
    return docs_with_counts.withColumn("over_limit", col("n_tokens") > limit)


@functools.lru_cache(maxsize=1)
def _compile_transducer(tokenizer_file: bytes) -> CountingTransducer:
    return CountingTransducer(tokenizer_file)


def scan_counts(
    transducer: CountingTransducer,
    data: np.ndarray,
    offsets: np.ndarray,
    chunk_bytes: int = _CHUNK_BYTES,
) -> np.ndarray:
    """Return the token count of each text in `data`, delimited by `offsets`."""
    lengths = np.diff(offsets)
    chunk_offsets = lengths_to_offsets(lengths // chunk_bytes + 1)
    chunk_lengths = np.full(chunk_offsets[-1], chunk_bytes)
    chunk_lengths[chunk_offsets[1:] - 1] = lengths % chunk_bytes
    chunks = np.full((len(chunk_lengths), chunk_bytes), END, np.uint8)
    chunks[np.arange(chunk_bytes) < chunk_lengths[:, None]] = data

    token_offsets = np.zeros(len(chunks) + 1, np.int64)
    total_tokens = 0
    state = START_STATE
    for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        if len(transducer) > _MAX_STATES:
            state = transducer.forget_all_but(state)
        entry_keys, exit_keys, counts = _compose_state_maps(
            _build_state_maps(
                transducer, chunks[start : start + _CHUNKS_PER_SCAN], state
            )
        )
        entry_index = np.searchsorted(entry_keys, state)
        total_tokens = total_tokens + counts[entry_index]
        state = exit_keys[entry_index] & _STATE_MASK
        is_start_state = entry_keys & _STATE_MASK == START_STATE
        token_offsets[start + (entry_keys[is_start_state] >> _STATE_BITS)] = (
            total_tokens - counts[is_start_state]
        )
    return np.diff(token_offsets[chunk_offsets[:-1]], append=total_tokens)


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> np.ndarray:
    """Build all chunks' state maps as three rows: sorted entry keys, exit keys into the next chunk, token counts.

    A map only needs to cover its chunk's reachable entry states. The preceding bytes (the context) almost always
    determine that state. When they do not, as in a long run of one letter, every exit state of the previous map is
    added to all chunks with the same context at once, repeating until no exit state is missing.
    """
    contexts = np.roll(chunks[:, -_CONTEXT_BYTES:], 1, axis=0)
    _, context_ids, sizes = np.unique(
        contexts.view(f"S{contexts.shape[1]}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    chunks_by_context = np.argsort(context_ids, kind="stable")
    context_offsets = lengths_to_offsets(sizes)
    predicted_states = np.append(
        initial_state,
        transducer.run(contexts[1:], np.full(len(chunks) - 1, START_STATE))[0],
    )

    state_maps = np.empty((3, 0), np.int64)
    entry_keys = (np.arange(len(chunks)) << _STATE_BITS) + predicted_states
    while len(entry_keys):
        chunk_indices = entry_keys >> _STATE_BITS
        exit_states, counts = transducer.run(
            chunks[chunk_indices], entry_keys & _STATE_MASK
        )
        exit_keys = ((chunk_indices + 1) << _STATE_BITS) + exit_states
        state_maps = np.concatenate(
            [state_maps, [entry_keys, exit_keys, counts]], axis=1
        )
        is_missing = (chunk_indices + 1 < len(chunks)) & ~np.isin(
            exit_keys, state_maps[0]
        )
        missing_contexts, missing_states = np.unique(
            [context_ids[chunk_indices[is_missing] + 1], exit_states[is_missing]],
            axis=1,
        )
        candidate_keys = (
            chunks_by_context[
                concat_ranges(
                    context_offsets[missing_contexts], sizes[missing_contexts]
                )
            ]
            << _STATE_BITS
        ) + missing_states.repeat(sizes[missing_contexts])
        entry_keys = np.setdiff1d(candidate_keys, state_maps[0])
    return state_maps[:, np.argsort(state_maps[0])]


def _compose_state_maps(state_maps: np.ndarray) -> np.ndarray:
    """Compose the maps in place by pointer jumping until each spans the last chunk. Every round doubles the span."""
    entry_keys, exit_keys, counts = state_maps
    while len(incomplete := np.flatnonzero(exit_keys <= entry_keys[-1])):
        successors = np.searchsorted(entry_keys, exit_keys[incomplete])
        counts[incomplete], exit_keys[incomplete] = (
            counts[incomplete] + counts[successors],
            exit_keys[successors],
        )
    return state_maps
