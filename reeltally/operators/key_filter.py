"""A Bloom filter for selecting rows by key from a large table without shuffling it."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from reeltally.workspace import computed_once

# Limits on the filter's rows (each an index and a 64-bit word) and on the number of keys it is built from. The
# false positive rate is about 0.1% at 8 million keys and 2% at 25 million.
FILTER_WORDS = 1 << 22
MAX_PROBE_ROWS = 25_000_000

# Each key sets four bits in its word, each indexed by the six hash bits starting at one of these offsets.
_BIT_CHOICES = (32, 38, 44, 50)


class KeyFilter:
    """A Bloom filter over the id columns `keys` in `probe`, which is counted first and should be cheap to read.

    If the probe exceeds `MAX_PROBE_ROWS`, no filter is broadcast. Every row is then treated as "maybe present"
    and passed on to the downstream shuffle.
    """

    def __init__(self, probe: DataFrame, keys: Sequence[str]):
        self._keys, self._words = keys, None
        if probe.count() <= MAX_PROBE_ROWS:
            words = self._located(probe).groupBy("_word").agg(bit_or("_bits"))
            self._words = words.toDF("_filter_word", "_filter_bits")

    @contextmanager
    def built_once(self) -> Iterator["KeyFilter"]:
        """Reuse the filter across all actions in the block instead of rebuilding it from the probe for each."""
        with nullcontext() if self._words is None else computed_once(self._words):
            yield self

    def maybe_present(self, df: DataFrame) -> DataFrame:
        """Return all rows of `df` whose key is in the probe, plus any false positives."""
        return df if self._words is None else self._join(df, "semi")

    def surely_absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that `maybe_present` excludes."""
        return df.limit(0) if self._words is None else self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = expr("_word = _filter_word AND _bits & _filter_bits = _bits")
        return (
            self._located(df)
            .join(broadcast(self._words), join_condition, how)
            .drop("_word", "_bits")
        )

    def _located(self, df: DataFrame) -> DataFrame:
        """Add each key's word index (from the low bits of its hash) and bitmask (from the high bits)."""
        keys_sql = ", ".join(f"bigint({key})" for key in self._keys)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({keys_sql}), {offset}) & 63))"
            for offset in _BIT_CHOICES
        )
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({keys_sql}), {FILTER_WORDS}) AS _word",
            f"{mask_sql} AS _bits",
        )
