"""An incremental table that appends batches as segments and periodically compacts adjacent ones."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from reeltally.sources.filesystem import NewFolder, StoragePath
from reeltally.sources.stored import BucketedTable, StoredTable
from reeltally.sources.tables import create_empty_df


def make_max_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner for non-decreasing counts that keeps the max row per key, comparing columns left to right."""

    def combine(df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in keys))
        return (
            df.groupBy(*keys)
            .agg(F.max(values).alias("greatest"))
            .select(*keys, "greatest.*")
        )

    return combine


def make_sum_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner for deltas that sums all non-key columns per key."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class _BatchSegment(NamedTuple):
    """A directory that holds batches `first` through `last`, inclusive."""

    first: int
    last: int


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table: `layout` stores each batch as a Parquet segment, and `combine` yields one row per key.

    A batch retried after a failure overwrites its own segment and reads its initial state using `before`.
    This makes `foreachBatch` sinks exactly-once. At `max_folders` the newest segments are compacted. A large segment
    is included only once the newer ones add up to its size, so write amplification is logarithmic.

    Superseded segments are retained for in-flight readers until the next compaction, which deletes those created by
    this instance. Segments from earlier runs are never deleted; `superseded` lists those a retention job can remove.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]
    layout: Callable[[SparkSession, str, StructType], StoredTable | BucketedTable] = (
        StoredTable
    )
    max_folders: int = 24
    _own_folders: dict[str, NewFolder] = field(
        default_factory=dict, repr=False, compare=False
    )

    def commit(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write `df`, which must have at most one row per key, as a batch and return it read back from storage."""
        live_segments = self._live(batch_no)
        if len(live_segments) >= self.max_folders:
            sizes = [
                StoragePath(self.spark, self._location(segment)).size()
                for segment in live_segments
            ]
            start_candidates = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self._merge(live_segments[next(start_candidates, -2) :])
        return self._write(_BatchSegment(batch_no, batch_no), df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot prior to batch `before`, which must be the last or next batch."""
        return self._combined(self._live(before))

    def uncombined(self, before: int | None = None) -> DataFrame:
        """Return the stored rows, possibly several per key, for callers that filter them before combining."""
        return self._rows(self._live(before))

    def compact(self) -> None:
        """Compact all segments into one that any Parquet reader can use directly. Call this only between runs."""
        self._merge(self._live(None))

    def last_batch(self) -> int | None:
        return max((segment.last for segment in self._finished()), default=None)

    def superseded(self) -> list[str]:
        """Return the paths of segments no longer needed by new readers or by a retry of the last batch."""
        required = {*self._live(None), *self._live(self.last_batch())}
        return [
            self._location(segment)
            for segment in self._finished()
            if segment not in required
        ]

    def _merge(self, segments: list[_BatchSegment]) -> None:
        if len(segments) < 2:
            return
        for location in self._own_folders.keys() & self.superseded():
            self._own_folders.pop(location).remove()
        self._write(
            _BatchSegment(segments[0].first, segments[-1].last),
            self._combined(segments),
        )

    def _write(self, segment: _BatchSegment, df: DataFrame) -> DataFrame:
        location = self._location(segment)
        if not StoragePath(self.spark, location).exists():
            self._own_folders[location] = NewFolder(self.spark, location)
        self.layout(self.spark, location, self.schema).overwrite(
            df.select(*self.schema.names)
        )
        StoragePath(self.spark, f"{location}/_FINISHED").write_text()
        return self._rows([segment])

    def _rows(self, segments: list[_BatchSegment]) -> DataFrame:
        dfs = [
            self.layout(self.spark, self._location(segment), self.schema).read()
            for segment in segments
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self.spark, self.schema)
        )

    def _combined(self, segments: list[_BatchSegment]) -> DataFrame:
        return (
            self.combine(self._rows(segments)).select(*self.schema.names)
            if len(segments) > 1
            else self._rows(segments)
        )

    def _location(self, segment: _BatchSegment) -> str:
        return f"{self.path}/{segment.first:010d}-{segment.last:010d}"

    def _finished(self) -> list[_BatchSegment]:
        markers = StoragePath(self.spark, f"{self.path}/*/_FINISHED").matches()
        return [
            _BatchSegment(*map(int, marker.split("/")[-2].split("-")))
            for marker in markers
        ]

    def _live(self, before: int | None) -> list[_BatchSegment]:
        """Return the committed segments not covered by a larger segment, oldest first."""
        live: list[_BatchSegment] = []
        for segment in sorted(
            self._finished(), key=lambda segment: (segment.first, -segment.last)
        ):
            if (before is None or segment.last < before) and not (
                live and segment.last <= live[-1].last
            ):
                live.append(segment)
        return live
