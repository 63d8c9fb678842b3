"""Helpers for applying Python functions to size-limited Arrow batches, plus shared array utilities."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reeltally.llm.documents import unique_column_name
from reeltally.workspace import ship_library

BATCH_BYTES = 4 << 20

# An odd constant with well-mixed bits (2^64 divided by the golden ratio), for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_batch_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` to `df`. `compute` maps a batch of `source` values to one array per column."""
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield pa.StructArray.from_arrays(compute(chunk), output_schema.names)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    temp_column = unique_column_name(df, "computed")
    df = df.withColumn(temp_column, compute_udf.asNondeterministic()(source))
    return df.withColumns(
        {field: col(temp_column)[field] for field in output_schema.names}
    ).drop(temp_column)


def with_row_columns(
    df: DataFrame, source: Column, compute: Callable[..., tuple], schema: str
) -> DataFrame:
    """Like `with_batch_columns`, but `compute` maps a single value to a tuple."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))
    return with_batch_columns(
        df,
        source,
        lambda batch: pa.array(
            [compute(value) for value in batch.to_pylist()], arrow_type
        ).flatten(),
        schema,
    )


def map_batches(
    df: DataFrame,
    convert: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch of `df` through `convert`, which returns a dict of columns with any number of rows."""
    ship_library(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, max_bytes):
                yield pa.RecordBatch.from_pydict(convert(chunk), arrow_schema)

    return df.mapInArrow(convert_batches, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))


def split_batch(
    batch: pa.Array | pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve `batch` until each chunk is a single row or fits in `max_bytes`."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), max_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), max_bytes)
    elif len(batch):
        yield batch


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and n + 1 offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and n + 1 offsets of numeric `lists`. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. The inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment `lengths` to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    ends = lengths.cumsum()
    indices = (starts + lengths - ends).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal `values`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    bounds = is_boundary.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive 64-bit hashes."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += second
    mixed *= _HASH_MULTIPLIER
    return mixed
