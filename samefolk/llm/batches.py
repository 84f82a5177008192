"""Helpers for running NumPy code over size-limited Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
ROW_BYTES = 64

# A task holds several copies of each batch outside the JVM heap; Spark's default limit is 64 MB.
ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

Kernel = Callable[[pa.Array], dict]


def slices(
    arrays: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield row-aligned slices of string or binary arrays, up to ``slice_bytes`` plus one row."""
    for array in arrays:
        row_sizes = pc.binary_length(array).to_numpy().astype(np.int64) + ROW_BYTES
        for start, end in iter_key_runs(
            (np.cumsum(row_sizes) - row_sizes) // slice_bytes
        ):
            yield array.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain Arrow's pooled memory.
    pa.default_memory_pool().release_unused()


def apply_arrow_kernel(
    column: Column,
    make_kernel: Callable[[], Kernel],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel, created once per task, to non-null values and return a struct column."""
    _limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for chunk in slices(arrays, slice_bytes):
            yield pa.record_batch(kernel(chunk), schema=arrow_schema).to_struct_array()

    # The UDF is deterministic; marking it otherwise stops the optimiser duplicating it in filters.
    return arrow_udf(compute, spark_schema).asNondeterministic()(column)


def map_arrow_batches(
    df: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` on batches of ``BATCH_BYTES``, for large rows such as full documents."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(function, schema)


def iter_key_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and end indices of each run of consecutive equal keys."""
    boundaries = 1 + np.flatnonzero(
        np.any([key[1:] != key[:-1] for key in keys], axis=0)
    )
    return pairwise([0, *boundaries.tolist(), len(keys[0])] if len(keys[0]) else [])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's contiguous bytes, and the string offsets."""
    binary_array = array.cast(pa.large_binary())
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(np.asarray(offsets, np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Spark reads it at execution time."""
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, BATCH_BYTES)
