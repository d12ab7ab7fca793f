"""Helpers for applying NumPy functions to a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordtide.llm.arrays import changes, lengths_to_offsets

# Takes a record batch and returns the output columns in schema order.
BatchFunction = Callable[[pa.RecordBatch], Sequence]
# Takes all batches of a partition and yields the columns of each output batch.
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]]

# Small enough for a batch's intermediate arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19

# Spark sends Python up to 64 MiB per batch, and each task holds several off-heap copies. This lower limit applies
# unless the session already configures one. It does not affect results.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 7 << 20


def map_batches(
    df: DataFrame, func: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``func`` to batches of at most ``batch_bytes``. An oversized row gets its own batch."""
    return _apply(df, func, schema, batch_bytes, keys=())


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by ``keys``, which must be numeric and non-null.

    Small groups are batched into one call, so this scales to millions of groups. The caller must bound the group size.
    """
    return _apply(
        df.repartition(*keys).sortWithinPartitions(*keys),
        func,
        schema,
        BATCH_BYTES,
        keys,
    )


def map_partitions(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to the batches of each partition."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    conf = df.sparkSession.conf
    if conf.get(_TRANSFER_SETTING, None) is None:
        conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            columns = zip(result, arrow_schema.types, strict=True)
            yield pa.record_batch(
                [_to_arrow_array(values, dtype) for values, dtype in columns],
                schema=arrow_schema,
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most ``BATCH_BYTES``. An oversized row gets its own slice."""
    return _bisect_batch(batch, np.arange(len(batch) + 1), BATCH_BYTES)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of structs, returning the parent row indices and the structs. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pa.RecordBatch.from_struct_array(
        lists.flatten()
    )


def nest(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build ``num_lists`` lists of structs from field arrays sorted by parent index."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists)), structs
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per slice of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _apply(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    batch_bytes: int,
    keys: Sequence[str],
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in _rebatch_by_group(batches, keys) if keys else batches:
            starts = (
                np.flatnonzero(changes(*columns_to_numpy(batch, *keys)))
                if keys
                else np.arange(len(batch))
            )
            yield from map(
                func, _bisect_batch(batch, np.append(starts, len(batch)), batch_bytes)
            )

    return map_partitions(df, process_partition, schema)


def _to_arrow_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def _bisect_batch(
    batch: pa.RecordBatch, boundaries: np.ndarray, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Recursively bisect the rows spanned by ``boundaries`` until each slice fits ``max_bytes`` or cannot be split."""
    chunk = batch[boundaries[0] : boundaries[-1]]
    if len(boundaries) > 2 and chunk.nbytes > max_bytes:
        for first, last in pairwise((0, len(boundaries) // 2, len(boundaries) - 1)):
            yield from _bisect_batch(batch, boundaries[first : last + 1], max_bytes)
    elif len(chunk):
        yield chunk


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Align sorted batches to group boundaries, buffering each trailing group as it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = np.flatnonzero(changes(*columns_to_numpy(batch, *keys)))[-1]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
