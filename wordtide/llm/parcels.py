"""Shuffle large numbers of small numeric records by packing several hundred into each row.

With one row per record, the time and space overhead of the row would far exceed that of its data. A *parcel* is a
packed row of records from a single ``bucket``, with bytes grouped by significance so that small values compress well.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.llm.arrays import changes, expand_indices, group_bounds
from wordtide.llm.batches import map_partitions, columns_to_numpy

PARCEL_SCHEMA = "bucket int, late boolean, records binary"

# Takes a list of a bucket's early parcels and an iterator over chunks of its late parcels, and yields output columns.
BucketFunction = Callable[[list[bytes], Iterator[list[bytes]]], Iterator[Sequence]]

_RECORDS_PER_PARCEL = 256


def pack(
    bucket: np.ndarray,
    columns: Sequence[np.ndarray],
    dtypes: str,
    late: np.ndarray | bool = False,
) -> tuple:
    """Pack records into the columns of ``PARCEL_SCHEMA``. ``dtypes`` has one NumPy type character per field."""
    sort_key = 2 * bucket.astype(np.int64) + late
    order = np.argsort(
        sort_key.astype(np.min_scalar_type(sort_key.max(initial=0))), kind="stable"
    )
    sort_key = sort_key[order]
    starts, ends = group_bounds(changes(sort_key))
    starts, ends = group_bounds(
        expand_indices(ends - starts)[1] % _RECORDS_PER_PARCEL == 0
    )
    records = serialize_records(
        [column[order] for column in columns], dtypes, starts, ends
    )
    return sort_key[starts] // 2, sort_key[starts] % 2 == 1, records


def serialize_records(
    columns: Sequence[np.ndarray], dtypes: str, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Serialize each ``[start, end)`` range of records into a single binary value."""
    fields = (
        column.astype(dtype) for column, dtype in zip(columns, dtypes, strict=True)
    )
    planes = np.vstack(
        [field.view(np.uint8).reshape(-1, field.itemsize).T.copy() for field in fields]
    )
    return [
        planes[:, start:end].tobytes()
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def unpack(parcels: Sequence[bytes], dtypes: str) -> list[np.ndarray]:
    """Deserialize records written by ``pack`` or ``serialize_records`` into one array per field."""
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    planes = np.hstack(
        [
            np.frombuffer(parcel, np.uint8).reshape(ends[-1], -1)
            for parcel in parcels or [b""]
        ]
    )
    return [
        data.T.copy().view(dtype).ravel()
        for data, dtype in zip(np.split(planes, ends[:-1]), dtypes, strict=True)
    ]


def map_buckets(parcels: DataFrame, func: BucketFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each bucket.

    Early records are buffered in memory, so the caller must limit their number. Late records are streamed and may be
    unbounded.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for _, chunks in groupby(_iter_bucket_chunks(batches), itemgetter(0)):
            yield from func(*_split_early_late(chunks))

    return map_partitions(
        parcels.repartition("bucket").sortWithinPartitions("bucket", "late"),
        process_partition,
        schema,
    )


def _iter_bucket_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, list[bytes]]]:
    for batch in batches:
        bucket, late = columns_to_numpy(batch, "bucket", "late")
        for start, end in zip(*group_bounds(changes(bucket, late)), strict=True):
            yield bucket[start], late[start], batch["records"][start:end].to_pylist()


def _split_early_late(
    chunks: Iterator[tuple[int, bool, list[bytes]]],
) -> tuple[list[bytes], Iterator[list[bytes]]]:
    early_parcels: list[bytes] = []
    for _, late, records in chunks:
        if late:
            return early_parcels, chain([records], map(itemgetter(2), chunks))
        early_parcels += records
    return early_parcels, iter(())
