"""Utilities for zero-based, half-open text spans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.llm.arrays import lengths_to_offsets
from wordtide.llm.batches import (
    to_binary_column,
    flatten_bytes,
    columns_to_numpy,
    unnest,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def total_length(spans: Column | str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def covered(
    offsets: np.ndarray, spans: pa.ListArray, left_padding: int = 0
) -> np.ndarray:
    """Return a mask of the elements inside a span of their row, or up to ``left_padding`` elements before one.

    ``offsets`` gives the row boundaries.
    """
    row, spans = unnest(spans)
    start, end = columns_to_numpy(spans, "start", "end")
    start_counts, end_counts = (
        np.bincount(
            offsets[row] + boundary.clip(0, np.diff(offsets)[row]),
            minlength=offsets[-1] + 1,
        )
        for boundary in (start - left_padding, end)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def in_spans(row: np.ndarray, position: np.ndarray, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the positions that fall inside a span of their row."""
    span_row, spans = unnest(spans)
    start_keys, end_keys = (
        np.sort((span_row << 32) + boundary)
        for boundary in columns_to_numpy(spans, "start", "end")
    )
    search_keys = (row << 32) + position
    return np.searchsorted(start_keys, search_keys, "right") > np.searchsorted(
        end_keys, search_keys, "right"
    )


def remove_spans(
    texts: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Return each text's bytes with the given byte spans removed. Spans must be sorted and disjoint."""
    data, offsets = flatten_bytes(texts)
    boundaries = np.column_stack((offsets[row] + start, offsets[row] + end)).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_lengths = np.bincount(row, end - start, len(texts)).astype(np.int64)
    return to_binary_column(
        data[keep_mask], offsets - lengths_to_offsets(removed_lengths)
    )
