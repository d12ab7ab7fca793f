"""Two-stage suffix sorting (Itoh and Tanaka, 1999), limited to a fixed depth and a subset of suffixes."""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wordtide.llm.arrays import changes, group_bounds

# Number of suffixes whose prefixes are copied at a time.
_SLICE_SIZE = 2048


def suffix_array(data: np.ndarray, selected: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions where ``selected`` is true, sorted by the first ``depth`` bytes of their suffixes.

    Only S-type suffixes (those smaller than their successor) are compared directly. The order of an L-type suffix is
    induced from its successor, so its successors up to the next S-type suffix are sorted as well.
    """
    if not selected.any():
        return np.zeros(0, np.int64)
    s_type = _is_s_type(data)
    # A suffix is also required if the nearest preceding selected or S-type position is a selected L-type one.
    last_marked = np.maximum.accumulate(
        np.where(selected | s_type, np.arange(len(data), dtype=np.int32), 0)
    )
    required = selected.copy()
    required[1:] |= (selected & ~s_type)[last_marked[:-1]]
    order = _induced_sort(
        data,
        _sort_directly(data, np.flatnonzero(required & s_type), depth),
        required & ~s_type,
    )
    return order[selected[order]]


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes in ``order``, capped at ``depth`` bytes."""
    prefixes = _prefixes(data, depth)
    lengths = np.zeros(max(len(order) - 1, 0), np.int64)
    for start in range(0, len(lengths), _SLICE_SIZE):
        rows = prefixes[order[start : start + _SLICE_SIZE + 1]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lengths[start : start + _SLICE_SIZE] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, depth
        )
    return np.minimum(lengths, len(data) - np.maximum(order[1:], order[:-1]))


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate((data, np.zeros(depth, np.uint8))), depth)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    The byte after a run of equal bytes determines the run's type. The last run is L-type because it is followed by
    the empty suffix, which sorts first.
    """
    starts, ends = group_bounds(changes(data))
    values = data[starts]
    return np.repeat(np.append(values[:-1] < values[1:], False), ends - starts)


def _sort_directly(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Stage 1: bucket suffixes by their first two bytes, then comparison-sort a few buckets at a time."""
    bucket = data[positions].astype(np.uint16) << 8 | data[positions + 1]
    bucket_order = np.argsort(bucket, kind="stable")
    positions = positions[bucket_order]
    bucket_starts = np.flatnonzero(changes(bucket[bucket_order]))
    prefixes = _prefixes(data, depth)
    for start, end in pairwise(
        [*bucket_starts[changes(bucket_starts // _SLICE_SIZE)], len(positions)]
    ):
        chunk = positions[start:end]
        chunk[:] = chunk[np.argsort(prefixes[chunk].view(f"V{depth}").ravel())]
    return positions


def _induced_sort(
    data: np.ndarray, sorted_s_type: np.ndarray, l_type: np.ndarray
) -> np.ndarray:
    """Stage 2: scan the first-byte buckets in order, enqueuing each L-type predecessor in its own bucket.

    Within a bucket, L-type suffixes come first, in FIFO order.
    """
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def enqueue_predecessors(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[l_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        starts, ends = group_bounds(changes(data[predecessors]))
        for byte, start, end in zip(
            data[predecessors[starts]].tolist(),
            starts.tolist(),
            ends.tolist(),
            strict=True,
        ):
            queues[byte].append(predecessors[start:end])

    def emit_suffixes(suffixes: np.ndarray) -> None:
        order.append(suffixes)
        enqueue_predecessors(suffixes)

    enqueue_predecessors(np.array([len(data)]))
    for byte, (start, end) in enumerate(
        pairwise(np.searchsorted(data[sorted_s_type], np.arange(257)).tolist())
    ):
        while queues[byte]:
            pending, queues[byte] = queues[byte], []
            emit_suffixes(np.concatenate(pending))
        if start < end:
            emit_suffixes(sorted_s_type[start:end])
    return np.concatenate(order)
