"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pandas as pd

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand sequence lengths into each element's sequence index and position within that sequence."""
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(lengths)[group_ids]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_bounds(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each group, given a mask marking each group's first row."""
    bounds = np.flatnonzero(np.append(is_group_start, True))
    return bounds[:-1], bounds[1:]


def group_min(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the minimum integer in each group, or the dtype's maximum for empty groups."""
    minimums = np.full(num_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Group IDs and positions must be between 0 and 2**31."""
    base = group_ids.astype(np.int64) << 32
    order = np.argsort(base + starts, kind="stable")
    max_ends = np.maximum.accumulate((base + ends)[order])
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (base + starts)[order][1:] > max_ends[:-1]
    run_starts, run_ends = group_bounds(is_run_start)
    return (
        group_ids[order[run_starts]],
        starts[order[run_starts]],
        max_ends[run_ends - 1] - base[order[run_starts]],
    )


def sliding(ufunc: np.ufunc, values: np.ndarray, window_size: int) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` over a sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = ufunc(values[:-step], values[step:])
        current_size = current_size + step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def salt_hashes(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt 64-bit hashes with their group ID so that they match only within a group."""
    return hashes.view(np.uint64) + group_ids.astype(np.uint64) * GOLDEN_RATIO_64


def isin_by_group(
    group_ids: np.ndarray,
    hashes: np.ndarray,
    other_group_ids: np.ndarray,
    other_hashes: np.ndarray,
) -> np.ndarray:
    """Check whether each 64-bit hash appears in ``other_hashes`` under the same group ID."""
    return (
        pd.Index(pd.unique(salt_hashes(other_group_ids, other_hashes))).get_indexer(
            salt_hashes(group_ids, hashes)
        )
        >= 0
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (lengths + 7) >> 3
    span_ids, block_indices = expand_indices(block_counts)
    remaining = lengths[span_ids] - 8 * block_indices
    blocks = (
        _uint64_windows(data)[starts[span_ids] + 8 * block_indices]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(blocks ^ (remaining.astype(np.uint64) * GOLDEN_RATIO_64)),
        lengths_to_offsets(block_counts)[:-1],
    )


def window_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` bytes."""
    current_size = min(window_size, 8)
    hashes = mix64(
        (
            _uint64_windows(data)[: max(len(data) - current_size + 1, 0)]
            & _LOW_BYTE_MASKS[current_size]
        )
        + GOLDEN_RATIO_64
    )
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), step, 1 << 64))
        hashes = hashes[:-step] * multiplier + hashes[step:]
        current_size = current_size + step
    return hashes


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
