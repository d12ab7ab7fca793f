"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with each minimum in a compact floating-point encoding.

The leading bits of a hash select its bucket. Each bucket encodes the minimum of the remaining bits in a 16-bit
register: the number of leading zeros plus one, then the ten bits after the first set bit. Empty buckets store 0.
"""

import numpy as np

from wordtide.llm.arrays import GOLDEN_RATIO_64, mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_EMPTY = np.iinfo(np.uint64).max

# Fixed pseudorandom probe order for each bucket, used to find a non-empty register during densification.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
).astype(np.uint8)

# Lower bounds of the intervals in which binary fractions have the same number of leading zeros.
_OCTAVES = 0.5 ** np.arange(1, 41)


def sketch(set_idx: np.ndarray, hashes: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set, given the set index and hash of each element."""
    minima = np.full(num_sets * BUCKETS, _EMPTY, np.uint64)
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    np.minimum.at(minima, set_idx * BUCKETS + bucket, hashes << np.uint64(BUCKET_BITS))
    # A double represents the top 53 bits exactly.
    fraction, exponent = np.frexp(((minima >> np.uint64(11)) | np.uint64(1)) * 2.0**-53)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.where(
        minima == _EMPTY, 0, (1 - exponent) << MANTISSA_BITS | mantissa
    )
    return registers.astype("<u2").reshape(num_sets, BUCKETS)


def band_keys(registers: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """Hash each LSH band of registers. Sets with Jaccard similarity J collide with probability J ** band_rows.

    Empty buckets are densified first (Shrivastava, 2017); otherwise small sets would match on empty registers.
    """
    densified = registers[:, : bands * band_rows].astype(np.uint64)
    row, bucket = np.nonzero((densified == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER.T:
        if not len(row):
            break
        source_bucket = source_buckets[bucket]
        source_register = registers[row, source_bucket]
        densified[row, bucket] = source_register | (source_bucket ^ bucket) << 16
        row = row[source_register == 0]
        bucket = bucket[source_register == 0]
    keys = np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for offset in range(band_rows):
        keys = mix64(keys + densified[:, offset::band_rows])
    return keys.view(np.int64)


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint, non-empty sets of the given sizes."""
    rate = sizes[:, None] / BUCKETS
    other_rate = other_sizes[:, None] / BUCKETS
    total_rate = rate + other_rate
    density = (
        rate
        * other_rate
        / total_rate
        * (np.exp(-total_rate * _OCTAVES) - np.exp(-2 * total_rate * _OCTAVES))
    )
    return BUCKETS * (density * _OCTAVES).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's collision-corrected Jaccard estimate and the number of buckets occupied in either sketch."""
    num_matches = ((registers == other_registers) & (registers != 0)).sum(axis=1)
    num_occupied = ((registers | other_registers) != 0).sum(axis=1)
    return (
        np.maximum(num_matches - expected_collisions(sizes, other_sizes), 0)
        / num_occupied,
        num_occupied,
    )
