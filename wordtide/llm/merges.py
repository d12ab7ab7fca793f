"""Vectorized byte-level BPE merges over batches of text pieces."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from wordtide.llm.arrays import GOLDEN_RATIO_64, expand_indices, lengths_to_offsets
from wordtide.llm.batches import flatten_bytes

# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max

# Matrix widths for length bucketing. The number of merge iterations grows with the width, so longer pieces use a heap.
_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)


class MergeTable:
    """Linear-probing hash table of merge ranks for all token pairs whose concatenation is in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        missing = [byte for byte in range(256) if bytes([byte]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary has no token for byte {missing[0]}")
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        self._bits = (3 * len(merged) + 1).bit_length()
        self._pairs, self._ranks = np.full(1 << self._bits, -1), np.full(
            1 << self._bits, _NO_RANK, np.int32
        )

        pairs, slots = self._hashed(left, right)
        while len(pairs):
            is_empty = self._pairs[slots] == -1
            self._pairs[slots[is_empty]] = pairs[is_empty]
            inserted = self._pairs[slots] == pairs
            self._ranks[slots[inserted]] = merged[inserted]
            pairs = pairs[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) % len(self._pairs)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank, which is also the id of the merged token."""
        pairs, slots = self._hashed(left.ravel(), right.ravel())
        pending = np.arange(len(pairs))
        while len(pending):
            slot_pairs = self._pairs[slots[pending]]
            pending = pending[(slot_pairs != pairs[pending]) & (slot_pairs != -1)]
            slots[pending] = (slots[pending] + 1) % len(self._pairs)
        return self._ranks[slots].reshape(left.shape)

    def apply(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece as a list of token ids."""
        data, offsets = flatten_bytes(pieces)
        # Each piece's byte ids are overwritten in place with its token ids, followed by padding.
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        bucket = np.searchsorted(_WIDTHS, lengths)
        for bucket_idx, width in enumerate(_WIDTHS):
            piece_indices = np.flatnonzero(bucket == bucket_idx)
            row, column = expand_indices(lengths[piece_indices])
            positions = offsets[piece_indices][row] + column
            matrix = np.full((len(piece_indices), width + 2), _NO_RANK, np.int32)
            matrix[row, column + 1] = ids[positions]
            ids[positions] = self._merge_rows(matrix)[row, column + 1]
        for piece_idx in np.flatnonzero(bucket == len(_WIDTHS)):
            self._merge_long(ids[offsets[piece_idx] : offsets[piece_idx + 1]])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids != _NO_RANK)[offsets], ids[ids != _NO_RANK]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Repeatedly merge the leftmost lowest-rank pair in each row, moving finished rows to the result.

        The first and last columns are padding, so a merged token always has two neighbours.
        """
        result, out_row = np.full_like(ids, _NO_RANK), np.arange(len(ids))
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            best = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), best]
            active = merged != _NO_RANK
            result[out_row[~active], : ids.shape[1]] = ids[~active]
            ids, ranks, out_row, best, merged = (
                values[active] for values in (ids, ranks, out_row, best, merged)
            )

            prefix_mask = np.arange(ranks.shape[1]) <= best[:, None]
            row = np.arange(len(ids))
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[row, best] = merged
            ranks[row, best - 1] = self.rank(ids[row, best - 1], merged)
            ranks[row, best] = self.rank(merged, ids[row, best + 1])
        return result

    def _merge_long(self, ids: np.ndarray) -> None:
        """Merge a single piece in place in O(n log n), using the same merge order as ``_merge_rows``."""
        tokens = [*ids.tolist(), _NO_RANK]
        ranks = [*self.rank(ids[:-1], ids[1:]).tolist(), _NO_RANK]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 2))
        rank_cache: dict[tuple[int, int], int] = {}
        heap = [rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = rank, _NO_RANK, _NO_RANK
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                pair = tokens[left], tokens[next_pos[left]]
                if pair not in rank_cache:
                    rank_cache[pair] = self.rank(*np.array(pair)[:, None]).item()
                ranks[left] = rank_cache[pair]
                if ranks[left] != _NO_RANK:
                    heapq.heappush(heap, ranks[left] << 32 | left)
        ids[:] = tokens[:-1]

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = left.astype(np.int64) << 32 | right
        return pairs, (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)
