"""Find exact matches between each row's two sequences, avoiding quadratic time on repetitive input."""

import numpy as np
import pandas as pd

from wordtide.llm.arrays import (
    isin_by_group,
    expand_indices,
    lengths_to_offsets,
    salt_hashes,
)
from wordtide.llm.words import Sequences


class Matches:
    """Index of equal elements in ``a[row]`` and ``b[row]``. ``counts`` holds the match count per element of ``a``."""

    def __init__(self, a: Sequences, b: Sequences):
        self.row, self.position = expand_indices(a.lengths)
        other_row, self._other_position = expand_indices(b.lengths)
        self._other_name, unique_hashes = pd.factorize(salt_hashes(other_row, b.hashes))
        self._name = pd.Index(unique_hashes).get_indexer(
            salt_hashes(self.row, a.hashes)
        )
        self.counts = np.append(np.bincount(self._other_name), 0)[self._name]

    def runs(self, selected: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (row, x, y, length) for each maximal diagonal run of matches of the ``selected`` elements of ``a``."""
        codes = np.full(len(self._name), -1)
        codes[selected] = self._name[selected]
        (row, x, y), (_, last_x, _) = self._ends(codes, 1), self._ends(codes, -1)
        return row, x, y, last_x - x + 1

    def _ends(self, codes: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
        """Return the run endpoints (matches with no match ``step`` positions earlier), sorted by row and diagonal."""

        def pack_with_neighbour(
            values: np.ndarray, position: np.ndarray, sentinel: int
        ) -> np.ndarray:
            neighbour = np.where(
                np.roll(position, step) == position - step,
                np.roll(values, step),
                sentinel,
            )
            return (values << 32) + neighbour + 2

        indices = np.flatnonzero(codes >= 0)
        keys = pack_with_neighbour(codes, self.position, -1)[indices]
        other_keys = pack_with_neighbour(self._other_name, self._other_position, -2)
        order = np.flatnonzero(np.isin(self._other_name, codes[indices]))
        order = order[np.argsort(other_keys[order])]
        # Matches that also share the element's neighbour are contiguous after sorting, so skip them as one range.
        bounds = codes[indices] << 32, keys, keys + 1, (codes[indices] + 1) << 32
        start, skip_start, skip_end, end = np.searchsorted(other_keys[order], bounds)
        element, offset = expand_indices(end - start - (skip_end - skip_start))
        match = start[element] + offset
        match += np.where(
            match < skip_start[element], 0, (skip_end - skip_start)[element]
        )
        row = self.row[indices[element]]
        x = self.position[indices[element]]
        y = self._other_position[order[match]]
        order = np.lexsort((x, x - y, row))
        return row[order], x[order], y[order]


def find_similar_rows(
    a: Sequences, b: Sequences, anchors: np.ndarray, min_length: int, min_ratio: float
) -> np.ndarray:
    """Return the rows where a span of ``a`` sufficiently overlaps ``b``.

    The span must contain an anchor and have at least ``min_length`` elements. Its first element, its last element
    and at least ``min_ratio`` of all its elements must occur in ``b``. ``anchors`` are sorted indices into
    ``a.hashes``.
    """
    row, position = expand_indices(a.lengths)
    match_idx = np.flatnonzero(
        isin_by_group(row, a.hashes, expand_indices(b.lengths)[0], b.hashes)
    )
    row = row[match_idx]
    position = position[match_idx]
    # A span meets min_ratio if the prefix score has no net decrease over it. Each row starts below all earlier scores.
    prefix_score = (
        np.arange(len(match_idx))
        - min_ratio * position
        - 2 * lengths_to_offsets(a.lengths + 1)[row + 1]
    )
    start = np.searchsorted(
        -np.minimum.accumulate(prefix_score), -(prefix_score + 1 - min_ratio + 1e-6)
    )
    has_anchor = np.searchsorted(anchors, match_idx[start]) < np.searchsorted(
        anchors, match_idx, "right"
    )
    return np.unique(row[has_anchor & (match_idx - match_idx[start] + 1 >= min_length)])
