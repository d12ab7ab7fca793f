"""Collinear chaining of the exact matches between two sequences."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

# An exact match as (x, y, length), starting at ``x`` in one sequence and at ``y`` in the other.
Anchor = tuple[int, int, int]

_EMPTY_ENTRY = (float("-inf"), -1)


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, item) entries."""

    def __init__(self, size: int):
        self._nodes = [_EMPTY_ENTRY] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def best_before(self, index: int) -> tuple[float, int]:
        best = _EMPTY_ENTRY
        while index:
            best = max(best, self._nodes[index])
            index -= index & -index
        return best


def chains(anchors: Sequence[Anchor], gap_cost: float) -> Iterator[list[Anchor]]:
    """Partition the anchors into collinear chains, yielding the highest-scoring chain first.

    A chain's score is its total anchor length minus ``gap_cost`` for each element skipped in either sequence.
    The gap penalty separates into one term per anchor, so a sweep along x finds each anchor's best
    predecessor with one prefix-maximum query over y, in O(n log n) overall.
    """
    y_ends = sorted({y + length for _, y, length in anchors})
    pending = sorted(
        range(len(anchors)),
        key=lambda idx: anchors[idx][0] + anchors[idx][2],
        reverse=True,
    )
    tree = PrefixMaxTree(len(y_ends))
    scores = [0.0] * len(anchors)
    predecessors = [-1] * len(anchors)

    for idx in sorted(range(len(anchors)), key=anchors.__getitem__):
        x, y, length = anchors[idx]
        while True:
            prev_x, prev_y, prev_length = anchors[prev_idx := pending[-1]]
            if prev_x + prev_length > x:
                break
            adjusted_score = scores[prev_idx] + gap_cost * (
                prev_x + prev_y + 2 * prev_length
            )
            tree.offer(
                bisect_left(y_ends, prev_y + prev_length),
                (adjusted_score, pending.pop()),
            )
        adjusted_score, prev_idx = tree.best_before(bisect_right(y_ends, y))
        gain = adjusted_score - gap_cost * (x + y)
        scores[idx], predecessors[idx] = (
            (length + gain, prev_idx) if gain > 0 else (length, -1)
        )

    visited = {-1}
    for idx in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]
