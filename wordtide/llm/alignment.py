"""Pairwise alignment of word hash sequences, using anchor chains or Smith-Waterman local alignment."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np

from wordtide.llm.chaining import Anchor

# Per-word Smith-Waterman scores.
MATCH, MISMATCH, GAP = 2, -1, -1

# Initial window size, in words, for extending an alignment.
_FIRST_LOOK = 100
_REMEMBERED = 4096


@dataclass(frozen=True)
class Alignment:
    """An alignment of ``a[start:end]`` to ``b[other_start:other_end]``.

    ``edits`` counts word substitutions, insertions and deletions.
    """

    start: int
    end: int
    other_start: int
    other_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / (self.end - self.start)


class ChainAligner:
    """Aligns the gaps between anchors and extends both ends while maintaining ``min_identity``.

    The alignment is split at any gap that needs more than ``max_gap_edits`` edits.
    """

    def __init__(self, min_identity: float, max_gap_edits: int):
        self.min_identity = min_identity
        self.max_gap_edits = max_gap_edits
        # Cache results, since periodic text repeats the same gaps and end extensions.
        self._gap_edits, self._end = map(
            lru_cache(_REMEMBERED), (edit_distance, self._extension)
        )

    def align(
        self, a: list[int], b: list[int], chain: Sequence[Anchor]
    ) -> set[Alignment]:
        alignments = set()
        for anchors, edits in self._bridged(a, b, chain):
            candidate = self._extended(a, b, anchors[0], anchors[-1], edits)
            if candidate.identity >= self.min_identity:
                alignments.add(candidate)
            else:
                alignments.update(
                    self._extended(a, b, anchor, anchor, 0) for anchor in anchors
                )
        return alignments

    def _bridged(
        self, a: list[int], b: list[int], chain: Sequence[Anchor]
    ) -> Iterator[tuple[list[Anchor], int]]:
        anchors, edits = [chain[0]], 0
        for anchor in chain[1:]:
            x, y, length = anchors[-1]
            gaps = tuple(a[x + length : anchor[0]]), tuple(b[y + length : anchor[1]])
            cost = self._gap_edits(*gaps, self.max_gap_edits)
            if cost is None:
                yield anchors, edits
                anchors, edits, cost = [], 0, 0
            anchors.append(anchor)
            edits += cost
        yield anchors, edits

    def _extended(
        self, a: list[int], b: list[int], first: Anchor, last: Anchor, edits: int
    ) -> Alignment:
        x = first[0]
        y = first[1]
        x_end = last[0] + last[2]
        y_end = last[1] + last[2]
        left, other_left, left_edits = self._outward(
            lambda n: (_before(a, x, n), _before(b, y, n))
        )
        right, other_right, right_edits = self._outward(
            lambda n: (a[x_end : x_end + n], b[y_end : y_end + n])
        )
        return Alignment(
            x - left,
            x_end + right,
            y - other_left,
            y_end + other_right,
            edits + left_edits + right_edits,
        )

    def _outward(
        self, get_windows: Callable[[int], tuple[list[int], list[int]]]
    ) -> tuple[int, int, int]:
        """Extend one end of an alignment, growing the window only if the search reaches its boundary."""
        window_size = _FIRST_LOOK
        while True:
            a, b = get_windows(window_size)
            if max(len(a), len(b)) < window_size and not self._may_extend(a, set(b)):
                return 0, 0, 0
            best, searched_length = self._end(tuple(a), tuple(b))
            if searched_length < window_size:
                return best
            window_size *= 4

    def _extension(
        self, a: Sequence[int], b: Sequence[int]
    ) -> tuple[tuple[int, int, int], int]:
        """Return the prefix lengths and edit count that maximize the unused edit budget, and the length searched."""
        best, max_slack = (0, 0, 0), 0.0
        for edits, wavefront in enumerate(_wavefronts(a, b)):
            max_offset = max(wavefront.values())
            slack = max_offset * (1 - self.min_identity) - edits
            if slack >= max_slack:
                diagonal = min(
                    (diagonal for diagonal, x in wavefront.items() if x == max_offset),
                    key=abs,
                )
                best = (max_offset, max_offset + diagonal, edits)
                max_slack = slack
            if max_offset == len(a) or slack < max_slack - self.max_gap_edits / 2:
                break
        return best, max_offset + edits + 1

    def _may_extend(self, a: list[int], b_words: set[int]) -> bool:
        """Check whether any prefix could fit its edit budget, given that each word not in ``b_words`` costs an edit."""
        slack = 1e-9
        min_slack = (self.min_identity - 1) * len(a)
        for word in a:
            slack += (word in b_words) - self.min_identity
            if slack >= 0 or slack < min_slack:
                break
        return slack >= 0


def _before(words: list[int], place: int, length: int) -> list[int]:
    return words[max(place - length, 0) : place][::-1]


def edit_distance(a: Sequence[int], b: Sequence[int], limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``."""
    if max(len(a), len(b)) - sum(map(set(b).__contains__, a)) > limit:
        return None
    for edits, wavefront in zip(range(limit + 1), _wavefronts(a, b), strict=False):
        if wavefront.get(len(b) - len(a)) == len(a):
            return edits
    return None


def _wavefronts(a: Sequence[int], b: Sequence[int]) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest offset in ``a`` after 0, 1, 2, ... edits from the origin (Ukkonen, 1985)."""
    wavefront = {0: -1}
    for edits in count():
        previous, wavefront = wavefront, {}
        for diagonal in range(max(-edits, -len(a)), min(edits, len(b)) + 1):
            x = max(
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal + 1, -1) + 1,
                previous.get(diagonal - 1, 0),
            )
            diagonal_end = min(len(a), len(b) - diagonal)
            while x < diagonal_end and a[x] == b[x + diagonal]:
                x += 1
            wavefront[diagonal] = min(x, diagonal_end)
        yield wavefront


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, item_end, end = _best_cell(item, passage)
    _, _, length = _best_cell(item[:item_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the scoring matrix's first maximum, keeping only one row in memory."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(item, 1):
        scores[1:] = np.maximum(
            scores[:-1] + np.where(passage == word, MATCH, MISMATCH), scores[1:] + GAP
        )
        # With a linear gap penalty, the horizontal recurrence reduces to a running maximum.
        scores = (
            np.maximum.accumulate(np.maximum(scores, 0) - gap_penalties) + gap_penalties
        )
        column = scores.argmax()
        if scores[column] > best[0]:
            best = int(scores[column]), row, int(column)
    return best
