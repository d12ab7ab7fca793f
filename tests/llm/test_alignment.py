"""Tests for aligning long and periodic sequences."""

from wordtide.llm import alignment
from wordtide.llm.alignment import Alignment, ChainAligner


def test_repeated_gap_is_aligned_once(monkeypatch):
    calls = []
    original_wavefronts = alignment._wavefronts
    monkeypatch.setattr(
        alignment,
        "_wavefronts",
        lambda a, b: calls.append(a) or original_wavefronts(a, b),
    )
    a = [*range(9), 20] * 500
    b = [*range(9), 21] * 500
    alignments = ChainAligner(0.8, 10).align(
        a, b, [(start, start, 9) for start in range(0, 5000, 10)]
    )
    assert alignments == {Alignment(0, 4999, 0, 4999, 499)}
    assert len(calls) < 5


def test_anchor_extends_across_entire_near_duplicate():
    a = list(range(2000))
    b = [-1 if word % 50 == 25 else word for word in a]
    assert ChainAligner(0.8, 10).align(a, b, [(1000, 1000, 4)]) == {
        Alignment(0, 2000, 0, 2000, 40)
    }
