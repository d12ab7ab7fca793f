"""Vectorized tokenization of text batches into sequences of word hashes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_indices,
    mix64,
    lengths_to_offsets,
    span_hashes,
)
from wordtide.llm.batches import to_binary_column, flatten_bytes

_SPACE = ord(" ")

# Patterns for non-ASCII word separators and for scripts written without spaces.
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPT_CHAR = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps ``separators`` to spaces."""
    replacements = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(), replacements.encode()
    )


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(
    "".join(char for char in map(chr, range(128)) if not char.isalnum())
)


@dataclass(frozen=True)
class Sequences:
    """One sequence of 64-bit hashes per row: ``hashes[offsets[row] : offsets[row + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def grams(self, n: int) -> "Sequences":
        """Return the n-gram hashes of each row. Rows shorter than ``n`` yield an empty sequence."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for shift in range(n):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[shift : shift + count]
        lengths = np.maximum(self.lengths - n + 1, 0)
        row_indices, positions = expand_indices(lengths)
        return Sequences(
            mix64(hashes[self.offsets[row_indices] + positions]),
            lengths_to_offsets(lengths),
        )

    def narrowed(self) -> "Sequences":
        """Truncate the hashes to their low 32 bits, matching a pack/unpack round trip."""
        return Sequences(self.hashes & np.uint64(0xFFFFFFFF), self.offsets)

    def packed(self) -> pa.Array:
        """Serialize each row to binary with four bytes per hash, which is enough to distinguish words."""
        return to_binary_column(self.hashes.astype("<u4"), self.offsets)


def unpack_sequences(column: pa.Array) -> Sequences:
    """Deserialize a binary column produced by ``Sequences.packed``."""
    data, offsets = flatten_bytes(column)
    return Sequences(data.view("<u4").astype(np.uint64), offsets // 4)


@dataclass(frozen=True)
class Words(Sequences):
    """Word hashes with each word's start and end byte offsets within its text."""

    starts: np.ndarray
    ends: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and lower-case A-Z. Null texts yield no tokens."""
    return _tokenize(texts, _WHITESPACE_TABLE)


def tokenize_normalized(texts: pa.Array) -> Sequences:
    """Split texts into NFKC-normalized, lower-cased alphanumeric tokens. Null texts yield no tokens.

    In scripts written without spaces, each character is a token.
    """
    texts = pc.utf8_lower(pc.utf8_normalize(texts, "NFKC"))
    texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    return _tokenize(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_CHAR, r" \1 "),
        _PUNCTUATION_TABLE,
    )


def _tokenize(texts: pa.Array, translation_table: bytes) -> Words:
    data, bounds = flatten_bytes(texts)
    data = np.frombuffer(
        np.insert(data, bounds[1:], _SPACE).tobytes().translate(translation_table),
        np.uint8,
    )
    bounds = bounds + np.arange(len(bounds))
    token_bounds = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = token_bounds[::2]
    ends = token_bounds[1::2]
    offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(offsets))
    return Words(
        span_hashes(data, starts, ends - starts),
        offsets,
        starts - text_starts,
        ends - text_starts,
    )
