"""Byte-level BPE encoding and decoding from a ranks file, producing the same token ids as tiktoken.

Texts are pre-tokenized with a regex, and merges run once per distinct piece in a batch. Special tokens are not
supported and are encoded as ordinary text. No shuffle is needed: rows are processed independently, regardless of their
ids. Null text is treated as empty.
"""

import base64
import os
from collections.abc import Mapping
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import lengths_to_offsets
from wordtide.llm.batches import to_binary_column, flatten_bytes, map_batches
from wordtide.llm.corpus import select_texts
from wordtide.llm.merges import MergeTable

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default ranks.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches have fewer distinct pieces per byte, but a batch needs about 20x its size in memory.
_BATCH_BYTES = 3 << 20


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = DEFAULT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._merges = MergeTable(ranks)
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = DEFAULT_PATTERN
    ) -> Self:
        """Load a file with one base64 token and rank per line, by default from the ``TOKENIZER_DIR`` directory.

        Only the driver needs access to the file.
        """
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning its ``doc_id`` and token ``ids``."""

        def encode_batch(batch: pa.RecordBatch) -> tuple:
            return batch["doc_id"], self.encode_texts(batch["text"])

        return map_batches(
            select_texts(docs),
            encode_batch,
            "doc_id long, ids array<int>",
            _BATCH_BYTES,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids``, returning ``doc_id`` and the ``decoded`` bytes (null if any token id is null or unknown)."""

        def decode_batch(batch: pa.RecordBatch) -> tuple:
            return batch["doc_id"], self.decode_ids(batch["ids"])

        ids_df = encoded_df.select(
            F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
        )
        return map_batches(
            ids_df, decode_batch, "doc_id long, decoded binary", _BATCH_BYTES
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each document in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` bytes."""

        def run_batch(batch: pa.RecordBatch) -> tuple:
            ids = self.encode_texts(batch["text"])
            return batch["doc_id"], ids, self.decode_ids(ids)

        return map_batches(
            select_texts(docs),
            run_batch,
            "doc_id long, ids array<int>, decoded binary",
            _BATCH_BYTES,
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts by splitting them into chunks and then pieces, deduplicating at each level."""
        chunks, text_offsets = self._chunks(texts)
        chunks = chunks.dictionary_encode()
        matches = [
            self._pattern.findall(chunk)
            for chunk in chunks.dictionary.cast(pa.string()).to_numpy(False)
        ]
        pieces = pa.array(matches, pa.list_(pa.string()))
        indexed_pieces = pieces.flatten().cast(pa.large_binary()).dictionary_encode()

        piece_ids = self._encode_pieces(indexed_pieces.dictionary)
        chunk_ids = _concat_lists(
            piece_ids.take(indexed_pieces.indices), pieces.offsets
        )
        return _concat_lists(chunk_ids.take(chunks.indices), text_offsets)

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary()))

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no regex match can cross, returning the chunks and each text's chunk offset.

        The default pattern never matches across a visible ASCII character followed by a space.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pattern.pattern == DEFAULT_PATTERN:
            is_boundary[1:-1] = (
                (data[1:] == ord(" "))
                & (data[:-1] > ord(" "))
                & (data[:-1] <= ord("~"))
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_column(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary becomes one token, even if BPE merges would not produce it."""
        ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        singletons = pa.ListArray.from_arrays(np.arange(len(ids) + 1), ids)
        encodings = pa.concat_arrays(
            [singletons, self._merges.apply(pieces.filter(ids < 0))]
        )
        return encodings.take(
            np.where(ids < 0, len(ids) + np.cumsum(ids < 0) - 1, np.arange(len(ids)))
        )


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
