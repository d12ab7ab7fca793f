"""Document quality classifier using multiple-instance learning, with each document as a bag of passages.

The full text is split into evenly sized passages. Features cover character classes, word lengths, hashed words
and repetition, and a gated attention network learns to weight the passages from document-level labels alone.
Null or empty text is treated as one empty passage. Rows are scored independently, regardless of their ids.
"""

import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    changes,
    expand_indices,
    lengths_to_offsets,
)
from wordtide.llm.attention import GatedAttention, TrainingConfig
from wordtide.llm.batches import to_binary_column, flatten_bytes, map_batches, nest
from wordtide.llm.corpus import resolve_labels, select_texts
from wordtide.llm.words import tokenize_whitespace
from wordtide.storage import small_frame, stored, temporary_tables

_BYTE_CLASSES = [
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    *(character.encode() for character in " \n" + string.punctuation),
    bytes(range(0x80)),
]
# Map each byte to its first matching class, so only control characters fall through to the last class.
_BYTE_TO_CLASS = bytes(
    min(class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members)
    for byte in range(256)
)

_WORD_LENGTHS = 16
_WORD_BUCKETS = 32
_MEASURES = 4
NUM_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTHS + _WORD_BUCKETS + _MEASURES


@dataclass(frozen=True)
class PassageFeatures:
    """Row index, byte span and features of each passage in a batch, plus the passage count per text (``sizes``)."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    sizes: np.ndarray


def extract_passage_features(texts: pa.Array, passage_bytes: int) -> PassageFeatures:
    """Split each text into the fewest evenly sized passages of at most ``passage_bytes`` and compute their features.

    Each word is assigned to the passage in which it starts.
    """
    data, offsets = flatten_bytes(texts)
    text_bytes = np.diff(offsets)
    bag_sizes = np.maximum(-(-text_bytes // passage_bytes), 1)
    row, position = expand_indices(bag_sizes)
    start, end = (
        text_bytes[row] * boundary // bag_sizes[row]
        for boundary in (position, position + 1)
    )
    num_passages = len(row)

    words = tokenize_whitespace(texts)
    word_row, _ = expand_indices(words.lengths)
    passage_ids = (
        np.searchsorted(offsets[row] + start, offsets[word_row] + words.starts, "right")
        - 1
    )
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    trigrams = words.grams(3)
    scalar_features = (
        np.log1p(end - start),
        np.log1p(text_bytes)[row],
        _duplicate_ratio(passage_ids, words.hashes, num_passages),
        _duplicate_ratio(
            expand_indices(trigrams.lengths)[0], trigrams.hashes, len(texts)
        )[row],
    )
    features = (
        _sqrt_frequencies(
            np.repeat(np.arange(num_passages), end - start),
            byte_classes,
            num_passages,
            len(_BYTE_CLASSES),
        ),
        _sqrt_frequencies(
            passage_ids,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            num_passages,
            _WORD_LENGTHS,
        ),
        _sqrt_frequencies(
            passage_ids,
            words.hashes.view(np.int64) & _WORD_BUCKETS - 1,
            num_passages,
            _WORD_BUCKETS,
        ),
        np.column_stack(scalar_features),
    )
    return PassageFeatures(
        row, start, end, np.hstack(features, dtype=np.float32), bag_sizes
    )


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention
    passage_bytes: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` in [0, 1], and ``passages`` as byte spans with attention weights."""
        schema = "doc_id long, score double, passages array<struct<start: int, end: int, attention: float>>"
        return map_batches(select_texts(docs), self._score, schema)

    def _score(self, batch: pa.RecordBatch) -> tuple:
        passages = extract_passage_features(batch["text"], self.passage_bytes)
        scores, attention = self.network.predict(passages.features, passages.sizes)
        spans = nest(
            passages.row,
            len(batch),
            start=passages.start,
            end=passages.end,
            attention=attention,
        )
        return batch["doc_id"], scores, spans


@dataclass(frozen=True)
class QualityLearner:
    """Trains on a random sample of whole labelled documents, capped at ``max_rows`` and ``max_passages`` in total."""

    passage_bytes: int = 512
    max_rows: int = 10_000
    max_passages: int = 80_000
    training: TrainingConfig = field(default_factory=TrainingConfig)

    def fit(self, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit a model to ``labels`` (``doc_id``, ``label``), where 1 is good. With no labels, every score is 0.5."""
        schema = "draw long, label boolean, features binary"
        with temporary_tables(docs.sparkSession):
            bags = (
                map_batches(self._sample(docs, labels), self._describe, schema)
                .toArrow()
                .sort_by("draw")
            )
        data, offsets = flatten_bytes(bags["features"].combine_chunks())
        instances = data.view("<f4").reshape(-1, NUM_FEATURES)
        bag_sizes = np.diff(offsets) // (4 * NUM_FEATURES)
        targets = bags["label"].to_numpy()
        return QualityModel(
            GatedAttention.fit(instances, bag_sizes, targets, self.training),
            self.passage_bytes,
        )

    def _sample(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample documents in hash order, skipping any that exceed the remaining passage budget."""
        texts = select_texts(docs)
        matched_labels = resolve_labels(labels).join(
            texts.select("doc_id").distinct(), "doc_id"
        )
        candidates = texts.join(
            F.broadcast(
                matched_labels.orderBy(F.xxhash64("doc_id")).limit(self.max_rows)
            ),
            "doc_id",
        )
        candidates = stored(
            candidates.withColumn("draw", F.xxhash64("doc_id", "text")).dropDuplicates(
                ["draw"]
            )
        )

        bag_size = F.greatest(
            F.ceil(F.octet_length("text") / self.passage_bytes), F.lit(1)
        )
        remaining_budget = self.max_passages
        sample_keys = []
        for sample_key, num_passages in (
            candidates.select("draw", bag_size)
            .orderBy("draw")
            .limit(self.max_rows)
            .collect()
        ):
            if num_passages <= remaining_budget:
                remaining_budget -= num_passages
                sample_keys.append((sample_key,))
        sample_keys_df = small_frame(docs.sparkSession, "draw long", sample_keys)
        return candidates.join(F.broadcast(sample_keys_df), "draw")

    def _describe(self, batch: pa.RecordBatch) -> tuple:
        passages = extract_passage_features(batch["text"], self.passage_bytes)
        features = to_binary_column(
            passages.features.ravel(), lengths_to_offsets(passages.sizes) * NUM_FEATURES
        )
        return batch["draw"], batch["label"], features


def _sqrt_frequencies(
    group_ids: np.ndarray,
    category_ids: np.ndarray,
    num_groups: int,
    num_categories: int,
) -> np.ndarray:
    """Return the square root of each category's relative frequency per group, which upweights rare categories."""
    counts = np.bincount(
        group_ids * num_categories + category_ids, minlength=num_groups * num_categories
    ).reshape(num_groups, num_categories)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _duplicate_ratio(
    group_ids: np.ndarray, hashes: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the fraction of hashes in each group that duplicate an earlier one. ``group_ids`` must be sorted."""
    sorted_keys = np.sort(
        group_ids.astype(np.uint64) << np.uint64(32)
        | hashes * GOLDEN_RATIO_64 >> np.uint64(32)
    )
    return np.bincount(group_ids, ~changes(sorted_keys), num_groups) / np.maximum(
        np.bincount(group_ids, minlength=num_groups), 1
    )
