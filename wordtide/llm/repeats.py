"""Exact substring deduplication using a partitioned suffix array.

A *window* is the fixed-length byte string starting at a given position. Its *anchor* is its minimizer, the smallest
hash among its shorter substrings. Identical windows have the same anchor regardless of position, so the corpus
suffix array can be partitioned by anchor. Consecutive windows usually share an anchor and are shuffled together as
a *segment*.

1. Shuffle only the anchors first. A window whose anchor occurs once cannot have a duplicate.
2. Deduplicate the remaining segments, keeping a count, then fetch their text and group them by anchor.
3. Sort their suffixes in two stages. Adjacent suffixes with a common prefix of at least one window are repeats.

If an anchor has too many distinct segments for one task, they are split up by recursing with longer substrings.
In the worst case the substring grows to the full window, at which point each anchor has one segment.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.arrays import (
    changes,
    expand_indices,
    group_bounds,
    merge_spans,
    lengths_to_offsets,
    sliding,
    span_hashes,
    window_hashes,
)
from wordtide.llm.batches import (
    to_binary_column,
    flatten_bytes,
    map_batches,
    map_groups,
    nest,
    columns_to_numpy,
    unnest,
)
from wordtide.llm.corpus import Corpus
from wordtide.llm.spans import SPANS_TYPE, remove_spans
from wordtide.llm.suffixes import common_prefix_lengths, suffix_array
from wordtide.storage import stored

# Cap the number of windows per segment, since periodic text has the same anchor throughout.
_MAX_WINDOWS = 1024
# Computing anchors uses 40x the text size in memory, so even a single long text is processed in slices of this size.
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class ExactRepeats:
    """Finds all bytes covered by a ``length``-byte substring that occurs more than once, within or across documents.

    ``anchor_bytes`` and ``group_bytes`` (the maximum text size per anchor in one task) only affect performance.
    """

    length: int = 200
    anchor_bytes: int = 48
    group_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not 0 < self.anchor_bytes <= self.length:
            raise ValueError("anchor_bytes must be between 1 and length")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``kept`` bytes.

        All occurrences are removed, including overlapping ones, and repeats are detected on the original input only.
        ``kept`` is binary because a span may end inside a multi-byte character. Null text is treated as empty. Each
        row is a separate document regardless of its id, so the text of a duplicate row counts as repeated.
        """
        corpus = Corpus(docs)
        spans_by_key = (
            self._repeated(corpus.texts)
            .groupBy("key")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )
        docs_with_spans = corpus.rows.join(stored(spans_by_key), "key", "left").select(
            "doc_id", "text", "spans"
        )
        return map_batches(
            docs_with_spans,
            _remove_repeated_spans,
            f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
        )

    def _repeated(self, texts: DataFrame) -> DataFrame:
        """Return possibly overlapping spans (``key``, ``start``, ``end``) that cover exactly the repeated windows."""
        schema = (
            "key long, start int, size int, anchor long, digest long, recurs boolean"
        )
        segments = stored(map_batches(texts, self._segments, schema, _SLICE_BYTES))
        anchor_counts = segments.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("occurrences")
        )
        repeated_anchors = stored(
            anchor_counts.filter("occurrences > 1").select("anchor")
        )
        segments = stored(segments.drop("recurs").join(repeated_anchors, "anchor"))

        distinct_segments = segments.groupBy("anchor", "digest", "size").agg(
            F.min("key").alias("key"),
            F.min_by("start", "key").alias("start"),
            F.count("*").alias("copies"),
        )
        distinct_segments = stored(
            distinct_segments.withColumn("segment", F.monotonically_increasing_id())
        )
        spans = self._repeated_in_segments(texts, distinct_segments).toDF(
            "segment", "first", "after"
        )
        spans = stored(
            spans.join(
                distinct_segments.select("segment", "anchor", "digest", "size"),
                "segment",
            )
        )
        start, end = (F.col("start") + F.col(name) for name in ("first", "after"))
        return segments.join(spans, ["anchor", "digest", "size"]).select(
            "key", start.alias("start"), end.alias("end")
        )

    def _repeated_in_segments(
        self, texts: DataFrame, distinct_segments: DataFrame
    ) -> DataFrame:
        """Return the repeated spans in each distinct segment, with the segment id as ``key``."""
        segment_list = F.collect_list(
            F.struct("segment", "anchor", "copies", "start", "size")
        ).alias("wanted")
        schema = "key long, anchor long, copies long, text binary"
        segment_texts = map_batches(
            texts.join(distinct_segments.groupBy("key").agg(segment_list), "key"),
            _extract_segments,
            schema,
        )

        bytes_per_anchor = distinct_segments.groupBy("anchor").agg(
            F.sum("size").alias("load")
        )
        skewed_anchors = stored(
            bytes_per_anchor.filter(F.col("load") > self.group_bytes).select("anchor")
        )
        if self.anchor_bytes == self.length or skewed_anchors.isEmpty():
            return self._sorted_by_anchor(segment_texts)
        segment_texts = stored(segment_texts)
        skewed_segments = stored(
            segment_texts.join(skewed_anchors, "anchor", "left_semi")
        )
        refined_finder = replace(
            self, anchor_bytes=min(3 * self.anchor_bytes, self.length)
        )
        return (
            self._sorted_by_anchor(
                segment_texts.join(skewed_anchors, "anchor", "left_anti")
            )
            .union(refined_finder._repeated(skewed_segments.select("key", "text")))
            .union(
                skewed_segments.filter("copies > 1").select(
                    "key", F.lit(0), F.length("text")
                )
            )
        )

    def _sorted_by_anchor(self, segments: DataFrame) -> DataFrame:
        return map_groups(
            segments, ["anchor"], self._equal_neighbours, "key long, start int, end int"
        )

    def _segments(self, batch: pa.RecordBatch) -> tuple:
        data, offsets = flatten_bytes(batch["text"])
        slices = (
            self._segments_in(
                data[start : start + _SLICE_BYTES + self.length - 1], offsets - start
            )
            for start in range(0, len(data) + 1, _SLICE_BYTES)
        )
        row, *columns = map(np.concatenate, zip(*slices, strict=True))
        return batch["key"].take(row), *columns

    def _segments_in(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split a slice of texts into segments. ``recurs`` flags segments that contain their anchor more than once."""
        hashes = window_hashes(data, self.anchor_bytes)
        anchors = sliding(np.minimum, hashes, self.length - self.anchor_bytes + 1)
        windows_end = offsets[1:] - self.length + 1

        is_run_start = changes(anchors)
        boundaries = np.concatenate((offsets, windows_end))
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        start, end = group_bounds(is_run_start)
        row = np.searchsorted(offsets, start, "right") - 1
        segment_counts = np.where(
            start < windows_end[row], -((start - end) // _MAX_WINDOWS), 0
        )
        run_id, position = expand_indices(segment_counts)
        row = row[run_id]
        start = start[run_id] + position * _MAX_WINDOWS
        end = np.minimum(end[run_id], start + _MAX_WINDOWS)

        anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
        recurs = np.searchsorted(anchor_positions, end - 1) > np.searchsorted(
            anchor_positions, start
        )
        size = end - start + self.length - 1
        digest = span_hashes(data, start, size).view(np.int64)
        return (
            row,
            start - offsets[row],
            size,
            anchors[start].view(np.int64),
            digest,
            recurs,
        )

    def _equal_neighbours(self, batch: pa.RecordBatch) -> tuple:
        """Return the spans covered by windows whose suffix array interval represents more than one occurrence."""
        data, offsets = flatten_bytes(batch["text"])
        row, position = expand_indices(np.diff(offsets) - self.length + 1)
        copy_counts = np.zeros(len(data), np.uint8)
        copy_counts[offsets[row] + position] = np.minimum(
            batch["copies"].to_numpy(), 2
        )[row]

        suffixes = suffix_array(data, copy_counts > 0, self.length)
        group_start, group_end = group_bounds(
            np.append(
                True, common_prefix_lengths(data, suffixes, self.length) < self.length
            )
        )
        is_repeated = np.zeros(len(data), bool)
        is_repeated[suffixes] = np.repeat(
            np.add.reduceat(copy_counts[suffixes], group_start, dtype=np.int64) > 1,
            group_end - group_start,
        )

        mask = is_repeated[offsets[row] + position]
        row, start, end = merge_spans(
            row[mask], position[mask], position[mask] + self.length
        )
        return batch["key"].take(row), start, end


def _extract_segments(batch: pa.RecordBatch) -> tuple:
    data, offsets = flatten_bytes(batch["text"])
    row, segments = unnest(batch["wanted"])
    start, size = columns_to_numpy(segments, "start", "size")
    byte_ranges = zip((offsets[row] + start).tolist(), size.tolist(), strict=True)
    content = np.concatenate(
        [data[offset : offset + length] for offset, length in byte_ranges]
    )
    return (
        segments["segment"],
        segments["anchor"],
        segments["copies"],
        to_binary_column(content, lengths_to_offsets(size)),
    )


def _remove_repeated_spans(batch: pa.RecordBatch) -> tuple:
    row, spans = unnest(batch["spans"])
    row, start, end = merge_spans(row, *columns_to_numpy(spans, "start", "end"))
    sizes = np.diff(flatten_bytes(batch["text"])[1])
    cleaned_texts = remove_spans(batch["text"], row, start, end)
    return (
        batch["doc_id"],
        sizes,
        nest(row, len(batch), start=start, end=end),
        cleaned_texts,
    )
