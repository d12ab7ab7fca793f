"""Distributed training of per-word weight vectors on a sparse post-word matrix, for any vocabulary size.

The model is a DataFrame of ``word`` and ``weights`` that is never collected. Posts are hash-partitioned into blocks
of bounded size, and each pass sends a block only the model rows for its own words. A word's weights are therefore
shuffled once per block, regardless of its frequency. Blocks are large to limit this replication, and a task
processes each block in smaller chunks.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import cached, stored

_PIECES_PER_BLOCK = 16


@dataclass(frozen=True)
class Block:
    """A block of the sparse matrix in coordinate (COO) format.

    Entry n holds ``value[n]`` for ``posts[row[n]]`` and ``words[column[n]]``. ``weights`` has one row per word.
    """

    posts: np.ndarray
    words: pa.Array
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    weights: np.ndarray

    def pieces(self, chunk_size: int) -> Iterator["Block"]:
        """Yield chunks of about ``chunk_size`` entries without splitting posts. Each keeps the block's vocabulary."""
        row_offsets = np.searchsorted(self.row, np.arange(len(self.posts) + 1))
        for start, stop in pairwise(
            [*np.unique(self.row[::chunk_size]), len(self.posts)]
        ):
            span = slice(row_offsets[start], row_offsets[stop])
            posts = self.posts[start:stop]
            yield Block(
                posts,
                self.words,
                self.row[span] - start,
                self.column[span],
                self.value[span],
                self.weights,
            )

    def by_post(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per entry, by post."""
        return np.add.reduceat(
            values, np.searchsorted(self.row, np.arange(len(self.posts)))
        )

    def by_word(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per entry, by word."""
        return np.column_stack(
            [
                np.bincount(self.column, component, len(self.words))
                for component in values.T
            ]
        )


@dataclass(frozen=True)
class WordMatrix:
    """A block-partitioned sparse post-word matrix. Create one with ``word_matrix``."""

    entries: DataFrame
    routes: DataFrame
    width: int

    def apply(
        self, model: DataFrame, func: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every chunk. The model must have a row for each word in the matrix."""
        return self._by_block(
            model, lambda chunks: pa.concat_tables(map(func, chunks)), schema
        )

    def total(
        self, model: DataFrame, func: Callable[[Block], tuple[pa.Array, np.ndarray]]
    ) -> DataFrame:
        """Build a new model by summing, per word, the weights that ``func`` returns for each chunk.

        ``func`` must return the same words for every chunk of a block.
        """

        def sum_chunks(chunks: Iterator[Block]) -> pa.Table:
            words, weights = func(next(chunks))
            weights = sum((func(chunk)[1] for chunk in chunks), weights)
            return pa.table({"word": words, "weights": to_list_array(weights)})

        partial_sums = self._by_block(
            model, sum_chunks, "word string, weights array<double>"
        )
        return stored(
            partial_sums.groupBy("word").agg(
                sum_arrays(F.col("weights"), self.width).alias("weights")
            )
        )

    def _by_block(
        self, model: DataFrame, func: Callable[[Iterator[Block]], pa.Table], schema: str
    ) -> DataFrame:
        width = self.width
        chunk_size = ROWS_PER_CHUNK.get(model.sparkSession)

        def process_block(entries: pa.Table, model_rows: pa.Table) -> pa.Table:
            order = pc.sort_indices(entries["post_id"]).to_numpy()
            words = model_rows["word"].combine_chunks()
            posts, entry_counts = np.unique(
                entries["post_id"].to_numpy(), return_counts=True
            )
            row = np.repeat(np.arange(len(posts)), entry_counts)
            col = pc.index_in(entries["word"], words).to_numpy()[order]
            weights = (
                pc.list_flatten(model_rows["weights"]).to_numpy().reshape(-1, width)
            )
            return func(
                Block(
                    posts, words, row, col, entries["value"].to_numpy()[order], weights
                ).pieces(chunk_size)
            )

        routed = self.routes.join(model.select("word", "weights").hint("merge"), "word")
        return (
            self.entries.groupBy("block")
            .cogroup(routed.groupBy("destination"))
            .applyInArrow(process_block, schema)
        )


@contextmanager
def word_matrix(entries: DataFrame, width: int) -> Iterator[WordMatrix]:
    """Partition and cache ``post_id``, ``word`` and ``value`` rows, for models with ``width`` weights per word."""
    spark = entries.sparkSession
    entries = stored(entries)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(spark.sparkContext.defaultParallelism, num_partitions)
    num_blocks = max(
        ceil(entries.count() / ROWS_PER_CHUNK.get(spark) / _PIECES_PER_BLOCK),
        parallelism,
    )
    with_block_id = entries.withColumn(
        "block", F.pmod(F.xxhash64("post_id"), F.lit(num_blocks))
    )
    with cached(
        with_block_id.repartition(num_partitions, "block").sortWithinPartitions("block")
    ) as cached_entries:
        routes = (
            cached_entries.select("block", "word")
            .distinct()
            .toDF("destination", "word")
        )
        with cached(routes.repartition(num_partitions, "word")) as cached_routes:
            yield WordMatrix(cached_entries, cached_routes, width)


def sum_arrays(arrays: Column, width: int) -> Column:
    """Return an aggregate expression that sums arrays element-wise."""
    return F.array(*(F.sum(arrays[i]) for i in range(width)))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.astype(np.float64).ravel()
    )
