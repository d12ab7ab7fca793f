"""Tests for distributing model weights to blocks of the document-term matrix."""

import pyarrow as pa

from tests.helpers import rows, measure_shuffle_write
from wordtide.operators.word_matrix import word_matrix
from wordtide.settings import ROWS_PER_CHUNK
from wordtide.storage import configured


def test_small_chunks_share_one_copy_of_word_weights(spark):
    entries_df = spark.range(48_000).selectExpr(
        "id DIV 10 AS post_id", "string(id % 500) AS word", "1D AS value"
    )
    model_df = spark.range(500).selectExpr("string(id) AS word", "array(2D) AS weights")
    sums = []

    def compute_weighted_sums(block):
        return block.words, block.by_word(
            block.value[:, None] * block.weights[block.column]
        )

    with configured(spark, {ROWS_PER_CHUNK.key: "1000"}), word_matrix(
        entries_df, 1
    ) as matrix:
        chunk_sizes = rows(
            matrix.apply(
                model_df,
                lambda block: pa.table({"size": [len(block.row)]}),
                "size long",
            )
        )
        shuffled_rows, _ = measure_shuffle_write(
            spark,
            lambda: sums.extend(
                rows(matrix.total(model_df, compute_weighted_sums), "weights")
            ),
        )
    assert (
        max(chunk_sizes) == (1000,) and sum(size for (size,) in chunk_sizes) == 48_000
    )
    assert sums == [([192.0],)] * 500
    assert 0 < shuffled_rows < 10 * 500
