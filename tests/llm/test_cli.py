"""Tests for running corpus queries from the CLI."""

from tests.helpers import rows
from tests.llm.corpora import documents
from wordtide.llm.cli import main


def test_writes_named_query_result(spark, tmp_path):
    documents(spark, ["hello world"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(
        argv=[
            "token_digests",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result"), "doc_id", "n_tokens") == [
        (0, 2)
    ]
