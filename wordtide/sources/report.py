"""Read and write the keyword report: ranked ``word,count`` CSV rows without a header."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.ranking import by_count
from wordtide.storage import get_existing_paths


@dataclass(frozen=True)
class KeywordReport:
    """The current report, stored in ``<folder>/keywords``. Rows are globally sorted when read in file name order."""

    spark: SparkSession
    folder: str

    @property
    def path(self) -> str:
        return f"{self.folder}/keywords"

    def replace(self, counts_df: DataFrame, limit: int | None = None) -> None:
        """Overwrite the report with all keywords, or with the top ``limit`` keywords in a single file."""
        ranked_df = counts_df.select("word", "count").orderBy(*by_count())
        (ranked_df if limit is None else ranked_df.limit(limit)).write.mode(
            "overwrite"
        ).csv(self.path, lineSep="\n")

    def read(self) -> DataFrame:
        return self.spark.read.schema("word string, count bigint").csv(
            get_existing_paths(self.spark, self.path), lineSep="\n"
        )
