"""Size thresholds for selecting execution strategies. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the Spark session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables with a measured size up to this threshold are broadcast; larger ones use a salted join.
BROADCAST_THRESHOLD_BYTES = IntSetting("spark.wordtide.broadcastBytes", 64 << 20)

# Number of salt buckets per join key, before any further splitting by adaptive query execution.
SALT_BUCKETS = IntSetting("spark.wordtide.salts", 8)

# Maximum number of stop words to inline in the query plan; longer lists are joined as a table.
MAX_INLINE_STOP_WORDS = IntSetting("spark.wordtide.inlineStopWords", 10_000)

# Target rows per chunk when splitting a group of known size, such as a graph node's edges.
ROWS_PER_CHUNK = IntSetting("spark.wordtide.rowsPerPiece", 250_000)
