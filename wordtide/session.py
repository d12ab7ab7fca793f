"""SparkSession setup with defaults tuned for wordtide jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wordtide.storage import is_local

# These must be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # INT96, the default, has no min/max statistics, which prevents data skipping for filters on batch_at.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Streaming state grows with the vocabulary, so clusters keep it on disk in RocksDB with changelog checkpointing.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``.

    The settings above only affect performance; the jobs return the same results in any session.
    """
    builder = SparkSession.builder.appName("wordtide").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    local_defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        _SQL_DEFAULTS | (local_defaults if is_local(spark) else CLUSTER_DEFAULTS)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
