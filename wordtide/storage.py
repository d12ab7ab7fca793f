"""Helpers for Hadoop file systems and for temporary storage in the cluster's shared checkpoint directory."""

import json
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from threading import get_ident
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-thread stack of open ``temporary_tables`` scopes, each listing the directories ``stored`` created in it. This is
# a plain dictionary because the module may be serialized with tasks, and a context variable cannot be pickled.
_cleanup_scopes: dict[int, list[list[str]]] = defaultdict(list)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_existing_paths(spark: SparkSession, path: str) -> list[str]:
    """Return ``[path]``, or ``[]`` if it is missing so that a reader with an explicit schema returns no rows."""
    return [path] if exists(spark, path) else []


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to ``directory`` has been committed."""
    return exists(spark, f"{directory}/_SUCCESS")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Create the ``_SUCCESS`` marker that ``is_complete`` checks, since Spark may be configured not to write it."""
    touch(spark, f"{directory}/_SUCCESS")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def uri_to_literal_path(uri: str) -> str:
    """Decode a file URI reported by a scan and escape glob characters, so that a reader matches exactly that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small value to a new JSON file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(value), "utf-8"))


def read_json(spark: SparkSession, path: str) -> object:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and, on success, atomically rename it to ``path``, which must not exist."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_path
    file_system, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target
    ):
        raise FileExistsError(f"could not create {path}")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wordtide-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    directory = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return directory


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. The checkpoint survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a temporary Parquet table that is kept until the application exits.

    Prefer this for large results: Parquet is much smaller than a checkpoint, supports column pruning, and gives
    Spark size statistics for join planning. Upstream shuffle files are cleaned up immediately.
    """
    return _write_and_read_back(df, _allocate_table_folder(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it created with ``stored``."""
    table_dir = _allocate_table_folder(spark)
    with temporary_tables(spark):
        return _write_and_read_back(compute(), table_dir)


def _allocate_table_folder(spark: SparkSession) -> str:
    table_dir = scratch_folder(spark, "table")
    if scopes := _cleanup_scopes.get(get_ident()):
        scopes[-1].append(table_dir)
    return table_dir


def _write_and_read_back(df: DataFrame, table_dir: str) -> DataFrame:
    spark = df.sparkSession
    with configured(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        df.write.parquet(f"{table_dir}/rows")
    return spark.read.schema(df.schema).parquet(f"{table_dir}/rows")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that ``stored`` creates within the context and delete them on exit."""
    _cleanup_scopes[get_ident()].append(table_dirs := [])
    try:
        yield
    finally:
        _cleanup_scopes[get_ident()].pop()
        for table_dir in table_dirs:
            file_system, hadoop_path = _resolve_hadoop_path(spark, table_dir)
            file_system.delete(hadoop_path, True)


@contextmanager
def configured(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def small_frame(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and needs no Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
