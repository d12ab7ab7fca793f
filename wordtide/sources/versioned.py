"""A Parquet table that is updated by appending numbered versions, so writes never modify committed files."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.joins import lookup_join
from wordtide.operators.ranking import first_per_group
from wordtide.storage import glob, is_complete, mark_complete

VERSION = "version"

# Number of versions per bucket directory, so that listings can skip buckets older than the last compaction.
_SHELF = 256


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table. Each version stores only new or updated rows, so write cost scales with the change.

    With a ``key``, writes are upserts; without one, they are appends. A version is committed once its ``_SUCCESS``
    marker exists, and writing it again is a no-op. This makes the table an idempotent sink for ``foreachBatch``,
    which may replay a batch. Concurrent writers are not supported.

    Versions are stored in ``changes`` and compactions in ``folds``. A ``whole`` compaction covers all versions up to
    and including its own, and a ``span`` covers the versions since the previous compaction.
    """

    spark: SparkSession
    folder: str
    columns: str
    key: Sequence[str] = ()

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._live(), default=-1)

    def write(self, df: DataFrame, version: int) -> None:
        """Commit a version unless it is already committed."""
        if is_complete(self.spark, self._changes(version)):
            # A replayed micro-batch saves its streaming state only if all of its rows are computed.
            df.write.format("noop").mode("append").save()
        else:
            self.rewrite(df, version)

    def rewrite(self, df: DataFrame, version: int) -> None:
        """Commit a version, overwriting any previous attempt, whether complete or partial."""
        self._commit(_with_version(df, version), self._changes(version))

    def replace_all(self, df: DataFrame) -> None:
        """Commit a new version that replaces the entire table."""
        version = self.latest_version() + 1
        self._commit(_with_version(df, version), f"{self.folder}/folds/whole-{version}")

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table as it was just prior to version ``before``.

        ``among`` is a DataFrame of distinct keys to filter by. The filter is applied before versions are merged.
        """
        return self.read_with_version(before, among).drop(VERSION)

    def read_with_version(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but include the ``version`` that last wrote each row."""
        paths = list(self._live(before).values())
        df = self._read(paths)
        if not paths:
            # limit(0) lets the optimizer prune joins and unions that involve the empty table.
            return df.limit(0)
        if among is not None:
            df = lookup_join(df, among, among.columns, "left_semi").select(df.columns)
        if self.key and len(paths) > 1:
            df = first_per_group(df, self.key, [F.desc(VERSION)])
        return df

    def read_changes(self, *versions: int) -> DataFrame:
        """Return the rows inserted or updated by the given versions."""
        return self._read([self._changes(version) for version in versions]).drop(
            VERSION
        )

    def compact(self) -> None:
        """Compact versions into a single directory to speed up reads. No files are deleted.

        Without a key, only the versions since the last compaction are included, so each row is copied once.
        """
        active_paths = self._live()
        uncompacted_paths = [
            folder
            for version, folder in active_paths.items()
            if folder == self._changes(version)
        ]
        if self.key and len(active_paths) > 1:
            self._commit(
                self.read_with_version(),
                f"{self.folder}/folds/whole-{max(active_paths)}",
            )
        elif len(uncompacted_paths) > 1:
            self._commit(
                self._read(uncompacted_paths),
                f"{self.folder}/folds/span-{max(active_paths)}",
            )

    def superseded_folders(self) -> list[str]:
        """Return the directories that the latest two versions do not need, for a retention job to expire."""
        latest = self.latest_version()
        retained_paths = {
            *self._live().values(),
            *self._live(latest).values(),
            self._changes(latest),
        }
        all_paths = {
            *map(self._changes, self._versions_after(-1)),
            *(folder for _, folder in self._folds()),
        }
        return sorted(all_paths - retained_paths)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.columns}, {VERSION} bigint").parquet(
            *paths
        )

    def _commit(self, df: DataFrame, folder: str) -> None:
        df.write.mode("overwrite").parquet(folder)
        mark_complete(self.spark, folder)

    def _changes(self, version: int) -> str:
        return f"{self.folder}/changes/{version // _SHELF}/{version}"

    def _live(self, before: int | None = None) -> dict[int, str]:
        """Return the directories that make up the table, keyed by the highest version in each."""
        compacted = {}
        for version, folder in self._folds():
            if (before is None or version < before) and is_complete(self.spark, folder):
                compacted[version] = folder
                if folder.endswith(f"/whole-{version}"):
                    break
        uncompacted = self._versions_after(max(compacted, default=-1))
        return compacted | {
            version: self._changes(version)
            for version in uncompacted
            if before is None or version < before
        }

    def _folds(self) -> list[tuple[int, str]]:
        """Return the version and path of each compaction, newest first."""
        names = (
            path.rpartition("/")[2]
            for path in glob(self.spark, f"{self.folder}/folds/*")
        )
        return sorted(
            (
                (int(name.partition("-")[2]), f"{self.folder}/folds/{name}")
                for name in names
            ),
            reverse=True,
        )

    def _versions_after(self, compacted_version: int) -> Iterator[int]:
        for bucket_dir in glob(self.spark, f"{self.folder}/changes/*"):
            if int(bucket_dir.rpartition("/")[2]) >= compacted_version // _SHELF:
                versions = (
                    int(marker.split("/")[-2])
                    for marker in glob(self.spark, f"{bucket_dir}/*/_SUCCESS")
                )
                yield from (
                    version for version in versions if version > compacted_version
                )


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn(VERSION, F.lit(version).cast("bigint"))
