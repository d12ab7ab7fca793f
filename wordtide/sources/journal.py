"""An append-only log of small, sequentially numbered records, used to recover job state after a restart."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from wordtide.storage import exists, read_json, staged, write_json


@dataclass(frozen=True)
class Journal:
    """A log of immutable, atomically written JSON files. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        """Count entries using exponential and binary search to avoid listing the folder."""
        step = 1
        while exists(self.spark, self._path(2 * step - 1)):
            step *= 2
        count = 0
        while step:
            count += step * exists(self.spark, self._path(count + step - 1))
            step //= 2
        return count

    def last(self) -> dict | None:
        count = len(self)
        return read_json(self.spark, self._path(count - 1)) if count else None

    def append(self, **entry: object) -> dict:
        with staged(self.spark, self._path(len(self))) as path:
            write_json(self.spark, path, entry)
        return entry

    def _path(self, index: int) -> str:
        return f"{self.folder}/{index}.json"
