"""Versioned tables and high-water marks with atomic, crash-safe replacement.

Each version is staged alongside the previous ones and committed with an atomic rename, the same
file system guarantee that Spark's streaming checkpoints require. Only one job may write to a
directory at a time. Previous versions are never deleted here, so a bad run can be rolled back.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ferryline.sources import folders

_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class VersionStore:
    """A directory of numbered versions, where the highest is the current version."""

    spark: SparkSession
    folder: str

    def current(self) -> str | None:
        """Return the path of the current version, or ``None`` if there is none."""
        version = self._highest_number()
        return f"{self.folder}/{self._name(version)}" if version else None

    def add(self, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` with a hidden staging path, then commit it as the current version."""
        name = self._next_name()
        staging_path = folders.new_staging_path(self.folder)
        write_fn(staging_path)
        folders.commit_staged_path(self.spark, staging_path, f"{self.folder}/{name}")

    def add_text(self, text: str) -> folders.ManagedPath:
        """Write a small text file as the new current version."""
        return folders.write_text(self.spark, self.folder, self._next_name(), text)

    def _highest_number(self) -> int:
        names = folders.list_dir(self.spark, self.folder)
        versions = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]
        return max(versions, default=0)

    def _next_name(self) -> str:
        return self._name(self._highest_number() + 1)

    @staticmethod
    def _name(version: int) -> str:
        return f"{_VERSION_PREFIX}{version:08d}"


class VersionedTable(VersionStore):
    """A table that stores each version as a plain Parquet directory."""

    def read(self) -> DataFrame:
        """Read the current version as a snapshot that is unaffected by later replacements."""
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"{self.folder} holds no version of a table")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with ``df``, which may be derived from the current version."""
        self.add(df.write.parquet)


class HighWaterMark(VersionStore):
    """A persisted high-water mark, stored as one string per ordering column."""

    def load(self) -> list[str] | None:
        """Return the latest saved values, or ``None`` if nothing has been saved yet."""
        path = self.current()
        return None if path is None else json.loads(folders.read_text(self.spark, path))

    def save(self, values: Sequence[str]) -> None:
        """Save ``values`` as the new high-water mark."""
        self.add_text(json.dumps(list(values)))
