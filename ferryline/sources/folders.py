"""File and directory helpers for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MANAGED_DIR_PREFIX = "block-"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory.

    Hidden entries, such as those left by an incomplete write, are ignored.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.isFile(hadoop_path):
        return True
    return bool(fs.globStatus(_resolve_path(spark, f"{path}/[^_.]*")[1]))


def get_size_and_file_count(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of a directory tree."""
    fs, hadoop_path = _resolve_path(spark, directory)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def make_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    fs.mkdirs(hadoop_path)


def make_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a directory under ``parent`` that is deleted when the Spark application exits."""
    temp_dir = f"{parent}/ferryline-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


class ManagedPath:
    """A file or directory created by this application. Only managed paths are ever deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._file_system, self._location = _resolve_path(spark, path)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Schedule the path for deletion on application exit, if it still exists."""
        self._file_system.deleteOnExit(self._location)


class ManagedDir(ManagedPath):
    """A uniquely named directory under ``parent``."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{_MANAGED_DIR_PREFIX}{uuid.uuid4().hex}")

    def contents(self) -> dict[str, ManagedPath]:
        """Return the directory's non-hidden entries, keyed by name."""
        names = list_dir(self.spark, self.path)
        return {name: ManagedPath(self.spark, f"{self.path}/{name}") for name in names}


def list_managed_dirs(spark: SparkSession, root_dir: str) -> list[str]:
    """List the :class:`ManagedDir` paths of any application two levels below ``root_dir``."""
    return [
        f"{root_dir}/{parent}/{name}"
        for parent in list_dir(spark, root_dir)
        for name in list_dir(spark, f"{root_dir}/{parent}")
        if name.startswith(_MANAGED_DIR_PREFIX)
    ]


def get_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of a path's file system, such as ``file`` or ``hdfs``."""
    return _resolve_path(spark, path)[0].getUri().getScheme()


def new_staging_path(directory: str) -> str:
    """Return a unique staging path in ``directory`` that is hidden from readers."""
    return f"{directory}/_draft-{uuid.uuid4().hex}"


def commit_staged_path(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically rename a staging path to its final path. Never overwrites an existing path."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_resolve_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_text(
    spark: SparkSession, directory: str, name: str, text: str
) -> ManagedPath:
    """Atomically create a small UTF-8 file."""
    staging_path = new_staging_path(directory)
    fs, hadoop_path = _resolve_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_staged_path(spark, staging_path, f"{directory}/{name}")
    return ManagedPath(spark, f"{directory}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
