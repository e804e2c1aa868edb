"""Read and write plain Parquet tables."""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ferryline.session import temporary_conf

_TRIGGER_BYTES_PER_CORE = 64 << 20
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}
_ROW_GROUP_BYTES = 128 << 20


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), plain: bool = False
) -> DataFrame:
    """Write a new table and return a DataFrame that reads it. Fail if the path already exists.

    ``plain`` disables dictionary encoding and compression, so file size reflects raw data size.
    """
    df.write.options(**(_UNCOMPRESSED_OPTIONS if plain else {})).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_table(
    df: DataFrame, path: str, partition_column: str, cardinality: int
) -> DataFrame:
    """Like :func:`write_table`, but partition by a column with ``cardinality`` distinct values.

    Intended for low-cardinality columns: each task keeps one file open per value to avoid a sort.
    The open files share the memory budget of a single row group.
    """
    spark = df.sparkSession
    writer = df.write.option(
        "parquet.block.size", _ROW_GROUP_BYTES // cardinality
    ).partitionBy(partition_column)
    # Spark falls back to sorting as soon as the number of open writers reaches this limit.
    with temporary_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(cardinality + 1)}
    ):
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if needed.

    Each append uses its own attempt ID. With the default of 0, Hadoop's committer would also
    commit any files that a killed earlier append left in the table's temporary directory.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    writer = df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
    writer.partitionBy(*partition_by).parquet(path)


def with_trigger_limit(
    spark: SparkSession, options: Mapping[str, str] | None
) -> dict[str, str]:
    """Return the file source options, adding a per-trigger limit unless one is already set.

    A backlog is then processed in separately checkpointed micro-batches of one split per core.
    """
    if options and "maxFilesPerTrigger" in options:
        return dict(options)
    max_bytes = _TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(max_bytes), **(options or {})}


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream that picks up new files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    reader = reader.options(**with_trigger_limit(spark, options))
    # The file source only accepts a single file if its path is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
