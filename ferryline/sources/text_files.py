"""Read text files as lines with IDs. Each file's parent directory gives its server name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions.times import to_utc_ntz
from ferryline.operators.numbering import with_preceding_sum
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.parquet import with_trigger_limit
from ferryline.sources.scratch import materialize

LINE_SCHEMA = (
    "line_id bigint, server_name string, file_name string, file_modified timestamp_ntz, "
    "line_text string"
)

_SPLIT_KEY_COLUMNS = ["file_modified", "file_path", "split_start"]
_LINE_IDS_PER_BATCH = 1 << 38


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List files recursively, returning one row of metadata per file without reading content."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files.select(*_file_metadata_columns())


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read lines from files whose names match the glob ``pattern`` and assign line IDs."""
    text_df = spark.read.text(paths, recursiveFileLookup=True, pathGlobFilter=pattern)
    return assign_line_ids(_select_line_columns(text_df))


def stream_lines(
    spark: SparkSession,
    input_dir: str,
    pattern: str = "*",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream lines from new files for :func:`assign_line_ids`. Files must appear atomically."""
    reader = spark.readStream.options(**with_trigger_limit(spark, options))
    return _select_line_columns(
        reader.text(input_dir, recursiveFileLookup=True, pathGlobFilter=pattern)
    )


def assign_line_ids(lines: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign sequential IDs above ``id_offset``, ordered by oldest file, then by line position.

    ``lines`` must come directly from a file scan. Lines are counted within their partitions, so
    only one row per file split goes through the sort and cumulative sum.
    """
    indexed_df = materialize(lines.withColumn("tick", F.monotonically_increasing_id()))
    splits = indexed_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.min("tick").alias("first"), F.count("*").alias("lines")
    )
    cumulative_counts = with_preceding_sum(
        splits, _SPLIT_KEY_COLUMNS, "lines", "earlier"
    )
    split_offsets = cumulative_counts.selectExpr(
        *_SPLIT_KEY_COLUMNS, "earlier + 1 - first AS shift"
    )
    joined_df = skew_safe_join(
        indexed_df, split_offsets, _SPLIT_KEY_COLUMNS, ["tick"], "inner"
    )
    line_id = (F.expr("tick + shift") + id_offset).alias("line_id")
    return joined_df.select(line_id, *lines.drop("file_path", "split_start").columns)


def ensure_line_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Assign line IDs to a micro-batch if it has none, starting above those of earlier batches."""
    return (
        batch_df
        if "line_id" in batch_df.columns
        else assign_line_ids(batch_df, batch_id * _LINE_IDS_PER_BATCH)
    )


def _file_metadata_columns() -> list[Column]:
    # Spark reports the path as a URI, where "+" is literal and must not be decoded as a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return [
        path.alias("file_path"),
        F.split_part(path, F.lit("/"), F.lit(-2)).alias("server_name"),
        F.substring_index(path, "/", -1).alias("file_name"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("file_modified"),
    ]


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        *_file_metadata_columns(), split_start, F.col("value").alias("line_text")
    )
