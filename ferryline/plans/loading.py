"""Ingestion jobs that load raw lines and messages into tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.operators import change_events, landing, server_log
from ferryline.operators.skew import repartition_for_write
from ferryline.sources import text_files
from ferryline.sources.csv_files import read_csv, write_csv
from ferryline.sources.parquet import write_table
from ferryline.sources.scratch import materialize

_log = logging.getLogger(__name__)

_MAX_FOLDER_NAME_LENGTH = 200


@dataclass(frozen=True)
class LoadResult:
    """Loaded and quarantined rows, read back from storage. Together they cover every input line."""

    loaded: DataFrame
    quarantined: DataFrame


def load_orders(lines_df: DataFrame, output_dir: str) -> LoadResult:
    """Load order CSV lines as typed rows and quarantine malformed lines."""
    typed_columns = [*landing.ORDER_FIELDS, "bad_numbers"]
    return _write_with_quarantine(
        landing.parse_orders(lines_df), ["line_id"], typed_columns, output_dir
    )


def load_log(lines_df: DataFrame, output_dir: str) -> LoadResult:
    """Load JSON log lines as typed rows and quarantine malformed lines."""
    parsed_df = server_log.parse_typed_lines(lines_df)
    typed_columns = parsed_df.drop(*lines_df.columns, "is_readable").columns
    return _write_with_quarantine(
        parsed_df, ["line_id", "server_name"], typed_columns, output_dir
    )


def convert_orders_to_json(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write parseable orders as JSON Lines; return ``line_id``, ``order_id`` and ``json_text``."""
    orders_df = landing.parse_orders(lines_df).filter("is_readable")
    json_df = materialize(
        orders_df.select(
            "line_id", "order_id", landing.order_to_json().alias("json_text")
        )
    )
    json_df.select("json_text").write.text(output_dir)
    return json_df


def convert_books_to_csv(lines_df: DataFrame, output_dir: str) -> tuple[DataFrame, int]:
    """Write one CSV record per book; return the records read back and the skipped page count."""
    pages_df = materialize(landing.parse_book_pages(lines_df))
    skipped_count = pages_df.filter("books IS NULL").count()
    _log.info("skipped %d unreadable pages", skipped_count)
    write_csv(landing.explode_books(pages_df).select(*landing.BOOK_COLUMNS), output_dir)
    return (
        read_csv(lines_df.sparkSession, output_dir, landing.BOOK_COLUMNS),
        skipped_count,
    )


def write_books_in_order(
    lines_df: DataFrame, output_dir: str, block_size: int = 10
) -> DataFrame:
    """Index all books and write them globally sorted, so file name order matches row order."""
    books_df = landing.assign_book_blocks(
        materialize(landing.parse_book_pages(lines_df)), block_size
    )
    return write_table(books_df.orderBy("row_index"), output_dir)


def read_latest_logs(
    spark: SparkSession,
    log_dir: str,
    prefix: str = server_log.LOG_FILE_PREFIX,
    suffix: str = server_log.LOG_FILE_SUFFIX,
) -> DataFrame:
    """Read each server's latest log file under ``log_dir`` without opening any other file."""
    latest_files_df = server_log.get_latest_file_per_server(
        text_files.list_files(spark, log_dir), prefix, suffix
    )
    return text_files.read_lines(
        spark, [row.file_path for row in latest_files_df.collect()]
    )


def capture_topics(
    messages_df: DataFrame, rules: Sequence[change_events.CaptureRule], output_dir: str
) -> DataFrame:
    """Write deduplicated messages for the captured topics and return a summary of all topics."""
    write_table(
        messages_df.filter(change_events.is_captured(rules)).distinct(), output_dir
    )
    return change_events.summarize_topics(messages_df, rules)


def write_current_rows(messages_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the current rows of all captured tables, partitioned by topic, and read them back."""
    current_df = change_events.get_current_rows(messages_df).withColumn(
        "shelf", _topic_folder_name(F.col("topic"))
    )
    repartitioned_df = repartition_for_write(current_df, "shelf", ["msg_key"])
    return write_table(repartitioned_df, output_dir, ["shelf"]).drop("shelf")


def read_current_rows(spark: SparkSession, table_dir: str, topic: str) -> DataFrame:
    """Read one topic from the output of :func:`write_current_rows`, using partition pruning."""
    topic_filter = (F.col("shelf") == _topic_folder_name(F.lit(topic))) & (
        F.col("topic") == topic
    )
    return spark.read.parquet(table_dir).filter(topic_filter).drop("shelf")


def _topic_folder_name(topic: Column) -> Column:
    """Sanitize a topic into a directory name that is valid on any file system."""
    sanitized = F.regexp_replace(topic, r"[^\w.-]", "_").substr(
        1, _MAX_FOLDER_NAME_LENGTH
    )
    return F.concat(F.lit("topic-"), sanitized)


def _write_with_quarantine(
    parsed_df: DataFrame,
    common_columns: Sequence[str],
    typed_columns: Sequence[str],
    output_dir: str,
) -> LoadResult:
    """Write the ``outcome=loaded`` and ``outcome=quarantined`` partitions in a single pass."""
    raw_columns = ["file_name", "line_text"]
    output_df = parsed_df.selectExpr(
        *common_columns,
        *[f"IF(is_readable, {name}, NULL) AS {name}" for name in typed_columns],
        *[f"IF(is_readable, NULL, {name}) AS {name}" for name in raw_columns],
        "IF(is_readable, 'loaded', 'quarantined') AS outcome",
    )
    written_df = write_table(output_df, output_dir, ["outcome"])
    return LoadResult(
        written_df.filter("outcome = 'loaded'").select(*common_columns, *typed_columns),
        written_df.filter("outcome = 'quarantined'").select(
            *common_columns, *raw_columns
        ),
    )
