"""Streaming jobs that consume server logs and audit trails. Each stores its tables in one folder.

Log lines come from a table of collected lines or from
:func:`ferryline.sources.text_files.stream_lines`, which reads a log folder.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.errors import ConfigurationError
from ferryline.functions.times import to_epoch_millis, parse_log_time
from ferryline.operators import audit, server_log
from ferryline.operators.duplicates import classify_duplicates
from ferryline.operators.skew import anti_join_unique, skew_safe_join, top_n_per_group
from ferryline.sources import folders
from ferryline.sources.growing_files import ROTATION_SUFFIX_PATTERN, tail_lines
from ferryline.sources.scratch import materialize
from ferryline.sources.text_files import LINE_SCHEMA, ensure_line_ids
from ferryline.sources.versioned import HighWaterMark
from ferryline.streaming.runner import (
    cached,
    observe_outcome_counts,
    record_outcome_counts,
    run_micro_batches,
)
from ferryline.streaming.tables import RetractableFeed, FeedTable, MergeOnReadTable

_STATEMENT_FEED_SCHEMA = (
    "line_id bigint, logged_at timestamp_ntz, userhost string, username string, "
    "action_name string, sql_text string, error_text string, "
    "detail string, session_start timestamp_ntz, group_id binary, batch_id bigint, change int"
)
_RAW_FEED_SCHEMA = "line_id bigint, statement_kind string, sql_text string, file_modified timestamp_ntz"
_AUDIT_FEED_SCHEMA = (
    "audit_ts timestamp_ntz, userhost string, username string, action_name string, scn bigint, "
    "full_sql string, call_id binary, host string"
)
_UNUSED_FEED_FIELDS = ("dbname", "line_num", "query_id")
_COLLECTED_LOG_TABLE = "lines.parquet"
_BATCH_PREFIX = "batch-"


def open_collected_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines stored by :func:`collect_log`, each with the ``batch_id`` that wrote it."""
    reader = spark.read.schema(f"{LINE_SCHEMA}, byte_offset bigint, batch_id bigint")
    return reader.option("recursiveFileLookup", True).parquet(
        f"{folder}/{_COLLECTED_LOG_TABLE}"
    )


def get_last_batch_id(collected_log: DataFrame) -> int | None:
    """Return the last batch id in :func:`open_collected_log`, even if that batch is empty.

    The id is parsed from the batch folder names, so no rows are read.
    """
    batch_dirs = {path.split("/")[-2] for path in collected_log.inputFiles()}
    return max(
        (int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs), default=None
    )


def collect_log(
    spark: SparkSession,
    log_dir: str,
    folder: str,
    trigger_interval: str | None = None,
    prefix: str = server_log.LOG_FILE_PREFIX,
    suffix: str = server_log.LOG_FILE_SUFFIX,
    start: str = "beginning",
    rotation_pattern: str = ROTATION_SUFFIX_PATTERN,
) -> None:
    """Tail log files and store each complete line exactly once in the ``lines.parquet`` table.

    The statement feeds can stream from that table. ``start`` is ``"beginning"`` or ``"end"`` and
    applies only to the first run. Each file's offset is checkpointed after its lines are stored,
    and files renamed, replaced or truncated since then are recognised by their content. In a file
    name, ``suffix`` may be followed by a match of ``rotation_pattern``, by default a number or date.
    """
    if start not in ("beginning", "end"):
        raise ConfigurationError(f"start must be beginning or end, not {start!r}")
    from_end = HighWaterMark(spark, f"{folder}/start") if start == "end" else None
    table_path = f"{folder}/{_COLLECTED_LOG_TABLE}"
    folders.make_dir(spark, table_path)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{table_path}/{_BATCH_PREFIX}{batch_id:010d}"
        staging_path = folders.new_staging_path(table_path)
        if not folders.exists(spark, path):
            batch_id_col = F.lit(batch_id).cast("bigint")
            ensure_line_ids(batch, batch_id).withColumn(
                "batch_id", batch_id_col
            ).write.parquet(staging_path)
            folders.commit_staged_path(spark, staging_path, path)

    lines = tail_lines(
        spark, log_dir, prefix, suffix, from_end, rotation_mark=rotation_pattern
    )
    run_micro_batches(lines, process_batch, folder, trigger_interval)


def open_statement_feed(spark: SparkSession, folder: str) -> RetractableFeed:
    """Open the output table of :func:`stream_statement_feed`; lookups are by lowercase host."""
    table_args = _STATEMENT_FEED_SCHEMA, ["line_id"], "session_start"
    return RetractableFeed(
        spark, folder, "feed", *table_args, sort_by=["userhost", "line_id"]
    )


def stream_statement_feed(
    lines: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    application: str = server_log.APPLICATION,
) -> RetractableFeed:
    """Store the application's statements, deduplicated and with their parameters inlined.

    Lines are deduplicated in id order, regardless of which batch they arrive in. The feed therefore
    also stores dropped lines, reprocesses each group affected by a batch, and writes corrections.
    """
    feed = open_statement_feed(lines.sparkSession, folder)
    fields = [name for name in server_log.LOG_FIELDS if name not in _UNUSED_FEED_FIELDS]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = server_log.parse_lines(ensure_line_ids(batch, batch_id), fields).drop(
            "line_text"
        )
        with observe_outcome_counts(parsed, server_log.OUTCOMES, folder) as observed:
            incoming = materialize(server_log.extract_feed_lines(observed, application))
        affected_lines = incoming.withColumn("shown", F.lit(None).cast("int"))
        if feed.lots():
            stored = materialize(_read_group_history(feed, incoming))
            affected_lines = materialize(
                stored.unionByName(
                    anti_join_unique(affected_lines, stored, ["line_id"])
                )
            )
        dedup_columns = {
            "ps": F.col("action_name"),
            "logged_ms": to_epoch_millis(F.col("logged_at")),
        }
        changes = (
            classify_duplicates(affected_lines.withColumns(dedup_columns))
            .withColumn("change", F.expr("int(verdict = 'kept') - zeroifnull(shown)"))
            .filter("shown IS NULL OR change <> 0")
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        feed.append(server_log.inline_parameters(changes, F.expr("change <> 0")))

    run_micro_batches(lines, process_batch, folder, trigger_interval)
    return feed


def stream_raw_feed(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> FeedTable:
    """Store the data statements of all clients as logged, and count unparseable lines."""
    spark = lines.sparkSession
    feed = FeedTable(
        spark, folder, "feed", _RAW_FEED_SCHEMA, ["line_id"], "file_modified"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        fields = ["message", "application_name"]
        parsed = server_log.parse_lines(ensure_line_ids(batch, batch_id), fields)
        with cached(parsed.drop("line_text")) as pruned:
            record_outcome_counts(pruned, folder)
            feed.append_new(server_log.extract_plain_statements(pruned), span_of=pruned)

    run_micro_batches(lines, process_batch, folder, trigger_interval)
    return feed


def open_error_rates(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the output table of :func:`stream_error_rates`."""
    return MergeOnReadTable(
        spark,
        folder,
        "windows",
        "server_name string, window_start timestamp_ntz, line_count bigint, error_count bigint",
        lambda df: df.groupBy("server_name", "window_start").agg(
            F.max("line_count").alias("line_count"),
            F.max("error_count").alias("error_count"),
            (F.max("error_count") / F.max("line_count")).alias("error_share"),
        ),
    )


def stream_error_rates(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> MergeOnReadTable:
    """Maintain line and error counts per server over one-hour windows sliding every 15 minutes.

    Windows affected by a batch are recomputed from the stored, deduplicated lines. Counts never
    decrease, so the maximum stored for a window is the correct value.
    """
    spark = lines.sparkSession
    history = FeedTable(
        spark,
        folder,
        "lines",
        "line_key binary, server_name string, logged_at timestamp_ntz, is_error boolean",
        ["line_key"],
        "logged_at",
    )
    rates = open_error_rates(spark, folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        parsed = server_log.parse_lines(batch, ["timestamp", "error_severity"]).select(
            server_log.line_dedup_key().alias("line_key"),
            "server_name",
            parse_log_time(F.col("timestamp")).alias("logged_at"),
            server_log.is_error().alias("is_error"),
        )
        with cached(parsed):
            with_timestamp = parsed.filter("logged_at IS NOT NULL")
            history.append_new(with_timestamp.distinct(), span_of=with_timestamp)
            lines_in_range = history.around(with_timestamp, timedelta(hours=1))
        window_counts = lines_in_range.groupBy(
            "server_name", F.window("logged_at", "1 hour", "15 minutes")
        ).agg(
            F.count("*").alias("line_count"),
            F.count_if("is_error").alias("error_count"),
        )
        rates.update(window_counts.withColumn("window_start", F.col("window.start")))

    run_micro_batches(lines, process_batch, folder, trigger_interval)
    return rates


def open_audit_feed(spark: SparkSession, folder: str) -> FeedTable:
    """Open the output table of :func:`stream_audit_feed`; lookups by lowercase host sort by SCN."""
    table_args = _AUDIT_FEED_SCHEMA, ["call_id"], "audit_ts"
    return FeedTable(spark, folder, "feed", *table_args, sort_by=["host", "scn"])


def stream_audit_feed(
    audit_rows: DataFrame,
    owners: Sequence[str],
    folder: str,
    trigger_interval: str | None = None,
) -> FeedTable:
    """Store each audited call on the objects of ``owners`` once, with its bind values inlined."""
    feed = open_audit_feed(audit_rows.sparkSession, folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        calls = audit.reconstruct_statements(batch, owners)
        feed.append_new(calls.withColumn("host", F.lower("userhost")), span_of=batch)

    run_micro_batches(audit_rows, process_batch, folder, trigger_interval)
    return feed


def open_recent_audit(
    spark: SparkSession, folder: str, limit: int = 100
) -> MergeOnReadTable:
    """Open the output table of :func:`stream_recent_audit`."""
    newest_first = [F.desc_nulls_last(name) for name in ("audit_ts", "scn", "entry_id")]
    return MergeOnReadTable(
        spark,
        folder,
        "recent",
        "userhost string, entry_id bigint, audit_ts timestamp_ntz, scn bigint, "
        "action_name string, sql_text string",
        lambda entries: top_n_per_group(
            entries.distinct(), ["userhost"], newest_first, limit
        ),
    )


def stream_recent_audit(
    audit_rows: DataFrame,
    owners: Sequence[str],
    folder: str,
    trigger_interval: str | None = None,
    limit: int = 100,
) -> MergeOnReadTable:
    """Maintain the latest ``limit`` audited statements per host, with a 1-based rank in ``place``."""
    recent = open_recent_audit(audit_rows.sparkSession, folder, limit)

    def process_batch(batch: DataFrame, _: int) -> None:
        statements = audit.filter_application_rows(batch, owners).filter(
            "userhost <> '' AND sql_text <> ''"
        )
        recent.update(statements.withColumn("userhost", F.upper("userhost")))

    run_micro_batches(audit_rows, process_batch, folder, trigger_interval)
    return recent


def _read_group_history(feed: FeedTable, incoming: DataFrame) -> DataFrame:
    """Return the stored lines of this batch's groups, with ``shown`` marking the active ones.

    A group never spans sessions, so only sessions in this batch's start time range are read.
    """
    stored = feed.around(incoming)
    groups = incoming.select("group_id").distinct()
    return (
        skew_safe_join(stored, groups, ["group_id"], ["line_id"], "left_semi")
        .groupBy("line_id")
        .agg(
            F.max_by(F.struct(*incoming.columns), "batch_id").alias("line"),
            F.sum("change").cast("int").alias("shown"),
        )
        .select("line.*", "shown")
    )
