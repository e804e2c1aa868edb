"""Parse PostgreSQL JSON log lines (line_id, server_name, file_name, file_modified, line_text)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions import sql_text
from ferryline.functions.basics import any_of
from ferryline.functions.json_text import is_string_member, may_be_non_string
from ferryline.functions.text import contains_any
from ferryline.functions.times import to_epoch_millis, from_epoch_micros, parse_log_time
from ferryline.functions.values import fingerprint
from ferryline.operators.duplicates import classify_duplicates
from ferryline.operators.json_rows import with_parsed_json
from ferryline.operators.rows import repartition_small_scan, with_column_once
from ferryline.sources.scratch import materialize

# Log fields to parse, with their data types.
LOG_FIELDS = {
    "timestamp": "STRING",
    "user": "STRING",
    "dbname": "STRING",
    "remote_host": "STRING",
    "pid": "BIGINT",
    "session_id": "STRING",
    "line_num": "BIGINT",
    "ps": "STRING",
    "vxid": "STRING",
    "error_severity": "STRING",
    "message": "STRING",
    "detail": "STRING",
    "application_name": "STRING",
    "query_id": "BIGINT",
}
# Fields required for deduplication.
DEDUP_FIELDS = ("timestamp", "session_id", "pid", "vxid", "ps", "message")
OUTCOMES = ("parsed", "unreadable")
ERROR_SEVERITIES = ("ERROR", "FATAL", "PANIC")
STATEMENT_PHASES = ("BIND", *sql_text.DATA_VERBS)

# Used to distinguish application statements from system and replication traffic.
APPLICATION = "PostgreSQL JDBC Driver"
REPLICATION_CLIENT = "Debezium"
SYSTEM_PREFIX = "pg_"
SYSTEM_RELATIONS = ("pg_catalog", "pg_replication_slots")

LOG_FILE_PREFIX = "postgresql-"
LOG_FILE_SUFFIX = ".json.json"


def parse_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``fields`` as strings, plus an ``outcome``: parsed, or unreadable if not a JSON object."""
    fields_ddl = ", ".join(f"`{name}`: string" for name in fields)
    return with_parsed_json(
        repartition_small_scan(lines_df), "entry", "line_text", f"struct<{fields_ddl}>"
    ).selectExpr(
        *lines_df.columns,
        "IF(entry IS NULL, 'unreadable', 'parsed') AS outcome",
        "entry.*",
    )


def line_dedup_key() -> Column:
    """Return a compact key for deduplicating lines that a server sent more than once."""
    return fingerprint("server_name", "line_text")


def is_error() -> Column:
    """Return true if a parsed line has an error severity."""
    return F.coalesce(F.col("error_severity").isin(*ERROR_SEVERITIES), F.lit(False))


def parse_typed_lines(lines_df: DataFrame) -> DataFrame:
    """Add all typed log fields, plus ``is_readable`` for JSON objects that match the schema."""

    def has_type_mismatch(name: str) -> Column:
        value = F.col("entry")[name]
        needs_type_check = value.isNotNull() & may_be_non_string(value)
        return needs_type_check & ~is_string_member(F.col("line_text"), name)

    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in LOG_FIELDS.items()
    )
    parsed_df = with_parsed_json(
        repartition_small_scan(lines_df),
        "entry",
        "line_text",
        f"struct<{fields_ddl}>",
        exact_types=True,
    )
    any_mismatch = any_of(
        has_type_mismatch(name)
        for name, data_type in LOG_FIELDS.items()
        if data_type == "STRING"
    )
    is_readable = F.col("entry").isNotNull() & ~any_mismatch
    return (
        with_column_once(parsed_df, "is_readable", is_readable)
        .select(*lines_df.columns, "is_readable", "entry.*")
        .withColumn("timestamp", parse_log_time(F.col("timestamp")))
        .withColumnsRenamed({"timestamp": "logged_at", "user": "username"})
        .withColumn("error_text", _error_text())
    )


def get_latest_file_per_server(
    files_df: DataFrame, prefix: str = LOG_FILE_PREFIX, suffix: str = LOG_FILE_SUFFIX
) -> DataFrame:
    """Return each server's most recently modified file matching ``prefix`` and ``suffix``."""
    file_name = F.col("file_name")
    order_cols = ["file_modified", "file_name"]
    latest_file = F.max(
        F.struct(*order_cols, *files_df.drop("server_name", *order_cols).columns)
    )
    return (
        files_df.filter(file_name.startswith(prefix) & file_name.endswith(suffix))
        .groupBy("server_name")
        .agg(latest_file.alias("newest"))
        .select("server_name", "newest.*")
        .select(*files_df.columns)
    )


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Return the modification time, line count, and first and last line IDs of each log file."""
    return lines_df.groupBy("server_name", "file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.count("*").alias("line_count"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def build_runnable_statements(lines_df: DataFrame) -> DataFrame:
    """Return the statement of each line that lists bind parameters, with their values inlined."""
    statement = sql_text.strip_phase_prefix(F.col("message"))
    parameterized_df = parse_lines(lines_df, ["message", "detail"]).filter(
        "message IS NOT NULL AND startswith(detail, 'Parameters:')"
    )
    inlined = sql_text.inline_parameters(F.col("statement"), F.col("detail"))
    return with_column_once(
        parameterized_df.withColumn("statement", statement), "inlined", inlined
    ).select("line_id", "inlined.*")


def extract_statement_lines(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed lines to statement phases and prepare them for deduplication.

    Adds statement, logged_at, logged_ms and ``group_id``, which is shared by all lines for the
    same statement in the same transaction.
    """
    statements_df = parsed_df.filter(
        F.col("message").isNotNull() & F.col("ps").isin(*STATEMENT_PHASES)
    )
    group_id = fingerprint("server_name", "session_id", "pid", "vxid", "statement")
    return (
        with_column_once(
            statements_df, "statement", sql_text.strip_phase_prefix(F.col("message"))
        )
        .withColumn("logged_at", parse_log_time(F.col("timestamp")))
        .withColumn("logged_ms", to_epoch_millis(F.col("logged_at")))
        .withColumn("group_id", group_id)
    )


def classify_statement_duplicates(lines_df: DataFrame) -> DataFrame:
    """Return the ``verdict`` and ``kept_line_id`` of every statement line, from any client."""
    parsed_df = parse_lines(lines_df, DEDUP_FIELDS)
    projected_df = materialize(
        extract_statement_lines(parsed_df).select(
            "group_id", "line_id", "ps", "logged_ms"
        )
    )
    return classify_duplicates(projected_df).select(
        "line_id", "verdict", "kept_line_id"
    )


def extract_feed_lines(
    parsed_df: DataFrame, application: str = APPLICATION
) -> DataFrame:
    """Filter :func:`extract_statement_lines` to the application's reads and writes of its tables.

    ``sql_text`` keeps its placeholders, to be filled in by :func:`inline_parameters`.
    """
    statement = F.col("statement")
    # A session ID begins with the session's start time in hexadecimal epoch seconds.
    start_seconds = F.conv(
        F.regexp_substr("session_id", F.lit(r"\A[0-9a-f]{8}(?=\.)")), 16, 10
    )
    return (
        extract_statement_lines(
            parsed_df.filter(F.col("application_name") == application)
        )
        .filter(
            sql_text.classify_statement(statement).isNotNull()
            & ~contains_any(statement, SYSTEM_PREFIX)
        )
        .select(
            "line_id",
            "logged_at",
            F.lower("remote_host").alias("userhost"),
            F.col("user").alias("username"),
            F.col("ps").alias("action_name"),
            statement.alias("sql_text"),
            _error_text().alias("error_text"),
            "detail",
            from_epoch_micros(start_seconds.cast("bigint") * 1_000_000).alias(
                "session_start"
            ),
            "group_id",
        )
    )


def inline_parameters(lines_df: DataFrame, should_inline: Column) -> DataFrame:
    """Move ``detail`` values into ``sql_text`` for the selected :func:`extract_feed_lines` rows."""
    statement = F.col("sql_text")
    detail = F.col("detail")
    inlined_sql = sql_text.inline_parameters(statement, detail)["sql_text"]
    return lines_df.withColumns(
        {
            "sql_text": F.when(should_inline & (detail != ""), inlined_sql).otherwise(
                statement
            ),
            "detail": F.when(~should_inline, detail),
        }
    )


def extract_plain_statements(parsed_df: DataFrame) -> DataFrame:
    """Return lines with a data statement as logged, excluding system and replication traffic."""
    statement = F.col("sql_text")
    is_replication = F.coalesce("application_name", F.lit("")).contains(
        REPLICATION_CLIENT
    )
    return (
        with_column_once(
            parsed_df, "sql_text", sql_text.strip_first_label(F.col("message"))
        )
        .withColumn(
            "statement_kind", sql_text.classify_statement(statement, sql_text.ROW_VERBS)
        )
        .filter("statement_kind IS NOT NULL")
        .filter(~is_replication & ~contains_any(statement, *SYSTEM_RELATIONS))
    )


def extract_executions(lines_df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols``, built from statement, millis and userhost, per distinct timed execution."""
    message = F.col("message")
    parsed_df = parse_lines(lines_df, ["message", "remote_host"])
    timed_df = with_column_once(
        parsed_df, "millis", sql_text.extract_execution_millis(message)
    )
    executions_df = timed_df.filter("millis IS NOT NULL").withColumns(
        {
            "statement": sql_text.extract_executed_statement(message),
            "userhost": F.lower("remote_host"),
        }
    )
    return (
        executions_df.select(line_dedup_key().alias("line_key"), *cols)
        .distinct()
        .drop("line_key")
    )


def _error_text() -> Column:
    return F.when(is_error(), F.col("message"))
