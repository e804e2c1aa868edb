"""Analyze the source audit trail: one row per statement and object, polled in overlapping windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions.images import operation_name
from ferryline.functions.sketches import estimate_distinct
from ferryline.functions.sql_text import ROW_VERBS, inline_binds
from ferryline.functions.text import contains_any
from ferryline.functions.values import fingerprint
from ferryline.operators.change_events import MESSAGE_ID_COLUMNS, extract_change_events
from ferryline.operators.change_pairs import SOURCE_CONNECTOR
from ferryline.operators.skew import fits_broadcast, skew_safe_join
from ferryline.sources.scratch import materialize

AUDIT_SCHEMA = (
    "entry_id bigint, session_id bigint, audit_ts timestamp_ntz, userhost string, "
    "username string, action_name string, obj_owner string, obj_name string, sql_text string, "
    "sql_bind string, scn bigint"
)
# Timestamps have one-second precision, so the system change number (SCN) breaks ties.
AUDIT_ORDER = ["audit_ts", "coalesce(scn, 0)"]
# Substrings that identify queries against the database's system views.
SYSTEM_VIEW_MARKERS = ("v$", "dba_")


def filter_application_rows(audit: DataFrame, owners: Sequence[str]) -> DataFrame:
    """Keep the audit rows for reads and writes of objects that belong to one of ``owners``."""
    return audit.filter(_is_row_access() & F.col("obj_owner").isin(*owners))


def reconstruct_statements(audit: DataFrame, owners: Sequence[str]) -> DataFrame:
    """Return distinct application calls with a ``call_id`` and bind values inlined in ``full_sql``.

    Deduplication is needed because the trail has one row per object accessed and repeats rows.
    """
    call_cols = ["audit_ts", "userhost", "username", "action_name", "scn"]
    dedup_cols = [*call_cols, "sql_text", "sql_bind"]
    full_sql = inline_binds(F.col("sql_text"), F.col("sql_bind"))
    return (
        filter_application_rows(audit, owners)
        .filter(~_reads_system_views())
        .select(*dedup_cols)
        .distinct()
        .select(
            fingerprint(*dedup_cols).alias("call_id"),
            *call_cols,
            full_sql.alias("full_sql"),
        )
    )


def summarize_table_usage(audit: DataFrame) -> DataFrame:
    """Return read, write, host and session counts and the last write time for each table."""
    table_cols = ["obj_owner", "obj_name"]
    action = F.col("action_name")
    host = F.lower("userhost").alias("host")
    return (
        audit.dropna(subset=table_cols)
        .filter(
            _is_row_access() & (F.col("sql_text").isNull() | ~_reads_system_views())
        )
        .select(*table_cols, "entry_id", "session_id", "audit_ts", action, host)
        .distinct()
        .groupBy(*table_cols)
        .agg(
            *[
                F.count_if(action == verb).alias(f"{verb.lower()}s")
                for verb in ROW_VERBS
            ],
            F.count_distinct("host").alias("hosts"),
            F.count_distinct("session_id").alias("sessions"),
            F.max(F.when(action != "SELECT", F.col("audit_ts"))).alias("last_write"),
        )
    )


def count_distinct_statements(audit: DataFrame) -> DataFrame:
    """Estimate distinct SQL texts per host and day. Rows with a null day hold per-host totals."""
    statements = audit.dropna(subset=["userhost", "sql_text"]).select(
        F.upper("userhost").alias("userhost"),
        F.col("audit_ts").cast("date").alias("audit_day"),
        F.xxhash64("sql_text").alias("text_hash"),
        "audit_ts",
    )
    daily_keys = ["userhost", "audit_day"]
    return statements.groupingSets([daily_keys, ["userhost"]], *daily_keys).agg(
        estimate_distinct(F.col("text_hash")).alias("distinct_statements"),
        F.max("audit_ts").alias("last_seen"),
    )


def link_changes_to_audit(messages: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the number of matching audit rows and the first match for each source change event."""
    join_keys = ["scn", "obj_owner", "obj_name", "action_name"]
    attribution_cols = ["entry_id", "userhost", "username"]
    events = (
        extract_change_events(
            messages, "connector", "scn", "schema_name", "table_name", "op"
        )
        .filter(F.col("connector") == SOURCE_CONNECTOR)
        .select(
            *MESSAGE_ID_COLUMNS,
            "scn",
            "schema_name",
            "table_name",
            operation_name(F.col("op")),
        )
        .toDF(*MESSAGE_ID_COLUMNS, *join_keys)
    )
    audit_summary = (
        audit.filter("action_name IN ('INSERT', 'UPDATE', 'DELETE')")
        .dropna(subset=join_keys)
        .select(*join_keys, *attribution_cols)
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("causes"),
            F.min(F.struct(*attribution_cols)).alias("first_cause"),
        )
    )
    # The non-broadcast join scans the events twice, so materialize them to avoid reparsing.
    events = events if fits_broadcast(audit_summary) else materialize(events)
    joined = skew_safe_join(events, audit_summary, join_keys, MESSAGE_ID_COLUMNS)
    return joined.select(
        *MESSAGE_ID_COLUMNS, F.zeroifnull("causes").alias("causes"), "first_cause.*"
    )


def _is_row_access() -> Column:
    return F.col("action_name").isin(*ROW_VERBS)


def _reads_system_views() -> Column:
    return contains_any(F.col("sql_text"), *SYSTEM_VIEW_MARKERS)
