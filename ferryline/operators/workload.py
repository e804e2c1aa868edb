"""Workload and latency metrics for the source and target databases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.sketches import latency_aggregates
from ferryline.functions.sql_text import classify_statement, normalize_statement
from ferryline.operators.change_events import compute_event_lags
from ferryline.operators.server_log import extract_executions
from ferryline.operators.table_diff import side_counts, union_sides


def compute_statement_stats(log_df: DataFrame) -> DataFrame:
    """Aggregate call counts, durations and client host counts on the target by statement MD5."""
    statement_kind = F.coalesce(
        classify_statement(F.col("statement")), F.lit("OTHER")
    ).alias("statement_kind")
    return (
        extract_executions(
            log_df,
            F.md5("statement").alias("statement_md5"),
            statement_kind,
            "millis",
            "userhost",
        )
        .groupBy("statement_md5", "statement_kind")
        .agg(
            F.count("*").alias("calls"),
            F.sum("millis").alias("total_ms"),
            F.max("millis").alias("max_ms"),
            F.count_distinct("userhost").alias("hosts"),
        )
    )


def compute_duration_percentiles(log_df: DataFrame) -> DataFrame:
    """Compute statement duration percentiles on the target for each client host."""
    executions_df = extract_executions(log_df, "millis", "userhost")
    return executions_df.groupBy("userhost").agg(
        F.count("*").alias("calls"), *latency_aggregates("millis")
    )


def compute_lag_percentiles(messages_df: DataFrame) -> DataFrame:
    """Compute per-topic percentiles of the lag between a commit and its change event."""
    lags_by_topic = compute_event_lags(messages_df).groupBy("topic")
    return lags_by_topic.agg(
        F.count("*").alias("event_count"), *latency_aggregates("lag_ms")
    )


def compare_statement_shapes(audit_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compare source and target call counts for each normalized statement."""
    source_calls_df = (
        audit_df.filter("sql_text IS NOT NULL")
        .select("session_id", "audit_ts", "scn", "sql_text", F.md5("sql_bind"))
        .distinct()
        .selectExpr("sql_text AS statement")
    )
    return (
        union_sides(source_calls_df, extract_executions(log_df, "statement"))
        .groupBy("statement")
        .agg(*side_counts("calls"))
        .groupBy(normalize_statement(F.col("statement")).alias("shape"))
        .agg(*[F.sum(name).alias(name) for name in ("source_calls", "target_calls")])
        .selectExpr(
            "*",
            """CASE WHEN target_calls = 0 THEN 'source_only'
                    WHEN source_calls = 0 THEN 'target_only'
                    WHEN source_calls = target_calls THEN 'same_count'
                    ELSE 'other_count' END AS status""",
        )
    )
