"""Alert on change events that the other database engine has not matched within a timeout.

An event matched in time is never re-evaluated and is retained only as a match candidate. Other
events stay in a small pending table until the maximum broker timestamp across the topics passes
their deadline, at which point they become alerts. Each micro-batch evaluates its new events, the
pending events, and existing alerts whose commit times are close to those in the batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.errors import require_at_least
from ferryline.operators import change_pairs
from ferryline.operators.change_events import MESSAGE_ID_COLUMNS
from ferryline.sources.scratch import materialize
from ferryline.streaming.runner import advance_max_event_time, run_micro_batches
from ferryline.streaming.tables import (
    RetractableFeed,
    FeedTable,
    JobTable,
    get_active_entries,
)

DEFAULT_MATCH_TIMEOUT = timedelta(seconds=10)

_EVENT_SCHEMA = (
    "topic string, msg_offset bigint, msg_ts timestamp_ntz, connector string, table_name string, "
    "op string, row_id string, ts_ms bigint, committed_at timestamp_ntz"
)
_PENDING_SCHEMA = (
    f"{_EVENT_SCHEMA}, deadline timestamp_ntz, "
    "partner struct<msg_ts: timestamp_ntz, topic: string, msg_offset: bigint>"
)


def open_alerts(spark: SparkSession, job_dir: str) -> RetractableFeed:
    """Open the table written by :func:`stream_overdue_alerts`, for :func:`describe_alerts`."""
    schema = f"{_PENDING_SCHEMA}, batch_id bigint, change int"
    return RetractableFeed(
        spark, job_dir, "alerts", schema, MESSAGE_ID_COLUMNS, "committed_at"
    )


def open_pending_changes(spark: SparkSession, job_dir: str) -> JobTable:
    """Open the table of events that have no on-time match yet but are not past their deadline."""
    return JobTable(spark, job_dir, "waiting", _PENDING_SCHEMA)


def stream_overdue_alerts(
    messages: DataFrame,
    job_dir: str,
    trigger_interval: str | None = None,
    wait: timedelta = DEFAULT_MATCH_TIMEOUT,
    tolerance_ms: int = change_pairs.TOLERANCE_MS,
) -> RetractableFeed:
    """Emit an alert for each event that is not matched within ``wait``, measured in broker time.

    A match timestamped after the deadline is recorded on the alert. A late-arriving match whose
    broker timestamp meets the deadline retracts the alert.
    """
    require_at_least(0, wait=wait.total_seconds(), tolerance_ms=tolerance_ms)
    spark = messages.sparkSession
    tolerance = timedelta(milliseconds=tolerance_ms)
    events = FeedTable(
        spark, job_dir, "events", _EVENT_SCHEMA, MESSAGE_ID_COLUMNS, "committed_at"
    )
    alerts = open_alerts(spark, job_dir)
    pending = open_pending_changes(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _, max_event_time = advance_max_event_time(batch_df, "msg_ts", job_dir)
        matchable_events = change_pairs.extract_matchable_events(batch_df).distinct()
        batch_events = materialize(
            matchable_events.withColumn(
                "committed_at", change_pairs.clamped_commit_time()
            )
        )
        new_events = events.unseen(batch_events, span_of=batch_events)
        events.append(new_events)

        active_alerts = get_active_entries(
            alerts.around(batch_events, tolerance), MESSAGE_ID_COLUMNS
        ).drop("batch_id")
        unresolved_events = active_alerts.union(pending.read()).unionByName(
            new_events.withColumn("deadline", F.col("msg_ts") + wait),
            allowMissingColumns=True,
        )
        match_candidates = events.around(batch_events, tolerance)
        unmatched_or_late = materialize(
            change_pairs.with_first_match(
                unresolved_events, match_candidates, tolerance_ms
            )
            .withColumn("partner", F.least("partner", "first_match"))
            .filter("partner IS NULL OR partner.msg_ts > deadline")
        )
        pending.replace(unmatched_or_late.filter(F.col("deadline") >= max_event_time))
        alerts.correct(
            active_alerts,
            unmatched_or_late.filter(F.col("deadline") < max_event_time),
            batch_id,
        )

    run_micro_batches(messages, process_batch, job_dir, trigger_interval)
    return alerts


def describe_alerts(alerts: DataFrame) -> DataFrame:
    """Return each alert's event, deadline and match status (``late`` or ``missing``)."""
    return alerts.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "connector",
        "deadline",
        "IF(partner IS NULL, 'missing', 'late') AS status",
        "partner.topic AS partner_topic",
        "partner.msg_offset AS partner_offset",
        "partner.msg_ts AS partner_ts",
    )
