"""Streaming deduplication of statement lines with bounded state.

The state holds one row per statement that has not expired as of the log's maximum event time. Each
batch rewrites it and evicts expired statements. Lines newer than all previous ones are deduplicated
against that state alone.

A late line can invalidate earlier results. Its group is reprocessed from the stored history,
starting just before that line, and the differences are written as corrections.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.operators import server_log
from ferryline.operators.expiring_duplicates import MAX_RETENTION, deduplicate_lines
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize
from ferryline.sources.text_files import ensure_line_ids
from ferryline.streaming.runner import advance_max_event_time, run_micro_batches
from ferryline.streaming.tables import (
    RetractableFeed,
    FeedTable,
    JobTable,
    get_active_entries,
)

_LINE_SCHEMA = "group_id binary, line_id bigint, ps string, logged_at timestamp_ntz"
_RETAINED_SCHEMA = f"{_LINE_SCHEMA}, suppressed bigint, held_until timestamp_ntz"
_FEED_OPTIONS = {"keys": ["line_id"], "time": "logged_at", "sort_by": ["logged_at"]}


def open_deduplicated_lines(spark: SparkSession, folder: str) -> RetractableFeed:
    """Open the output table of :func:`stream_deduplicated_lines`."""
    return RetractableFeed(
        spark,
        folder,
        "kept",
        f"{_RETAINED_SCHEMA}, batch_id long, change int",
        **_FEED_OPTIONS,
    )


def open_dedup_state(spark: SparkSession, folder: str) -> JobTable:
    """Open the state table of :func:`stream_deduplicated_lines`."""
    return JobTable(spark, folder, "remembered", _RETAINED_SCHEMA)


def stream_deduplicated_lines(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> RetractableFeed:
    """Store statement lines from all clients, dropping duplicates of unexpired lines.

    See :mod:`ferryline.operators.expiring_duplicates` for the rule. Lines without a timestamp are
    kept but never added to the state. Results do not depend on batch boundaries, restarts or
    arrival order.
    """
    spark = lines.sparkSession
    history = FeedTable(spark, folder, "lines", _LINE_SCHEMA, **_FEED_OPTIONS)
    feed = open_deduplicated_lines(spark, folder)
    state = open_dedup_state(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = server_log.parse_lines(
            ensure_line_ids(batch, batch_id), server_log.DEDUP_FIELDS
        )
        pruned = server_log.extract_statement_lines(parsed).select(
            "group_id", "line_id", "ps", "logged_at"
        )
        incoming = materialize(pruned)
        new_lines = history.unseen(incoming, span_of=incoming).withColumn(
            "suppressed", F.lit(0)
        )
        previous_max_time, max_time = advance_max_event_time(
            incoming, "logged_at", folder
        )

        previous_entries = context = state.read()
        late_lines = new_lines.filter(F.col("logged_at") <= previous_max_time)
        if not late_lines.isEmpty():
            start_times = materialize(
                late_lines.groupBy("group_id").agg(
                    F.min("logged_at").alias("logged_at")
                )
            )
            affected_entries, replay_lines = _get_lines_to_reprocess(
                feed, history, start_times
            )
            on_time_state = previous_entries.join(start_times, "group_id", "left_anti")
            previous_entries = on_time_state.unionByName(affected_entries)
            context = on_time_state.unionByName(replay_lines, allowMissingColumns=True)

        with_timestamp = context.select(new_lines.columns).union(
            new_lines.filter("logged_at IS NOT NULL")
        )
        deduplicated = materialize(deduplicate_lines(with_timestamp))
        without_timestamp = new_lines.filter("logged_at IS NULL")
        feed.correct(
            previous_entries,
            deduplicated.unionByName(without_timestamp, allowMissingColumns=True),
            batch_id,
        )
        state.replace(deduplicated.filter(F.col("held_until") > max_time))
        history.append(new_lines)

    run_micro_batches(lines, process_batch, folder, trigger_interval)
    return feed


def _get_lines_to_reprocess(
    feed: RetractableFeed, history: FeedTable, start_times: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the feed entries affected by late data and the stored lines to replay.

    An entry is affected if it expires at or after its group's start time. Each group is replayed
    from its first affected entry.
    """
    recent = get_active_entries(
        feed.onward_of(start_times, MAX_RETENTION), feed.keys
    ).drop("batch_id")
    affected_entries = materialize(
        skew_safe_join(
            recent,
            start_times.toDF("group_id", "start"),
            ["group_id"],
            feed.keys,
            "inner",
        )
        .filter("held_until >= start")
        .drop("start")
    )
    sort_key = F.struct("logged_at", "line_id")
    min_sort_keys = materialize(
        affected_entries.groupBy("group_id").agg(F.min(sort_key).alias("first"))
    )
    stored = history.onward_of(start_times, MAX_RETENTION).withColumn(
        "suppressed", F.lit(0)
    )
    group_lines = skew_safe_join(
        stored, min_sort_keys, ["group_id"], history.keys, "inner"
    )
    return affected_entries, group_lines.filter(sort_key >= F.col("first")).drop(
        "first"
    )
