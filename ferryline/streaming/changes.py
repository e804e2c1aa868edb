"""Streaming jobs that consume CDC topics.

Each job stores its tables and checkpoint in one folder; the ``open_*`` functions let other programs
read those tables.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.functions import images
from ferryline.operators import change_pairs, replication, transactions
from ferryline.operators.change_events import (
    IS_EVENT,
    MESSAGE_ID_COLUMNS,
    build_feed_entries,
    parse_messages,
)
from ferryline.operators.skew import top_n_per_group
from ferryline.operators.transactions import COUNTED_OPS
from ferryline.streaming.runner import cached, record_outcome_counts, run_micro_batches
from ferryline.streaming.tables import FeedTable, MergeOnReadTable

_MESSAGE_SCHEMA = "topic string, msg_offset bigint, msg_ts timestamp_ntz"
_FEED_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, op string, connector string, table_name string, actor string, "
    "before map<string,string>, after map<string,string>"
)
_MATCH_CANDIDATE_SCHEMA = (
    "topic string, msg_offset bigint, connector string, table_name string, op string, "
    "row_id string, ts_ms bigint, committed_at timestamp_ntz, batch_id bigint"
)
_PAIR_KEY_COLUMNS = ["source_topic", "source_offset", "target_topic", "target_offset"]
_PAIR_SCHEMA = (
    "source_topic string, source_offset bigint, target_topic string, target_offset bigint, "
    "table_name string, op string, row_id string, gap_ms bigint, committed_at timestamp_ntz"
)
_TRANSACTION_EVENT_SCHEMA = f"{_MESSAGE_SCHEMA}, connector string, tx_id string, op string, ended string, declared_events bigint"
_TRANSACTION_PARTIAL_SCHEMA = (
    "connector string, tx_id string, inserts bigint, updates bigint, deletes bigint, "
    "topics array<string>, first_at timestamp_ntz, last_at timestamp_ntz, "
    "marker struct<msg_offset: bigint, declared_events: bigint>"
)


def open_change_feed(spark: SparkSession, folder: str) -> FeedTable:
    """Open the output table of :func:`stream_change_feed`, which supports lookups by topic."""
    return FeedTable(
        spark,
        folder,
        "feed",
        _FEED_SCHEMA,
        MESSAGE_ID_COLUMNS,
        "msg_ts",
        sort_by=MESSAGE_ID_COLUMNS,
    )


def stream_change_feed(
    messages: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    date_pattern: str = images.DATE_FIELD_PATTERN,
) -> FeedTable:
    """Store parsed, deduplicated messages with formatted dates, and count skipped messages."""
    feed = open_change_feed(messages.sparkSession, folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        parsed = parse_messages(batch).drop(
            "msg_key", "row_id", "schema_name", "scn", "ts_ms"
        )
        with cached(parsed):
            record_outcome_counts(parsed, folder)
            deduplicated = parsed.filter("outcome = 'parsed'").dropDuplicates(
                MESSAGE_ID_COLUMNS
            )
            feed.append_new(
                build_feed_entries(deduplicated, date_pattern), span_of=parsed
            )

    run_micro_batches(messages, process_batch, folder, trigger_interval)
    return feed


def stream_change_pairs(
    messages: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    tolerance_ms: int = change_pairs.TOLERANCE_MS,
) -> FeedTable:
    """Store each pair of matching source and target events as soon as both have arrived."""
    spark = messages.sparkSession
    history = FeedTable(
        spark,
        folder,
        "events",
        _MATCH_CANDIDATE_SCHEMA,
        MESSAGE_ID_COLUMNS,
        "committed_at",
    )
    pairs = FeedTable(
        spark, folder, "pairs", _PAIR_SCHEMA, _PAIR_KEY_COLUMNS, "committed_at"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        events = change_pairs.extract_matchable_events(batch).withColumns(
            {
                "committed_at": change_pairs.clamped_commit_time(),
                "batch_id": F.lit(batch_id).cast("bigint"),
            }
        )
        with cached(events):
            history.append_new(events.distinct(), span_of=events)
            candidates = history.around(events, timedelta(milliseconds=tolerance_ms))
        is_new = F.col("batch_id") == batch_id
        is_source = F.col("connector") == change_pairs.SOURCE_CONNECTOR
        # Join new source events to all target events, and earlier ones to new target events only.
        new_source_pairs, stored_source_pairs = (
            change_pairs.find_all_pairs(candidates.filter(condition), tolerance_ms)
            for condition in (is_new | ~is_source, is_new != is_source)
        )
        pairs.append_new(
            new_source_pairs.union(stored_source_pairs).selectExpr(
                "source.topic AS source_topic",
                "source.msg_offset AS source_offset",
                "target.topic AS target_topic",
                "target.msg_offset AS target_offset",
                "table_name",
                "op",
                "row_id",
                "target.ts_ms - source.ts_ms AS gap_ms",
                "source.committed_at",
            ),
            span_of=candidates,
        )

    run_micro_batches(messages, process_batch, folder, trigger_interval)
    return pairs


def open_recent_changes(
    spark: SparkSession, folder: str, limit: int = 100
) -> MergeOnReadTable:
    """Open the output table of :func:`stream_recent_changes`."""
    newest_first = [F.desc(name) for name in ("msg_ts", "topic", "msg_offset")]
    return MergeOnReadTable(
        spark,
        folder,
        "timeline",
        f"connector string, {_MESSAGE_SCHEMA}, operation string, table_name string",
        lambda events: top_n_per_group(
            events.distinct(), ["connector"], newest_first, limit
        ),
    )


def stream_recent_changes(
    messages: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    limit: int = 100,
) -> MergeOnReadTable:
    """Maintain the latest ``limit`` events per connector, with a 1-based rank in ``place``."""
    timeline = open_recent_changes(messages.sparkSession, folder, limit)
    connectors = [change_pairs.SOURCE_CONNECTOR, change_pairs.TARGET_CONNECTOR]

    def process_batch(batch: DataFrame, _: int) -> None:
        timeline.update(
            parse_messages(batch, with_images=False)
            .filter(F.expr(IS_EVENT) & F.col("connector").isin(connectors))
            .withColumn("operation", images.operation_name(F.col("op")))
            .withColumn("table_name", images.table_label(F.col("table_name")))
        )

    run_micro_batches(messages, process_batch, folder, trigger_interval)
    return timeline


def open_change_rates(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the output table of :func:`stream_change_rates`."""
    max_counts = [F.max(name).alias(name) for name in COUNTED_OPS]
    return MergeOnReadTable(
        spark,
        folder,
        "rates",
        "topic string, window_start timestamp_ntz, inserts bigint, updates bigint, deletes bigint",
        lambda df: df.groupBy("topic", "window_start").agg(*max_counts),
    )


def stream_change_rates(
    messages: DataFrame, folder: str, trigger_interval: str | None = None
) -> MergeOnReadTable:
    """Maintain insert, update and delete counts per topic and hour of broker time.

    Windows affected by a batch are recomputed from the stored, deduplicated events. Counts never
    decrease, so the maximum stored for a window is the correct value.
    """
    spark = messages.sparkSession
    history = FeedTable(
        spark,
        folder,
        "events",
        f"{_MESSAGE_SCHEMA}, op string",
        MESSAGE_ID_COLUMNS,
        "msg_ts",
    )
    rates = open_change_rates(spark, folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        parsed = parse_messages(batch, with_images=False).filter(IS_EVENT)
        with cached(parsed.select(*MESSAGE_ID_COLUMNS, "msg_ts", "op")) as events:
            history.append_new(events.distinct(), span_of=events)
            events_in_range = history.around(events, timedelta(hours=1))
        count_exprs = [
            F.count_if(F.col("op") == op).alias(name)
            for name, op in COUNTED_OPS.items()
        ]
        window_counts = events_in_range.groupBy(
            "topic", F.window("msg_ts", "1 hour")
        ).agg(*count_exprs)
        rates.update(window_counts.withColumn("window_start", F.col("window.start")))

    run_micro_batches(messages, process_batch, folder, trigger_interval)
    return rates


def open_transaction_partials(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Open the output table of :func:`stream_transactions`."""
    return MergeOnReadTable(
        spark,
        folder,
        "transactions",
        _TRANSACTION_PARTIAL_SCHEMA,
        transactions.merge_partial_aggregates,
    )


def stream_transactions(
    messages: DataFrame, folder: str, trigger_interval: str | None = None
) -> MergeOnReadTable:
    """Store each batch's partial aggregates per transaction, counting every message once.

    Partial aggregates are merged on compaction or read, so a batch never reads a transaction's
    earlier events. See also :func:`ferryline.operators.transactions.summarize_transactions`.
    """
    spark = messages.sparkSession
    history = FeedTable(
        spark,
        folder,
        "messages",
        _TRANSACTION_EVENT_SCHEMA,
        MESSAGE_ID_COLUMNS,
        "msg_ts",
    )
    partials = open_transaction_partials(spark, folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            transactions.extract_transaction_messages(batch).distinct()
        ) as incoming:
            new_messages = history.unseen(incoming, span_of=incoming)
            history.append(new_messages)
            partials.update(transactions.compute_partial_aggregates(new_messages))

    run_micro_batches(messages, process_batch, folder, trigger_interval)
    return partials


def open_replica(
    spark: SparkSession, table: replication.ReplicatedTable, folder: str
) -> MergeOnReadTable:
    """Open the output table of :func:`stream_replication`."""
    return MergeOnReadTable(
        spark,
        folder,
        "table",
        f"{table.schema}, msg_offset bigint, op string",
        lambda changes: replication.get_latest_changes(changes, table.key),
    )


def open_dead_letters(spark: SparkSession, folder: str) -> FeedTable:
    """Open the table of unapplied replication messages, each with its reason in ``problem``."""
    schema = "msg_offset bigint, msg_ts timestamp_ntz, msg_value string, problem string"
    return FeedTable(spark, folder, "set_aside", schema, ["msg_offset"], "msg_ts")


def stream_replication(
    messages: DataFrame,
    table: replication.ReplicatedTable,
    folder: str,
    trigger_interval: str | None = None,
) -> tuple[MergeOnReadTable, FeedTable]:
    """Apply a replication topic and return the latest change per key and the dead-letter table.

    Deletes are retained as tombstones so that a late, older change cannot restore a deleted key.
    Use :func:`ferryline.operators.replication.get_live_rows` to get the table's current rows.
    """
    spark = messages.sparkSession
    replica = open_replica(spark, table, folder)
    dead_letters = open_dead_letters(spark, folder)

    def process_batch(batch: DataFrame, _: int) -> None:
        decoded = replication.decode_messages(batch, table)
        pruned = decoded.withColumn(
            "msg_value", F.expr("IF(problem IS NULL, NULL, msg_value)")
        )
        with cached(pruned):
            replica.update(replication.filter_applicable_changes(pruned))
            dead_letters.append_new(
                pruned.filter("problem IS NOT NULL").distinct(), span_of=pruned
            )

    run_micro_batches(messages, process_batch, folder, trigger_interval)
    return replica, dead_letters
