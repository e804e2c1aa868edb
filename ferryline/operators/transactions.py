"""Group change events by transaction and validate event counts against the END markers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.json_text import parse_members, parse_non_string_members
from ferryline.operators.change_events import IS_EVENT, MESSAGE_ID_COLUMNS
from ferryline.operators.change_pairs import SOURCE_CONNECTOR, TARGET_CONNECTOR
from ferryline.operators.json_rows import with_parsed_json
from ferryline.operators.rows import repartition_small_scan, with_column_once

MARKER_TOPIC = "postgres.transaction"
COUNTED_OPS = {"inserts": "c", "updates": "u", "deletes": "d"}

_TRANSACTION_KEY = ["connector", "tx_id"]


def extract_transaction_messages(messages_df: DataFrame) -> DataFrame:
    """Return the messages that belong to a transaction, including duplicates.

    Change events have ``connector``, ``tx_id`` and ``op``. END markers have the transaction ID in
    ``ended`` and the expected event count in ``declared_events``.
    """
    schema = "struct<op: string, source: string, status: string, id: string, event_count: bigint>"
    parsed_df = with_parsed_json(
        repartition_small_scan(messages_df), "body", "msg_value", schema
    )
    # IDs must be JSON strings, which parse as empty here. Events may also use an integer ID.
    non_string_tx_id = parse_non_string_members(F.col("body.source"))["txId"]
    is_event = (
        F.expr(f"body.{IS_EVENT}")
        & F.col("source.connector").isin(SOURCE_CONNECTOR, TARGET_CONNECTOR)
        & non_string_tx_id.rlike(r"\A(?:-?\d+)?\z")
    )
    is_marker = (
        (F.col("topic") == MARKER_TOPIC)
        & F.expr("body.status = 'END' AND body.event_count IS NOT NULL")
        & (parse_non_string_members(F.col("msg_value"))["id"] == "")
    )
    tx_fields = F.struct(
        F.col("source.connector").alias("connector"),
        F.when(is_event, F.col("source.txId")).alias("tx_id"),
        "body.op",
        F.when(is_marker, F.col("body.id")).alias("ended"),
        F.col("body.event_count").alias("declared_events"),
    )
    return (
        with_column_once(
            parsed_df.withColumn("source", parse_members(F.col("body.source"))),
            "traits",
            tx_fields,
        )
        .select(*MESSAGE_ID_COLUMNS, "msg_ts", "traits.*")
        .filter("tx_id IS NOT NULL OR ended IS NOT NULL")
    )


def compute_partial_aggregates(deduplicated_df: DataFrame) -> DataFrame:
    """Aggregate a deduplicated batch of :func:`extract_transaction_messages` rows by transaction."""
    events_df = deduplicated_df.filter("tx_id IS NOT NULL")
    markers_df = deduplicated_df.filter("ended IS NOT NULL").selectExpr(
        f"'{TARGET_CONNECTOR}' AS connector",
        "ended AS tx_id",
        "struct(msg_offset, declared_events) AS marker",
    )
    return (
        events_df.unionByName(markers_df, allowMissingColumns=True)
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            *[
                F.count_if(F.col("op") == op).alias(name)
                for name, op in COUNTED_OPS.items()
            ],
            F.sort_array(F.collect_set("topic")).alias("topics"),
            F.min("msg_ts").alias("first_at"),
            F.max("msg_ts").alias("last_at"),
            F.max("marker").alias("marker"),
        )
    )


def merge_partial_aggregates(parts: DataFrame) -> DataFrame:
    """Merge :func:`compute_partial_aggregates` results into one row per transaction."""
    return parts.groupBy(*_TRANSACTION_KEY).agg(
        *[F.sum(name).alias(name) for name in COUNTED_OPS],
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("topics")))).alias(
            "topics"
        ),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.max("marker").alias("marker"),
    )


def summarize_transactions(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates; ``is_complete`` means the event count matches the latest marker."""
    return (
        merge_partial_aggregates(parts)
        .withColumn("topics", F.when(F.size("topics") > 0, F.array_join("topics", ",")))
        .withColumn("declared_events", F.col("marker.declared_events"))
        .withColumn(
            "is_complete", F.expr(f"declared_events = {' + '.join(COUNTED_OPS)}")
        )
        .drop("marker")
    )
