"""Parse change data capture (CDC) topics and report on individual events and per-key history.

A *message* has topic, msg_offset, msg_ts, msg_key and msg_value, and may be delivered many times.
An *event* is a deduplicated message that holds an insert, update or delete (op c, u or d).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions import images
from ferryline.functions.basics import any_of
from ferryline.functions.json_text import parse_members, unwrap_floats, wrap_floats
from ferryline.functions.numbers import parse_integer
from ferryline.functions.times import to_epoch_millis
from ferryline.operators.json_rows import with_parsed_json
from ferryline.operators.rows import repartition_small_scan, with_column_once
from ferryline.operators.sequences import KeyedSequence
from ferryline.operators.skew import is_frequent_key
from ferryline.sources.scratch import materialize

MESSAGE_ID_COLUMNS = ["topic", "msg_offset"]
IS_EVENT = "op IN ('c', 'u', 'd')"

_SOURCE_SCHEMA = "struct<connector: string, schema: string, table: string, ts_ms: bigint, scn: string>"


def parse_messages(messages: DataFrame, with_images: bool = True) -> DataFrame:
    """Parse each message into columns, with an ``outcome`` of parsed, tombstone or unreadable.

    Extracts op, connector, schema_name, table_name, ts_ms, scn, row_id and, if ``with_images`` is
    set, the ``before`` and ``after`` row images as JSON strings.
    """
    image_cols = ["before", "after"] if with_images else []
    fields_ddl = (
        "".join(f"{name}: string, " for name in ["op", *image_cols])
        + f"source: {_SOURCE_SCHEMA}"
    )
    messages = repartition_small_scan(messages)
    if with_images:
        messages = messages.withColumn("msg_value", wrap_floats(F.col("msg_value")))
    parsed = with_parsed_json(
        messages, "body", "msg_value", f"struct<{fields_ddl}>"
    ).withColumns(
        {
            **{name: unwrap_floats(F.col(f"body.{name}")) for name in image_cols},
            "key": parse_members(F.col("msg_key")),
            "scn": parse_integer(F.col("body.source.scn")),
        }
    )
    return parsed.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "msg_ts",
        "msg_key",
        "IF(body IS NULL, IF(msg_value IS NULL, 'tombstone', 'unreadable'), 'parsed') AS outcome",
        "body.op",
        *image_cols,
        "body.source.connector",
        "body.source.schema AS schema_name",
        "body.source.table AS table_name",
        "body.source.ts_ms",
        "scn",
        "coalesce(key['ID'], key['id']) AS row_id",
    )


def extract_change_events(messages: DataFrame, *cols: str) -> DataFrame:
    """Return distinct events with only topic, msg_offset and ``cols``, to keep the shuffle small."""
    parsed = parse_messages(messages, with_images=bool({"before", "after"} & set(cols)))
    return parsed.filter(IS_EVENT).select(*MESSAGE_ID_COLUMNS, *cols).distinct()


def topic_matches(patterns: Sequence[str]) -> Column:
    """True if the topic fully matches one of the regular expressions."""
    return _matches_any(F.col("topic"), patterns)


@dataclass(frozen=True)
class CaptureRule:
    """A connector's table include and exclude lists, as regexes for the topic after ``prefix``.

    Patterns are case-insensitive and must match in full. An empty include list includes all tables.
    """

    prefix: str
    include: Sequence[str] = ()
    exclude: Sequence[str] = ()

    def captures(self) -> Column:
        """True if the connector captures a message's topic."""
        table = F.substr("topic", F.lit(len(self.prefix) + 1))
        is_included = _matches_any(table, self.include or [".*"], "i")
        is_excluded = _matches_any(table, self.exclude, "i")
        return F.col("topic").startswith(self.prefix) & is_included & ~is_excluded


def is_captured(rules: Sequence[CaptureRule]) -> Column:
    """True if any connector captures a message's topic."""
    return any_of(rule.captures() for rule in rules)


def summarize_topics(messages: DataFrame, rules: Sequence[CaptureRule]) -> DataFrame:
    """Return each topic's capture status, offset range, and delivery, message and tombstone counts."""
    return (
        messages.groupBy(*MESSAGE_ID_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.expr("bool_or(msg_value IS NULL) AS is_tombstone"),
        )
        .groupBy("topic")
        .agg(
            is_captured(rules).alias("captured"),
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("messages"),
            F.count_if("is_tombstone").alias("tombstones"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def build_feed_entries(
    parsed: DataFrame, date_pattern: str = images.DATE_FIELD_PATTERN
) -> DataFrame:
    """Format parsed messages for display, adding the ``actor`` and rendering dates as text."""
    image_cols, op = ("before", "after"), F.col("op")
    before, after = ((F.col(name), F.col(f"{name}_fields")) for name in image_cols)
    return (
        parsed.filter("outcome = 'parsed'")
        .withColumns(
            {f"{name}_fields": parse_members(F.col(name)) for name in image_cols}
        )
        .select(
            *MESSAGE_ID_COLUMNS,
            "msg_ts",
            "op",
            "connector",
            "table_name",
            F.coalesce(images.actor(*after), images.actor(*before)).alias("actor"),
            images.readable_fields(*before, op.isin("c", "u", "d"), date_pattern).alias(
                "before"
            ),
            images.readable_fields(*after, op.isin("c", "u"), date_pattern).alias(
                "after"
            ),
        )
    )


def explode_event_fields(messages: DataFrame) -> DataFrame:
    """Return one row per event and field, with the before and after values as display text."""
    events = extract_change_events(
        messages, "op", "table_name", "before", "after"
    ).withColumns({name: parse_members(F.col(name)) for name in ("before", "after")})
    exploded = events.withColumn(
        "field_name",
        F.explode(images.all_names(F.map_keys("before"), F.map_keys("after"))),
    )
    return exploded.select(
        *MESSAGE_ID_COLUMNS,
        "field_name",
        images.operation_name(F.col("op")).alias("operation"),
        images.table_label(F.col("table_name")).alias("table_name"),
        images.display_text(F.expr("before[field_name]")).alias("before_value"),
        images.display_text(F.expr("after[field_name]")).alias("after_value"),
    ).withColumn("is_different", F.expr("before_value <> after_value"))


def get_current_rows(messages: DataFrame) -> DataFrame:
    """Return the latest offset and ``after`` image per topic and key, excluding deleted keys."""
    latest = F.max_by(F.struct("op", "after"), "msg_offset")
    return (
        extract_change_events(
            messages.filter("msg_key IS NOT NULL"), "msg_key", "op", "after"
        )
        .groupBy("topic", "msg_key")
        .agg(
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("change_count"),
            latest.alias("latest"),
        )
        .filter("latest.op <> 'd'")
        .withColumn("after", parse_members(F.col("latest.after")))
        .drop("latest")
    )


def find_chain_breaks(messages: DataFrame) -> DataFrame:
    """Find events that are inconsistent with the row state after the previous event for their key.

    Each mismatch suggests that an intermediate event was lost.
    """
    keyed = messages.filter("msg_key IS NOT NULL")
    events = materialize(
        extract_change_events(keyed, "msg_key", "op", "before", "after")
    )
    event_pairs = (
        KeyedSequence.of(events, ["topic", "msg_key"], "msg_offset")
        .with_previous("previous", F.struct("msg_offset", "op", "after"))
        .rows()
        .filter("previous IS NOT NULL")
    )
    was_deleted = F.col("previous.op") == "d"
    finding = (
        F.when(F.col("op") == "c", F.when(~was_deleted, "insert_on_live"))
        .when(was_deleted, "change_on_deleted")
        .when(
            images.images_disagree(F.col("previous.after"), F.col("before")),
            "before_differs",
        )
    )
    return (
        with_column_once(event_pairs, "finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            *MESSAGE_ID_COLUMNS, "previous.msg_offset AS previous_offset", "finding"
        )
    )


def compute_event_lags(messages: DataFrame) -> DataFrame:
    """Compute ``lag_ms`` from source commit to topic arrival for each event with a commit time."""
    lag = F.try_subtract(to_epoch_millis(F.col("msg_ts")), F.col("ts_ms"))
    events = extract_change_events(messages, "msg_ts", "ts_ms").filter(
        "ts_ms IS NOT NULL"
    )
    return events.select(*MESSAGE_ID_COLUMNS, lag.alias("lag_ms"))


def find_hot_keys(messages: DataFrame, share: float) -> DataFrame:
    """Return exact counts for keys that account for at least ``share`` of all keyed deliveries.

    A frequency sketch prefilters the candidates, so infrequent keys are never shuffled.
    """
    key_cols = ["topic", "msg_key"]
    keyed = messages.filter("msg_key IS NOT NULL").select(*key_cols)
    total_deliveries = keyed.count()
    return (
        keyed.filter(is_frequent_key(keyed, key_cols, share / 2))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("deliveries"))
        .withColumn("total_deliveries", F.lit(total_deliveries).cast("bigint"))
        .filter(F.try_divide("deliveries", "total_deliveries") >= share)
    )


def _matches_any(text: Column, patterns: Sequence[str], flags: str = "") -> Column:
    return any_of(text.rlike(rf"(?s{flags})\A(?:{pattern})\z") for pattern in patterns)
