"""Match the events that the source and the target engine emit for the same change.

Two events match if they come from different engines, share op, table and row id, and were
committed at most ``tolerance_ms`` apart.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ferryline.functions import images
from ferryline.functions.basics import floor_div
from ferryline.functions.json_text import parse_members
from ferryline.functions.text_spans import common_affix_lengths, diff_spans
from ferryline.functions.times import from_epoch_micros
from ferryline.operators.change_events import (
    IS_EVENT,
    MESSAGE_ID_COLUMNS,
    parse_messages,
)
from ferryline.operators.rows import with_column_once
from ferryline.operators.sequences import apply_bounded_window, time_blocks
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize

SOURCE_CONNECTOR = "oracle"
TARGET_CONNECTOR = "postgresql"
TOLERANCE_MS = 2000

_CHANGE_KEY = ["table_name", "op", "row_id"]
_TIMED_CHANGE_KEY = ["ts_ms", *_CHANGE_KEY]
_IS_SOURCE = f"connector = '{SOURCE_CONNECTOR}'"
_IS_TARGET = f"connector = '{TARGET_CONNECTOR}'"
_PAIR_FIELD_KEY = [
    "source_topic",
    "source_offset",
    "field_name",
    "target_topic",
    "target_offset",
]
_IMAGE_COLUMNS = ("source_before", "target_before", "source_after", "target_after")
_MAX_COMMIT_TIME_MS = 4_102_444_800_000


def extract_matchable_events(
    messages: DataFrame, with_images: bool = False
) -> DataFrame:
    """Return source and target events with non-null match keys, without deduplicating."""
    match_fields = F.struct(
        "connector", F.lower("table_name").alias("table_name"), "row_id", "ts_ms"
    )
    parsed = parse_messages(messages, with_images).filter(IS_EVENT)
    image_columns = ["before", "after"] if with_images else []
    return (
        with_column_once(parsed, "traits", match_fields)
        .select(*MESSAGE_ID_COLUMNS, "msg_ts", "op", "traits.*", *image_columns)
        .filter(f"{_IS_SOURCE} OR {_IS_TARGET}")
        .dropna(subset=_TIMED_CHANGE_KEY)
    )


def clamped_commit_time() -> Column:
    """Return the commit time to store an event under, clamped to the range 1970 to 2100."""
    return from_epoch_micros(
        F.least(F.greatest("ts_ms", F.lit(0)), F.lit(_MAX_COMMIT_TIME_MS)) * 1000
    )


def find_all_pairs(events: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """Return every matching pair of events as the structs ``source`` and ``target``.

    Events are joined within time buckets a few tolerances wide, so the cost scales with the number
    of pairs rather than quadratically with the events of a hot key.
    """
    bucket, nearby_buckets = time_blocks(
        F.col("ts_ms"), tolerance_ms, reaches_per_block=4
    )
    event = F.struct(*events.columns)
    source = events.filter(_IS_SOURCE).select(
        *_CHANGE_KEY, bucket.alias("slot"), event.alias("source")
    )
    target = events.filter(_IS_TARGET).select(
        *_CHANGE_KEY, F.explode(nearby_buckets).alias("slot"), event.alias("target")
    )
    candidates = skew_safe_join(
        source, target, [*_CHANGE_KEY, "slot"], ["source"], "inner"
    )
    return candidates.filter(
        F.expr("abs(target.ts_ms - source.ts_ms)") <= tolerance_ms
    ).drop("slot")


def find_unmatched_events(
    messages: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Return the events from either engine that have no match in the other."""
    events = materialize(extract_matchable_events(messages).distinct())
    unmatched_keys = (
        _find_nearest_per_timestamp(events, tolerance_ms)
        .filter("nearest_source IS NULL OR nearest_target IS NULL")
        .select(*_TIMED_CHANGE_KEY)
    )
    unmatched = skew_safe_join(
        events, unmatched_keys, _TIMED_CHANGE_KEY, MESSAGE_ID_COLUMNS, "left_semi"
    )
    return unmatched.select(*MESSAGE_ID_COLUMNS, "connector", *_CHANGE_KEY)


def with_first_match(
    query_events: DataFrame, events: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Add ``first_match``, the match that reached the broker first, to a subset of ``events``.

    To avoid enumerating pairs or using a sliding window, time is split into buckets as wide as the
    tolerance. An event's matches then span its own bucket, a suffix of the previous one and a prefix
    of the next. Each of the three is covered by a running minimum that resets at every bucket.
    """
    commit_ms = F.col("ts_ms").cast("decimal(21)")
    bucket = floor_div(F.col("ts_ms"), tolerance_ms + 1)

    def with_earliest_events(df: DataFrame, window: WindowSpec) -> DataFrame:
        def find_earliest(
            side: str, rank: Column, order: Column, frame_end: int
        ) -> Column:
            ranked = F.when(F.col(side).isNotNull(), F.struct(rank, side, "ts_ms"))
            running_window = window.orderBy(order).rangeBetween(
                Window.unboundedPreceding, frame_end
            )
            running_min = F.min(ranked).over(running_window)
            return F.when(
                F.abs(running_min["ts_ms"] - commit_ms) <= tolerance_ms,
                running_min[side],
            )

        bucket_desc = F.bitwise_not(bucket)
        frames = (
            (bucket, -commit_ms, tolerance_ms),
            (bucket_desc, bucket, 0),
            (bucket_desc, commit_ms, tolerance_ms),
        )
        return df.withColumns(
            {
                side: F.least(*[find_earliest(side, *frame) for frame in frames])
                for side in ("source", "target")
            }
        )

    per_timestamp = events.groupBy(*_TIMED_CHANGE_KEY).agg(
        F.expr(
            f"min(IF({_IS_SOURCE}, struct(msg_ts, topic, msg_offset), NULL)) AS source"
        ),
        F.expr(
            f"min(IF({_IS_TARGET}, struct(msg_ts, topic, msg_offset), NULL)) AS target"
        ),
    )
    earliest = materialize(
        apply_bounded_window(
            per_timestamp, _CHANGE_KEY, "ts_ms", tolerance_ms, with_earliest_events
        )
    )
    matched = skew_safe_join(
        query_events, earliest, _TIMED_CHANGE_KEY, MESSAGE_ID_COLUMNS
    )
    return matched.selectExpr(
        *query_events.columns, f"IF({_IS_SOURCE}, target, source) AS first_match"
    )


def find_nearest_pairs(
    messages: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Pair each matched source event with its nearest match in time, including all four images."""
    events = materialize(
        extract_matchable_events(messages, with_images=True).distinct()
    )

    def select_side(prefix: str, condition: str, *extra_columns: str) -> DataFrame:
        aliases = {
            "topic": "topic",
            "msg_offset": "offset",
            "before": "before",
            "after": "after",
        }
        columns = [F.col(old).alias(f"{prefix}_{new}") for old, new in aliases.items()]
        return events.filter(condition).select(*columns, *extra_columns)

    nearest_ids = (
        _find_nearest_per_timestamp(events, tolerance_ms)
        .filter("source IS NOT NULL AND nearest_target IS NOT NULL")
        .selectExpr(
            *_TIMED_CHANGE_KEY,
            "nearest_target.topic AS target_topic",
            "nearest_target.msg_offset AS target_offset",
        )
    )
    # Only timestamps within the tolerance can reference a target, so this join has no hot keys.
    targets = nearest_ids.join(
        select_side("target", _IS_TARGET), ["target_topic", "target_offset"]
    )
    sources = select_side("source", _IS_SOURCE, *_TIMED_CHANGE_KEY)
    return skew_safe_join(
        sources, targets, _TIMED_CHANGE_KEY, ["source_offset"], "inner"
    ).drop(*_TIMED_CHANGE_KEY)


def explode_pair_values(
    messages: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Return one row per nearest pair and lower-cased field, with its value in all four images."""
    pairs = find_nearest_pairs(messages, tolerance_ms).withColumns(
        {
            name: images.lower_cased(parse_members(F.col(name)))
            for name in _IMAGE_COLUMNS
        }
    )
    field_names = images.all_names(*[F.col(f"{name}.names") for name in _IMAGE_COLUMNS])
    field = F.col("field_name")
    values = [
        images.field_value(F.col(name), field).alias(name) for name in _IMAGE_COLUMNS
    ]
    return pairs.withColumn("field_name", F.explode(field_names)).select(
        *_PAIR_FIELD_KEY, *values
    )


def compare_pair_fields(
    messages: DataFrame, tolerance_ms: int = TOLERANCE_MS
) -> DataFrame:
    """Format :func:`explode_pair_values` as trimmed display text and flag where the engines agree."""
    display_columns = {
        name: images.display_text(F.col(name), trim=True) for name in _IMAGE_COLUMNS
    }
    is_match = F.expr("source_before = target_before AND source_after = target_after")
    return (
        explode_pair_values(messages, tolerance_ms)
        .withColumns(display_columns)
        .withColumn("is_match", is_match)
    )


def find_diff_spans(pair_values: DataFrame) -> DataFrame:
    """Find the character spans where source and target differ in :func:`explode_pair_values` rows.

    Returns one row per pair, field, ``image`` and span. ``start`` is a 1-based position in the source
    value for a ``removed`` span and in the target value for an ``added`` one. Nulls count as empty
    strings. The common prefix and suffix are stripped, and each distinct remaining pair is diffed once.
    """
    unpivoted = pair_values.selectExpr(
        *_PAIR_FIELD_KEY,
        "stack(2, 'before', source_before, target_before, 'after', source_after, target_after) "
        "AS (image, old, new)",
    )
    mismatches = unpivoted.fillna("", ["old", "new"]).filter("old <> new")
    stripped = materialize(
        with_column_once(
            mismatches, "ends", common_affix_lengths(F.col("old"), F.col("new"))
        ).selectExpr(
            *_PAIR_FIELD_KEY,
            "image",
            "ends.head",
            "substr(old, ends.head + 1, length(old) - ends.head - ends.tail) AS old",
            "substr(new, ends.head + 1, length(new) - ends.head - ends.tail) AS new",
        )
    )
    distinct_pairs = stripped.select("old", "new").distinct()
    diffs = materialize(
        distinct_pairs.withColumn("spans", diff_spans(F.col("old"), F.col("new")))
    )
    return (
        skew_safe_join(stripped, diffs, ["old", "new"], ["source_offset"], "inner")
        .select(*_PAIR_FIELD_KEY, "image", "head", F.inline("spans"))
        .withColumn("start", F.col("start") + F.col("head"))
        .drop("head")
    )


def _find_nearest_per_timestamp(events: DataFrame, tolerance_ms: int) -> DataFrame:
    """Find each engine's nearest event within the tolerance, per change key and commit millisecond.

    Events are first reduced to one per engine and millisecond. Only the previous and the next
    timestamp are then checked, which avoids enumerating pairs.
    """

    def rank_by_gap(event: Column) -> Column:
        gap = F.abs(event["ts_ms"] - F.col("ts_ms"))
        rank = F.struct(
            gap.alias("gap"), *[event[name].alias(name) for name in MESSAGE_ID_COLUMNS]
        )
        return F.when(gap <= tolerance_ms, rank)

    def with_nearest_events(df: DataFrame, window: WindowSpec) -> DataFrame:
        def find_nearest(side: str) -> Column:
            by_time = window.orderBy("ts_ms")
            running_window = by_time.rowsBetween(Window.unboundedPreceding, 0)
            latest_event = F.last(side, ignorenulls=True).over(running_window)
            next_event = F.expr(f"lead({side}) IGNORE NULLS").over(by_time)
            return F.least(rank_by_gap(latest_event), rank_by_gap(next_event))

        return df.withColumns(
            {
                "nearest_source": find_nearest("source"),
                "nearest_target": find_nearest("target"),
            }
        )

    per_timestamp = events.groupBy(*_TIMED_CHANGE_KEY).agg(
        F.expr(
            f"min(IF({_IS_SOURCE}, struct(topic, msg_offset, ts_ms), NULL)) AS source"
        ),
        F.expr(
            f"min(IF({_IS_TARGET}, struct(topic, msg_offset, ts_ms), NULL)) AS target"
        ),
    )
    return apply_bounded_window(
        per_timestamp, _CHANGE_KEY, "ts_ms", tolerance_ms, with_nearest_events
    )
