"""Detect log lines that duplicate an already reported statement.

The lines of a group are processed in order, tracking the last kept line. A line is dropped if that
line was a BIND, or if it has the same phase and is less than 100 ms later. Dropped lines never
update the state, so each verdict depends on all earlier ones, and ``lag`` cannot express the rule.

Some lines, the *anchors*, are kept regardless of earlier lines: the first of a phase, and any after
an inactivity gap. They split a group of any length into segments. Most segments are resolved by their
anchor alone. A fold resolves the first seconds of the others, and only bursts that last longer
need pointer jumping.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ferryline.operators.graphs import find_roots
from ferryline.operators.sequences import KeyedSequence, apply_bounded_window
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize_and_check

DEDUP_WINDOW_MS = 100

_SEGMENT_KEY = ["group_id", "stretch"]
_PEAK_KEY = [*_SEGMENT_KEY, "ms"]
# A segment has at most one peak per millisecond, so this bounds the size of the folded array.
_MAX_FOLD_SPAN_MS = 20_000


def classify_duplicates(lines: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Add ``verdict`` (kept, after_bind or too_soon) and ``kept_line_id``, the last kept line.

    ``lines`` has group_id, line_id, ps and logged_ms, and is read more than once. ``block_rows`` is
    passed to :class:`KeyedSequence`, which distributes a large group across many tasks.
    """
    anchored = _with_anchors(lines, block_rows)
    flagged, has_long_bursts = materialize_and_check(
        anchored, "is_crowded AND NOT is_early"
    )
    resolved = flagged.filter("NOT is_crowded").withColumn(
        "kept_line_id", F.coalesce("first_bind", "stretch")
    )
    burst_lines = flagged.filter("is_crowded")
    resolved = resolved.unionByName(
        _with_kept_line_by_fold(burst_lines.filter("is_early"))
    )
    if has_long_bursts:
        resolved = resolved.unionByName(
            _with_kept_line(burst_lines).filter("NOT is_early")
        )
    return resolved.selectExpr(
        *lines.columns,
        """CASE WHEN kept_line_id = line_id THEN 'kept'
                WHEN line_id > first_bind THEN 'after_bind' ELSE 'too_soon' END AS verdict""",
        "kept_line_id",
    )


def _with_anchors(lines: DataFrame, block_rows: int | None) -> DataFrame:
    """Add the ids of the first BIND so far (``first_bind``) and the latest anchor (``stretch``).

    A run is a sequence of consecutive timestamped lines of one phase, and its peak is the running
    maximum timestamp. Only a line that advances the peak (``is_peak``) can be kept. ``is_crowded``
    flags burst lines, whose anchor is too old to resolve them.
    """
    continues_run = (
        "previous.ps = ps AND previous.logged_ms IS NOT NULL AND logged_ms IS NOT NULL"
    )
    # The first BIND ranks highest, so that one pass finds both it and the previous line.
    bind_rank = F.expr("IF(ps = 'BIND', -1 - line_id, NULL)")
    run_timestamp = F.struct("run", F.zeroifnull("logged_ms").alias("ms"))
    current_line = F.struct("line_id", "peak.ms")
    starts_segment = F.expr(
        f"run = line_id OR peak.ms - earlier_ms >= {DEDUP_WINDOW_MS}"
    )
    is_past_window = f"peak.ms - anchor.ms >= {DEDUP_WINDOW_MS}"
    # The first line past an anchor's dedup window is also kept, so it becomes another anchor.
    is_first_past_window = F.expr(
        f"{is_past_window} AND earlier_ms - anchor.ms < {DEDUP_WINDOW_MS}"
    )
    return (
        KeyedSequence.of(lines, ["group_id"], "line_id", block_rows)
        .with_earlier_max(
            previous=F.struct("line_id", "ps", "logged_ms"), bind_rank=bind_rank
        )
        .with_column("first_bind", -1 - F.greatest("bind_rank", bind_rank))
        .with_running_max("run", F.expr(f"IF({continues_run}, NULL, line_id)"))
        .with_earlier_max(earlier_peak=run_timestamp)
        .with_column("peak", F.greatest("earlier_peak", run_timestamp))
        .with_column("earlier_ms", F.col("earlier_peak.ms"))
        .with_running_max("anchor", F.when(starts_segment, current_line))
        .with_running_max(
            "anchor",
            F.when(is_first_past_window, current_line).otherwise(F.col("anchor")),
        )
        .rows()
        .selectExpr(
            *lines.columns,
            "first_bind",
            "anchor.line_id AS stretch",
            "peak.ms",
            "peak.ms > earlier_ms AS is_peak",
            f"first_bind IS NULL AND {is_past_window} AS is_crowded",
            f"peak.ms - anchor.ms < {_MAX_FOLD_SPAN_MS} AS is_early",
        )
    )


def _with_kept_line_by_fold(early_lines: DataFrame) -> DataFrame:
    """Add ``kept_line_id``, the last kept peak up to each burst line, by folding the sorted peaks."""
    merge_expr = f"IF(peak.ms - try_element_at(kept, -1).ms < {DEDUP_WINDOW_MS}, kept, array_append(kept, peak))"
    kept_peaks = (
        early_lines.filter("is_peak")
        .groupBy(*_SEGMENT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(ms, line_id))) AS peaks"))
        .selectExpr(
            *_SEGMENT_KEY,
            f"aggregate(peaks, slice(peaks, 1, 0), (kept, peak) -> {merge_expr}) kept",
        )
    )
    latest_kept_id = F.expr(
        "array_max(filter(kept.line_id, kept_id -> kept_id <= line_id))"
    )
    joined = skew_safe_join(early_lines, kept_peaks, _SEGMENT_KEY, ["line_id"], "inner")
    return joined.withColumn("kept_line_id", latest_kept_id).drop("kept")


def _with_kept_line(burst_lines: DataFrame) -> DataFrame:
    """Add ``kept_line_id`` like :func:`_with_kept_line_by_fold`, for segments of any length.

    Greedily keeping peaks at least one dedup window apart selects the maximum possible number, as
    does selecting backwards from any peak. A peak is therefore kept if and only if its backward chain
    is longer than that of the previous peak, and chain lengths can be computed by pointer
    jumping. Chains end at the first peak of their segment, which is always kept.
    """

    def with_backward_links(peaks: DataFrame, window: WindowSpec) -> DataFrame:
        by_time = window.orderBy("ms")
        is_near_previous = F.col("ms") - F.lag("ms").over(by_time) < DEDUP_WINDOW_MS
        flagged = peaks.withColumn(
            "first", F.when(is_near_previous, None).otherwise(F.col("node"))
        )
        recent_window = by_time.rangeBetween(1 - DEDUP_WINDOW_MS, 0)
        earlier_window = by_time.rangeBetween(
            Window.unboundedPreceding, -DEDUP_WINDOW_MS
        )
        return flagged.withColumns(
            {
                "near_first": F.max("first").over(recent_window),
                "step": F.max("node").over(earlier_window),
            }
        )

    peaks = burst_lines.filter("is_peak").select(
        *_PEAK_KEY, F.struct(*_PEAK_KEY, "line_id").alias("node")
    )
    edges = apply_bounded_window(
        peaks, _SEGMENT_KEY, "ms", 2 * DEDUP_WINDOW_MS, with_backward_links
    ).selectExpr(
        "node",
        "IF(near_first = node, NULL, coalesce(near_first, step)) AS parent",
        "int(near_first IS NULL) AS length",
    )
    # Peaks of the same depth lie within 100 ms, so each window partition has at most 100 rows.
    first_id_at_depth = F.min("node.line_id").over(Window.partitionBy("root", "depth"))
    resolved_peaks = find_roots(edges).select(
        "node.*", first_id_at_depth.alias("kept_line_id")
    )
    return skew_safe_join(
        burst_lines, resolved_peaks.drop("line_id"), _PEAK_KEY, ["line_id"], "inner"
    )
