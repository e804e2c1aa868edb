"""Deduplicate an unbounded log, expiring a statement's state shortly after it is emitted.

A group's lines are ordered by time, then id. Its last kept line expires at the first whole
second that is more than 100 ms later. Until then, a BIND suppresses every line, and any other line
suppresses those of the same phase that are less than 100 ms later.

Only a BIND can suppress a BIND, so BINDs are resolved first, on one row per group and second. The
remaining lines follow :mod:`ferryline.operators.duplicates`, whose 100 ms window ends before any expiry.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions.basics import floor_div
from ferryline.functions.times import to_epoch_millis, from_epoch_micros
from ferryline.operators.duplicates import DEDUP_WINDOW_MS, classify_duplicates
from ferryline.operators.sequences import KeyedSequence
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize

_SWEEP_INTERVAL_MS = 1000
MAX_RETENTION = timedelta(milliseconds=DEDUP_WINDOW_MS + _SWEEP_INTERVAL_MS)

# A single integer key that sorts by time, then id.
_SORT_KEY = f"cast(cast(logged_ms AS decimal(16)) * {2**64} + line_id AS decimal(38))"


def deduplicate_lines(lines: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Return the kept lines, each with its ``suppressed`` count and ``held_until``.

    ``held_until`` is the earlier of the line's expiry and the time of its group's next kept line.
    ``lines`` has group_id, line_id, ps, a non-null logged_at and each line's ``suppressed`` count
    so far. It is read more than once. ``block_rows`` is passed to :class:`KeyedSequence`.
    """
    keyed_lines = lines.withColumn(
        "logged_ms", to_epoch_millis(F.col("logged_at"))
    ).withColumns(
        {
            "place": F.expr(_SORT_KEY),
            "second": floor_div(F.col("logged_ms"), _SWEEP_INTERVAL_MS),
            "last_second": floor_div(
                F.col("logged_ms") + DEDUP_WINDOW_MS, _SWEEP_INTERVAL_MS
            ),
        }
    )
    binds = materialize(_find_unexpired_binds(keyed_lines, block_rows))
    joined = materialize(
        skew_safe_join(keyed_lines, binds, ["group_id", "second"], ["line_id"])
    )

    line = F.struct("line_id", "ps", "logged_at", "last_second").alias("line")
    lowercase_phase = F.lower("ps").alias("ps")
    remaining = joined.filter("bind IS NULL OR place <= bind").select(
        "group_id",
        F.col("place").alias("line_id"),
        lowercase_phase,
        "logged_ms",
        "suppressed",
        line,
    )
    classified = classify_duplicates(remaining, block_rows).selectExpr(
        "group_id",
        "kept_line_id AS place",
        "suppressed",
        "IF(verdict = 'kept', line, NULL) line",
    )
    after_bind = joined.filter("place > bind").selectExpr(
        "group_id", "bind AS place", "suppressed", "NULL AS line"
    )
    deduplicated = materialize(
        classified.union(after_bind)
        .groupBy("group_id", "place")
        .agg(
            F.max("line").alias("line"), F.expr("sum(suppressed + 1) - 1 AS suppressed")
        )
        .select("group_id", "place", "suppressed", "line.*")
    )
    expires_at = from_epoch_micros(
        (F.col("last_second") + 1) * (_SWEEP_INTERVAL_MS * 1000)
    )
    return (
        KeyedSequence.of(deduplicated, ["group_id"], "place", block_rows)
        .with_next("next_at", F.col("logged_at"))
        .rows()
        .select(*lines.columns, F.least(expires_at, "next_at").alias("held_until"))
    )


def _find_unexpired_binds(keyed_lines: DataFrame, block_rows: int | None) -> DataFrame:
    """Return each group and ``second`` with an unexpired kept BIND, with its sort key as ``bind``.

    Only the first BIND of a second can be kept. If it is late enough to stay unexpired through the
    next second, it suppresses that second's BIND; in a run of such seconds, every other one is kept.
    """
    first_binds = materialize(
        keyed_lines.filter("ps = 'BIND'")
        .groupBy("group_id", "second")
        .agg(F.min("place").alias("bind"), F.min("last_second").alias("last_second"))
    )
    return (
        KeyedSequence.of(first_binds, ["group_id"], "second", block_rows)
        .with_previous("reached", F.col("last_second"))
        .with_running_max("row_start", F.expr("IF(reached = second, NULL, second)"))
        .rows()
        .filter("(second - row_start) % 2 = 0")
        .selectExpr(
            "group_id", "explode(sequence(second, last_second)) AS second", "bind"
        )
    )
