"""Skew-safe ordered window functions that split large keys across tasks."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ferryline.functions.basics import bisect_right, floor_div
from ferryline.session import get_shuffle_partitions
from ferryline.sources.scratch import materialize

_MIN_BLOCK_ROWS = 4096
_SAMPLES_PER_BLOCK = 16
# Time block width as a multiple of the window radius, so few rows fall near a block boundary.
_TIME_BLOCK_WIDTH_FACTOR = 32
_BLOCK_KEY = ["_key", "_block"]


class _ScanStep(NamedTuple):
    """A per-block window expression, with functions to propagate and merge block summaries."""

    name: str
    in_block: Column
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class KeyedSequence:
    """Rows ordered per key by an integer column, such as an offset, that is unique within the key.

    A key with too many rows for one task is split into ranges (blocks) of roughly equal size, and
    each window is evaluated within a block. One summary row per block propagates values between
    blocks, so all windows share a single shuffle of the table.
    """

    blocked: DataFrame
    order: str
    has_cuts: bool
    added: tuple[tuple[str, Column], ...] = ()
    carried: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        rows_per_block: int | None = None,
    ) -> "KeyedSequence":
        """Build a sequence from a DataFrame that is cheap to rescan, such as a materialized one.

        The default block size is the average row count per shuffle partition.
        """
        keyed_df = df.withColumn("_key", F.struct(*keys))
        boundaries = _sample_block_boundaries(keyed_df, order_col, rows_per_block)
        schema = f"map<string, array<{df.schema[order_col].dataType.simpleString()}>>"
        boundary_map = F.from_json(F.lit(json.dumps(boundaries)), schema)
        block_id = bisect_right(
            F.col("_block"),
            F.col(order_col),
            max(map(len, boundaries.values()), default=1),
        )
        blocked_df = keyed_df.withColumn(
            "_block", boundary_map[F.xxhash64("_key").cast("string")]
        )
        return cls(
            blocked_df.withColumn("_block", block_id), order_col, bool(boundaries)
        )

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far."""
        return self._so_far().drop(
            *(_BLOCK_KEY if self.carried is None else self.carried.columns)
        )

    def with_column(self, name: str, value: Column) -> "KeyedSequence":
        """Add a column that depends only on the current row."""
        return replace(self, added=(*self.added, (name, value)))

    def with_previous(self, name: str, value: Column) -> "KeyedSequence":
        """Add ``value`` from the key's previous row (lag); null for the first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> "KeyedSequence":
        """Add ``value`` from the key's next row (lead); null for the last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def with_running_sum(self, name: str, value: Column) -> "KeyedSequence":
        """Add the per-key running sum of a non-null ``value``, including the current row."""
        return self._with_running(
            name, value, F.sum, lambda local, carried: local + F.zeroifnull(carried)
        )

    def with_running_max(self, name: str, value: Column) -> "KeyedSequence":
        """Add the per-key running maximum of ``value``, including the current row."""
        return self._with_running(name, value, F.max, F.greatest)

    def with_earlier_max(self, **values: Column) -> "KeyedSequence":
        """Add each value's per-key running maximum, excluding the current row, in one pass."""
        block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(self.order)
        steps = [
            _ScanStep(
                name,
                F.max(value).over(_preceding_rows(block_window)),
                F.max(value),
                lambda block_max, key_window: F.max(block_max).over(
                    _preceding_rows(key_window)
                ),
                F.greatest,
            )
            for name, value in values.items()
        ]
        return self._with(*steps)

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> "KeyedSequence":
        block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(self.order)
        is_boundary = offset_fn(self.order).over(block_window).isNull()
        step = _ScanStep(
            name,
            offset_fn(value).over(block_window),
            boundary_agg(value, self.order),
            lambda boundary_value, key_window: offset_fn(boundary_value).over(
                key_window
            ),
            lambda local, carried: F.when(is_boundary, carried).otherwise(local),
        )
        return self._with(step)

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "KeyedSequence":
        block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(self.order)
        start = Window.unboundedPreceding
        step = _ScanStep(
            name,
            aggregate(value).over(block_window.rowsBetween(start, 0)),
            aggregate(value),
            lambda summary, key_window: aggregate(summary).over(
                _preceding_rows(key_window)
            ),
            combine,
        )
        return self._with(step)

    def _with(self, *steps: _ScanStep) -> "KeyedSequence":
        if not self.has_cuts:
            return replace(self, added=(*self.added, *[step[:2] for step in steps]))
        key_window = Window.partitionBy("_key").orderBy("_block")
        steps_by_col = {
            f"_carried_{index}": step
            for index, step in enumerate(steps, len(self.added))
        }
        # This table is small: at most two blocks per boundary and about one boundary per partition.
        # It holds all values carried so far, so the cost of a pass does not grow with earlier ones.
        carried_df = materialize(
            replace(self, blocked=self.blocked.filter("_block IS NOT NULL"))
            ._so_far()
            .groupBy(*(_BLOCK_KEY if self.carried is None else self.carried.columns))
            .agg(*[step.summary.alias(name) for name, step in steps_by_col.items()])
            .withColumns(
                {
                    name: step.carry(F.col(name), key_window)
                    for name, step in steps_by_col.items()
                }
            )
        )
        new_cols = [
            (step.name, step.combine(step.in_block, F.col(name)))
            for name, step in steps_by_col.items()
        ]
        return replace(self, added=(*self.added, *new_cols), carried=carried_df)

    def _so_far(self) -> DataFrame:
        df = self.blocked
        if self.carried is not None:
            df = df.join(F.broadcast(self.carried), _BLOCK_KEY, "left")
        for name, value in self.added:
            df = df.withColumn(name, value)
        return df


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_block_boundaries(
    keyed_df: DataFrame, order_col: str, rows_per_block: int | None
) -> dict[int, list[int]]:
    """Return sampled block boundaries by key hash, for keys that span more than one block."""
    if rows_per_block is None:
        rows_per_block = max(
            keyed_df.count() // get_shuffle_partitions(keyed_df.sparkSession),
            _MIN_BLOCK_ROWS,
        )
    samples_per_block = min(_SAMPLES_PER_BLOCK, rows_per_block)
    is_sampled = (
        F.pmod(F.xxhash64("_key", order_col), F.lit(rows_per_block)) < samples_per_block
    )
    sample = sorted(
        keyed_df.filter(is_sampled)
        .select(F.xxhash64("_key"), order_col)
        .dropna()
        .collect()
    )
    boundaries = defaultdict(list)
    for key_hash, position in sample[::samples_per_block]:
        boundaries[key_hash].append(int(position))
    return {
        key_hash: positions
        for key_hash, positions in boundaries.items()
        if len(positions) > 1
    }


def time_blocks(
    time: Column, radius: int, reaches_per_block: int
) -> tuple[Column, Column]:
    """Return the block ID of an integer time and an array of all block IDs within ``radius``."""
    width = max(radius, 1) * reaches_per_block
    block_id = floor_div(time, width)
    offset = F.pmod(time, F.lit(width))
    overlaps_prev = offset < radius
    overlaps_next = offset >= width - radius
    return block_id, F.sequence(
        block_id - overlaps_prev.cast("bigint"), block_id + overlaps_next.cast("bigint")
    )


def apply_bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    radius: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``window_fn`` to add columns that depend only on rows within ``radius`` in time.

    ``time_col`` must be an integer that is unique within a key, which bounds the window size. Rows
    are bucketed into time blocks, and those near a boundary are replicated to the adjacent block.
    ``window_fn`` receives these rows and a partitioned but unordered window spec.
    """
    block_id, nearby_blocks = time_blocks(
        F.col(time_col), radius, _TIME_BLOCK_WIDTH_FACTOR
    )
    replicated_df = df.withColumn("_time_block", F.explode(nearby_blocks))
    windowed_df = window_fn(replicated_df, Window.partitionBy("_time_block", *keys))
    return windowed_df.filter(F.col("_time_block") == block_id).drop("_time_block")
