"""Global row numbering, chunking and pagination without a single-partition sort."""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.errors import require_non_blank, require_at_least
from ferryline.functions.basics import floor_div, exact_col
from ferryline.operators.skew import fits_broadcast
from ferryline.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 10
# Columns holding the inclusive bounds of a span of row numbers.
SPAN_COLUMNS = ["first_row", "last_row"]

# The sample used to estimate a top-N cutoff is expected to contain this many of the top N rows.
# The cutoff is taken six standard deviations above that rank, so it is almost never too low.
_EXPECTED_SAMPLE_ROWS = 100
_BOUNDING_RANK = 160
_ROWS_PER_BUCKET = 256


@dataclass(frozen=True)
class NumberedRows:
    """Materialized, range-partitioned and sorted rows, readable in full or by row number span.

    For each partition, ``firsts`` holds the first row number and ``shifts`` the offset that
    converts its ``_tick`` IDs to row numbers. ``subtotals`` holds the grouping values, row count
    and requested sums for each group within each partition.
    """

    ranged: DataFrame
    firsts: Sequence[int]
    shifts: Sequence[int]
    total: int
    subtotals: Sequence[tuple]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        nulls_first: bool = False,
        derived_columns: Mapping[str, Column] | None = None,
        group_by: Sequence[Column] = (),
        sum_columns: Sequence[Column] = (),
    ) -> "NumberedRows":
        """Sort and materialize the rows, then compute each partition's row number offset.

        ``order_by`` may also reference ``derived_columns``, which are neither shuffled nor stored.

        The pass that counts each partition also aggregates ``sum_columns`` by ``group_by``. Each
        group must be contiguous in the sort order, which limits the number of subtotals to the
        number of groups plus the number of partitions.
        """
        partitioned_df = _range_partition_and_pin(
            rows, order_by, nulls_first, derived_columns
        )
        aggregates = [F.count("*"), *map(F.sum, sum_columns), F.min("_tick")]
        group_stats = (
            partitioned_df.groupBy("_range", *group_by).agg(*aggregates).collect()
        )
        partition_stats = {}
        for partition_id, *subtotal, group_min_id in group_stats:
            min_id, row_count = partition_stats.get(partition_id, (group_min_id, 0))
            partition_stats[partition_id] = (
                min(min_id, group_min_id),
                row_count + subtotal[len(group_by)],
            )
        first_row_numbers, offsets, total = [], [], 0
        for partition_id in range(max(partition_stats, default=0) + 1):
            min_id, row_count = partition_stats.get(partition_id, (0, 0))
            first_row_numbers.append(total + 1)
            offsets.append(total + 1 - min_id)
            total += row_count
        return cls(
            partitioned_df,
            first_row_numbers,
            offsets,
            total,
            [row[1:-1] for row in group_stats],
        )

    def read(self, row_no: str, span: tuple[int, int] | None = None) -> DataFrame:
        """Return the rows with ``row_no``, skipping any outside ``span`` via Parquet statistics."""
        rows = self.ranged
        if span:
            id_bounds = [
                bound - self.shifts[bisect_right(self.firsts, bound, 1) - 1]
                for bound in span
            ]
            rows = rows.filter(F.col("_tick").between(*id_bounds))
        numbered_df = rows.withColumn(
            row_no, F.col("_tick") + _lookup_by_range(self.shifts)
        )
        return numbered_df.drop("_range", "_tick")


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    row_no: str = "row_no",
    nulls_first: bool = False,
) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based ``row_no`` (ascending, nulls last by default) and their count.

    The rows are range-partitioned, sorted and materialized, so the numbering survives executor
    loss. Rows are numbered within each partition; only one count per partition is collected to
    compute the global offsets.
    """
    numbered_rows = NumberedRows.of(rows, order_by, nulls_first)
    return numbered_rows.read(row_no), numbered_rows.total


def with_preceding_sum(
    rows: DataFrame, order_by: Sequence[str], size: str, name: str
) -> DataFrame:
    """Add the sum of the non-null integer column ``size`` over all preceding rows (nulls last).

    As in :func:`number_rows`, only one total per partition is collected.
    """
    partitioned_df = _range_partition_and_pin(rows, order_by, nulls_first=False)
    totals = dict(
        partitioned_df.groupBy("_range").agg(F.sum(exact_col(size))).collect()
    )
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    local_sum = F.sum(exact_col(size)).over(
        Window.partitionBy("_range").orderBy("_tick")
    ) - exact_col(size)
    return partitioned_df.withColumn(name, local_sum + _lookup_by_range(offsets)).drop(
        "_range", "_tick"
    )


def join_spans(
    rows: DataFrame, spans: DataFrame, row_no: str, how: str = "inner"
) -> DataFrame:
    """Range join numbered rows to disjoint spans, using row number buckets as the equi-join key."""
    buckets = F.explode(
        F.sequence(
            *[floor_div(spans[bound], _ROWS_PER_BUCKET) for bound in SPAN_COLUMNS]
        )
    )
    spans = spans.withColumn("_strip", buckets)
    in_same_bucket = floor_div(rows[row_no], _ROWS_PER_BUCKET) == spans["_strip"]
    in_span = rows[row_no].between(*[spans[bound] for bound in SPAN_COLUMNS])
    return rows.join(spans, in_same_bucket & in_span, how).drop("_strip")


def assign_chunks(rows: DataFrame, order_by: Sequence[str], chunks: int) -> DataFrame:
    """Add ``row_no`` and a 0-based ``chunk_no`` for equal-sized chunks; the last may be smaller."""
    require_at_least(1, chunks=chunks)
    numbered_df, total = number_rows(rows, order_by)
    chunk_size = max(1, -(-total // chunks))
    return numbered_df.withColumn(
        "chunk_no", floor_div(F.col("row_no") - 1, chunk_size).cast("int")
    )


def take_first_rows(
    rows: DataFrame, order_by: Sequence[str], limit: int, row_no: str = "row_no"
) -> DataFrame:
    """Return the first ``limit`` rows with their ``row_no``.

    ``orderBy().limit()`` would send ``limit`` rows from every partition to one task. Instead, a
    cutoff is estimated from a sample and only the rows up to it are sorted. Falls back to a full
    sort if the cutoff leaves too few rows.
    """
    require_at_least(0, limit=limit)
    cutoff_filter = (
        None if fits_broadcast(rows) else _estimate_cutoff_filter(rows, order_by, limit)
    )
    if cutoff_filter is not None:
        numbered_df, total = number_rows(rows.filter(cutoff_filter), order_by, row_no)
    if cutoff_filter is None or total < limit:
        numbered_df, _ = number_rows(rows, order_by, row_no)
    return numbered_df.filter(F.col(row_no) <= limit)


def page_by_offset(
    rows: DataFrame, order_by: Sequence[str], offset: int, limit: int
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``limit``, with their global ``row_no``."""
    require_at_least(0, offset=offset, limit=limit)
    return take_first_rows(rows, order_by, offset + limit).filter(
        F.col("row_no") > offset
    )


@dataclass(frozen=True)
class Page:
    """A page of ``size`` consecutive rows beginning at the 0-based index ``start``."""

    start: int
    size: int

    @classmethod
    def at_index(cls, start: int, size: int) -> "Page":
        """Create a page from a start index, clamped to 0. A size below 1 uses the default."""
        return cls(max(start, 0), size if size >= 1 else DEFAULT_PAGE_SIZE)

    @classmethod
    def numbered(cls, page_number: int, size: int) -> "Page":
        """Create a page from its 1-based number, clamped to 1. A size below 1 uses the default."""
        size = cls.at_index(0, size).size
        return cls.at_index((page_number - 1) * size, size)


def paginate(
    rows: DataFrame, order_by: Sequence[str], pages: Sequence[Page]
) -> DataFrame:
    """Fetch several pages in one pass, adding 1-based ``request_no`` and 0-based ``row_index``."""
    require_non_blank(pages=pages)
    first_rows_df = take_first_rows(
        rows, order_by, max(page.start + page.size for page in pages)
    )
    index = F.col("row_no") - 1
    requests = [
        F.when(index.between(page.start, page.start + page.size - 1), request_no)
        for request_no, page in enumerate(pages, 1)
    ]
    request_no = F.explode(F.array_compact(F.array(*requests))).alias("request_no")
    return first_rows_df.select(
        request_no, index.alias("row_index"), *map(exact_col, rows.columns)
    )


def _range_partition_and_pin(
    rows: DataFrame,
    order_by: Sequence[str],
    nulls_first: bool,
    derived_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    Adds ``_range``, the partition ID, and ``_tick``, an ID that is consecutive within a partition.
    """
    require_non_blank(order_by=order_by)
    ascending, derived_columns = (
        F.asc_nulls_first if nulls_first else F.asc_nulls_last
    ), dict(derived_columns or {})
    return materialize(
        rows.repartitionByRange(
            *[
                ascending(derived_columns.get(name, exact_col(name)))
                for name in order_by
            ]
        )
        .withColumns(derived_columns)
        .sortWithinPartitions(*[ascending(exact_col(name)) for name in order_by])
        .drop(*derived_columns)
        .withColumns(
            {"_range": F.spark_partition_id(), "_tick": F.monotonically_increasing_id()}
        )
    )


def _lookup_by_range(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[_range]")


def _estimate_cutoff_filter(
    rows: DataFrame, order_by: Sequence[str], limit: int
) -> Column | None:
    """Return a filter likely to cover the first ``limit`` rows, or None if too few are sampled."""
    columns = [exact_col(name) for name in order_by]
    sample_df = rows.select(*columns).sample(
        min(1.0, _EXPECTED_SAMPLE_ROWS / max(limit, 1)), seed=0
    )
    lowest_keys_df = sample_df.orderBy(_nulls_last_sort_key(columns)).limit(
        _BOUNDING_RANK
    )
    key_strings = lowest_keys_df.select(
        *[column.cast("string") for column in columns]
    ).collect()
    if len(key_strings) < _BOUNDING_RANK:
        return None
    cutoff = [
        F.lit(value).try_cast(field.dataType)
        for value, field in zip(key_strings[-1], sample_df.schema, strict=True)
    ]
    # The first predicate is logically redundant, but can be pushed down to the data source.
    pushdown_filter = cutoff[0].isNull() | (columns[0] <= cutoff[0])
    return pushdown_filter & (
        _nulls_last_sort_key(columns) <= _nulls_last_sort_key(cutoff)
    )


def _nulls_last_sort_key(values: Sequence[Column]) -> Column:
    """Build a struct sort key that orders by ``values`` with nulls last."""
    parts = [part for value in values for part in (value.isNull(), value)]
    return F.struct(*[part.alias(f"part_{index}") for index, part in enumerate(parts)])
