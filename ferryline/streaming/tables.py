"""Table types used by streaming jobs, all tracked in the job's manifest.

Jobs store their state in these tables rather than on executors. A watermark would bound executor
state only by dropping late rows, and a feed used to validate a migration must not lose any.
"""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferryline.functions.basics import any_of
from ferryline.operators.rows import create_report_df
from ferryline.operators.skew import measured, anti_join_unique, skew_safe_join
from ferryline.sources.manifests import SHELF, Lot, due_for_merging, transaction

_NULL_DAY_PARTITION = "none"
# Estimated cost of opening a file, expressed as the equivalent number of bytes scanned.
_FILE_OPEN_COST_BYTES = 4 << 20
_SMALL_READ_BYTES = 32 * _FILE_OPEN_COST_BYTES


@dataclass(frozen=True)
class JobTable:
    """A partitioned Parquet table stored as groups of files (lots).

    Small lots are compacted in tiers to limit write amplification.

    ``grace`` is how long the files of a replaced lot are retained for active readers.
    ``rising`` names an integer column that mostly increases across batches, for :meth:`above`.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    _: KW_ONLY
    sort_by: Sequence[str] = ()
    grace: timedelta | None = None
    rising: str = ""

    def lots(self) -> list[Lot]:
        """Return the table's current lots from the manifest."""
        with transaction(self.spark, self.folder) as manifest:
            return manifest.lots(self.name)

    def read(self) -> DataFrame:
        """Return all rows."""
        return self._on_shelves(lambda _: True)

    def added_after(self, commit_no: int) -> DataFrame:
        """Return the rows appended after ``commit_no``, even if they have since been compacted."""
        df = self._stamped_rows(
            [lot for lot in self.lots() if lot.commit_no > commit_no]
        )
        return df.filter(F.col("commit_no") > commit_no).drop("commit_no")

    def above(self, threshold: int | None) -> DataFrame:
        """Return rows where ``rising`` exceeds ``threshold``, listing only matching lots' files."""
        lots = [
            lot
            for lot in self.lots()
            if threshold is not None and lot.ceiling > threshold
        ]
        return (
            self._stamped_rows(lots)
            .filter(F.col(self.rising) > F.lit(threshold))
            .drop("commit_no")
        )

    def append(self, df: DataFrame) -> None:
        """Append rows and compact any eligible lots."""
        with transaction(self.spark, self.folder) as manifest:
            commit_no = F.lit(manifest.commits + 1).cast("bigint")
            with_commit_no = df.to(StructType.fromDDL(self.schema)).withColumn(
                "commit_no", commit_no
            )
            manifest.add(
                self.name,
                self._sorted(self._shelved(with_commit_no)),
                rising=self.rising,
            )
            self._merge(due_for_merging(manifest.lots(self.name), manifest.commits))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        with transaction(self.spark, self.folder) as manifest:
            manifest.drop(self.lots(), self.grace)
            self.append(df)

    def compact(self) -> None:
        """Rewrite each partition as a single lot."""
        with transaction(self.spark, self.folder):
            self._merge(self.lots())

    def _shelved(self, df: DataFrame) -> DataFrame:
        """Return the rows to write on append or compaction, with the partition column added."""
        return df.withColumn(SHELF, F.lit("all"))

    def _merge(self, lots: Sequence[Lot]) -> None:
        if lots:
            rebalanced = self._shelved(self._stamped_rows(lots)).hint(
                "rebalance", SHELF
            )
            with transaction(self.spark, self.folder) as manifest:
                manifest.add(self.name, self._sorted(rebalanced), merged_from=lots)
                manifest.drop(lots, self.grace)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(SHELF, *self.sort_by)

    def _on_shelves(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        lots = [lot for lot in self.lots() if partition_filter(lot.shelf)]
        return self._stamped_rows(lots).drop("commit_no")

    def _stamped_rows(self, lots: Sequence[Lot]) -> DataFrame:
        schema = f"{self.schema}, commit_no bigint"
        paths = [self._path(lot) for lot in lots]
        if not paths:
            return create_report_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _path(self, lot: Lot) -> str:
        return f"{self.folder}/{lot.path}"


@dataclass(frozen=True)
class FeedTable(JobTable):
    """A table that is unique on ``keys`` and partitioned by day on the ``time`` column.

    Rows with the same key have the same timestamp. A batch is therefore deduplicated only against
    stored rows in its own time range, so the cost is independent of feed size and row lateness.
    """

    keys: Sequence[str]
    time: str

    def lookup(self, value: str) -> DataFrame:
        """Return rows whose first ``sort_by`` column equals ``value``, ordered by the other ones.

        Files are sorted the same way, so Parquet's page index skips most of each file.
        """
        return (
            self.read().filter(F.col(self.sort_by[0]) == value).orderBy(*self.sort_by)
        )

    def on(self, day: date) -> DataFrame:
        """Return the stored rows for one day, reading only that partition."""
        return self._on_shelves(lambda partition: partition == day.isoformat())

    def around(self, df: DataFrame, margin: timedelta = timedelta()) -> DataFrame:
        """Return the stored rows within each day's time range in ``df``, widened by ``margin``."""
        time = F.col(self.time)
        endpoints = [F.min(time) - margin, F.max(time) + margin]
        days = F.array(*map(_day_partition, endpoints))
        times = F.array(*endpoints).cast("array<string>")
        by_day = df.groupBy(_day_partition(time)).agg(
            days.alias("days"), times.alias("times")
        )
        spans = by_day.collect() if self.lots() else []
        candidates = self._on_shelves(
            lambda day: any(span.days[0] <= day <= span.days[1] for span in spans)
        )
        time_ranges = [list(map(_timestamp_literal, span.times)) for span in spans]
        return candidates.filter(
            any_of([time.isNull(), *[time.between(*bounds) for bounds in time_ranges]])
        )

    def onward_of(self, df: DataFrame, margin: timedelta) -> DataFrame:
        """Return the stored rows at or after the earliest timestamp in ``df`` minus ``margin``."""
        start = F.min(self.time) - margin
        first_day, start_ts = df.agg(
            _day_partition(start), start.cast("string")
        ).first()
        return self._on_shelves(lambda day: day >= first_day).filter(
            F.col(self.time) >= _timestamp_literal(start_ts)
        )

    def unseen(self, df: DataFrame, span_of: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not yet stored. ``df`` must be unique on ``keys``.

        ``span_of`` is the batch ``df`` was derived from, which is cheaper to scan for timestamps.
        """
        return (
            anti_join_unique(df, self.around(span_of), self.keys) if self.lots() else df
        )

    def append_new(self, df: DataFrame, span_of: DataFrame) -> None:
        """Append only the rows that are not yet stored; see :meth:`unseen`."""
        with transaction(self.spark, self.folder):
            self.append(self.unseen(df, span_of))

    def _shelved(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SHELF, _day_partition(F.col(self.time)))


class ExpiringFeed(FeedTable):
    """A feed that expires rows older than a retention cutoff, which only moves forward."""

    def expire(self, df: DataFrame, retention: timedelta) -> DataFrame:
        """Advance the cutoff to the latest timestamp in ``df`` minus ``retention``.

        Return the unexpired rows of ``df``. Fully expired partitions are dropped without being read.
        """
        with transaction(self.spark, self.folder) as manifest:
            time = F.col(self.time)
            cutoff = F.greatest(
                F.max(time) - retention, _timestamp_literal(self._horizon()[1])
            )
            cutoff_day, cutoff_ts = df.agg(
                _day_partition(cutoff), cutoff.cast("string")
            ).first()
            if cutoff_ts:
                manifest.notes[f"{self.name}.horizon"] = [cutoff_day, cutoff_ts]
                manifest.drop(
                    [lot for lot in self.lots() if lot.shelf < cutoff_day], self.grace
                )
            return self._unexpired(df)

    def trim(self) -> None:
        """Rewrite the cutoff day's partition to purge expired rows so far only filtered on read."""
        with transaction(self.spark, self.folder) as manifest:
            cutoff_day, cutoff_ts = self._horizon()
            if manifest.notes.get(f"{self.name}.trimmed") != cutoff_ts:
                manifest.notes[f"{self.name}.trimmed"] = cutoff_ts
                self._merge([lot for lot in self.lots() if lot.shelf == cutoff_day])

    def _on_shelves(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        with transaction(self.spark, self.folder):
            return super()._on_shelves(partition_filter)

    def _stamped_rows(self, lots: Sequence[Lot]) -> DataFrame:
        return self._unexpired(super()._stamped_rows(lots))

    def _unexpired(self, df: DataFrame) -> DataFrame:
        cutoff_ts = self._horizon()[1]
        return (
            df.filter(F.col(self.time) >= _timestamp_literal(cutoff_ts))
            if cutoff_ts
            else df
        )

    def _horizon(self) -> list[str | None]:
        with transaction(self.spark, self.folder) as manifest:
            return manifest.notes.get(f"{self.name}.horizon", [None, None])


class RetractableFeed(FeedTable):
    """A feed in which a later batch can retract an entry and re-emit it, with or without changes.

    Each row also has a ``batch_id`` and a ``change``: 1 if it adds the entry, -1 if it retracts
    what earlier batches added, and 0 if it is stored only for reprocessing.
    """

    def read(self) -> DataFrame:
        """Return the active entries."""
        return get_active_entries(super().read(), self.keys)

    def correct(
        self, previous_entries: DataFrame, current_entries: DataFrame, batch_id: int
    ) -> None:
        """Retract ``previous_entries`` and add ``current_entries``, skipping unchanged entries."""
        entry_schema = StructType.fromDDL(self.schema)
        entry_schema = StructType(
            [
                field
                for field in entry_schema
                if field.name not in ("batch_id", "change")
            ]
        )
        retractions, additions = (
            df.to(entry_schema).withColumn("change", F.lit(sign))
            for df, sign in ((previous_entries, -1), (current_entries, 1))
        )
        changes = (
            retractions.union(additions)
            .groupBy(*entry_schema.names)
            .agg(F.sum("change").alias("change"))
        )
        self.append(
            changes.filter("change <> 0").withColumn("batch_id", F.lit(batch_id))
        )


def get_active_entries(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the :class:`RetractableFeed` entries that were added and not later retracted."""
    retractions = (
        changes.filter("change < 0")
        .groupBy(*keys)
        .agg(F.max("batch_id").alias("_until"))
    )
    additions = skew_safe_join(
        changes.filter("change > 0"), measured(retractions), keys
    )
    entries = additions.filter("_until IS NULL OR _until <= batch_id")
    return entries.select(changes.drop("change").columns)


@dataclass(frozen=True)
class MergeOnReadTable(JobTable):
    """A table whose content is ``merge`` applied to all written rows, such as the latest per key.

    ``merge`` must give the same result when applied to partially merged rows. An update appends
    only its own merged rows. The table is compacted once the updates cost more to read than the
    base data, so total writes stay roughly proportional to the updates regardless of table size.
    """

    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the merged rows."""
        lots = self.lots()
        if len(lots) == 1:
            return self.spark.read.parquet(self._path(*lots))
        return self.merge(self._stamped_rows(lots).drop("commit_no"))

    def update(self, df: DataFrame) -> None:
        """Merge ``df`` into the table, compacting if needed."""
        with transaction(self.spark, self.folder):
            self.append(df)
            lots = sorted(self.lots(), key=lambda lot: lot.size)
            if should_compact(lots[:-1], lots[-1:]):
                self.compact()

    def _shelved(self, df: DataFrame) -> DataFrame:
        return super()._shelved(self.merge(df.drop("commit_no")))


def should_compact(update_lots: Sequence[Lot], base_lots: Sequence[Lot]) -> bool:
    """Return whether the read cost of the updates justifies compacting them into the base data."""
    costs = [
        sum(lot.size + lot.files * _FILE_OPEN_COST_BYTES for lot in lots)
        for lots in (update_lots, base_lots)
    ]
    return costs[0] > max(costs[1], _SMALL_READ_BYTES)


def _day_partition(time: Column) -> Column:
    """Return the day as a sortable partition value, clamping dates to four-digit years."""
    day = F.least(
        F.greatest(time.cast("date"), F.expr("DATE '1000'")),
        F.expr("DATE '9999-12-31'"),
    )
    return F.when(time.isNull(), _NULL_DAY_PARTITION).otherwise(day.cast("string"))


def _timestamp_literal(text: str | None) -> Column:
    return F.lit(text).cast("timestamp_ntz")
