"""Helpers for running streaming queries.

Every job takes a trigger interval. Without one, the job processes the available data and returns.
With an interval such as ``"5 seconds"``, it returns immediately and runs in the background.
In both cases, the next run resumes from the checkpoint.
"""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferryline.operators.rows import create_report_df
from ferryline.sources import folders
from ferryline.sources.manifests import manifests_of, transaction
from ferryline.sources.scratch import scratch_scope
from ferryline.streaming.tables import JobTable

# A session's first ``foreachBatch`` sets up JVM callbacks, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def run_micro_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
    after_commit: Callable[[], None] = lambda: None,
) -> None:
    """Call ``process_batch`` once per micro-batch, checkpointing in the job's folder.

    Writes to the folder's tables are committed atomically with the batch id, so a batch replayed
    after a restart is skipped. ``after_commit`` runs after each commit, even for a skipped batch.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_key = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        with scratch_scope(spark):
            with transaction(spark, folder) as manifest:
                if manifest.notes.get("batch") != batch_key:
                    process_batch(batch, batch_id)
                    manifest.notes["batch"] = batch_key
            after_commit()

    with _CALLBACK_SETUP_LOCK:
        writer = stream.writeStream.foreachBatch(process_batch_once)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    if trigger_interval:
        writer.trigger(processingTime=trigger_interval).start()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()


def consume_table_commits(
    tables: Sequence[JobTable],
    process_increments: Callable[..., None],
    folder: str,
    trigger_interval: str | None,
) -> None:
    """Call ``process_increments`` with the rows added to each upstream table since the last call.

    The upstream commits drive the stream. Each row carries its commit number, so a consumer can
    start late or lag behind without blocking upstream compaction and file cleanup.
    """
    spark = tables[0].spark

    def process_new_commits(*_: object) -> None:
        increments = []
        with transaction(spark, folder) as consumer_manifest:
            offsets = consumer_manifest.notes.setdefault("followed", [0] * len(tables))
            for index, table in enumerate(tables):
                with transaction(spark, table.folder) as source_manifest:
                    increments.append(table.added_after(offsets[index]))
                    offsets[index] = source_manifest.commits
            process_increments(*increments)

    for table in tables:
        folders.make_dir(spark, manifests_of(table.folder))
    commit_streams = [
        spark.readStream.text(manifests_of(table.folder)) for table in tables
    ]
    run_micro_batches(
        reduce(DataFrame.union, commit_streams),
        process_new_commits,
        folder,
        trigger_interval,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def advance_max_event_time(
    rows: DataFrame, time: str, folder: str
) -> tuple[Column, Column]:
    """Update the job's maximum event time from column ``time``; return the old and new values."""
    with transaction(rows.sparkSession, folder) as manifest:
        previous_max_time = F.lit(manifest.notes.get("clock")).cast("timestamp_ntz")
        max_time = F.greatest(F.max(time), previous_max_time)
        manifest.notes["clock"] = rows.agg(max_time.cast("string")).first()[0]
        return previous_max_time, F.lit(manifest.notes["clock"]).cast("timestamp_ntz")


def record_outcome_counts(parsed: DataFrame, folder: str) -> None:
    """Add a batch's row counts per ``outcome`` to the job's totals."""
    _add_outcome_counts(
        parsed.sparkSession, dict(parsed.groupBy("outcome").count().collect()), folder
    )


@contextmanager
def observe_outcome_counts(
    parsed: DataFrame, outcomes: Sequence[str], folder: str
) -> Iterator[DataFrame]:
    """Like :func:`record_outcome_counts`, but observe the counts during the block's single write.

    No shuffle may precede that write, because only a job's final stage counts a retried task once.
    """
    observation = Observation()
    outcome = F.col("outcome")
    yield parsed.observe(
        observation, *[F.count_if(outcome == name).alias(name) for name in outcomes]
    )
    _add_outcome_counts(parsed.sparkSession, observation.get, folder)


def read_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job's cumulative counts of parsed and skipped rows by ``outcome``."""
    with transaction(spark, folder) as manifest:
        counts = sorted(manifest.notes.get("outcomes", {}).items())
    return create_report_df(spark, counts, "outcome string, count bigint")


def _add_outcome_counts(
    spark: SparkSession, counts: Mapping[str, int], folder: str
) -> None:
    with transaction(spark, folder) as manifest:
        manifest.notes["outcomes"] = Counter(manifest.notes.get("outcomes")) + Counter(
            counts
        )
