"""Scratch space on shared storage for intermediate tables that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferryline.errors import ConfigurationError
from ferryline.sources import folders
from ferryline.sources.parquet import write_table

_ITERATION_BYTES_PER_TASK = 2 << 20

_application_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, removed on scope or application exit."""
    return f"{_scoped_scratch_dir.get() or _get_application_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch paths on exit, so long-running jobs do not accumulate files."""
    folder = folders.ManagedDir(spark, _get_application_dir(spark))
    try:
        with _use_scratch_dir(folder):
            yield
    finally:
        folder.remove()


def materialize(df: DataFrame, plain: bool = False) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer
    accurate size statistics. Unlike a checkpoint, it allows column pruning downstream.
    ``plain`` disables compression, so highly repetitive data is not mistaken for a small table.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "pinned"), plain=plain)


def materialize_and_check(
    df: DataFrame, *conditions: str, plain: bool = False
) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and check whether each SQL condition holds for at least one row.

    The check is observed during the write, so it needs no extra job and is safe under task retries.
    """
    observation = Observation()
    flags = [
        F.bool_or(F.expr(condition)).alias(f"holds_{i}")
        for i, condition in enumerate(conditions)
    ]
    materialized_df = materialize(df.observe(observation, *flags), plain)
    return materialized_df, all(
        observation.get[f"holds_{i}"] for i in range(len(conditions))
    )


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows during the write. Retried tasks are counted once."""
    observation = Observation()
    return (
        materialize(df.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )


def apply_materialized_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and deleting the previous one."""
    spark, previous_dir = df.sparkSession, None
    for step in steps:
        current_dir = folders.ManagedDir(spark, new_scratch_path(spark, "step"))
        with scratch_scope(spark):
            df = write_table(step(df), current_dir.path)
        if previous_dir:
            previous_dir.remove()
        previous_dir = current_dir
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for materialized data."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def iterate_while(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    *conditions: str,
    plain: bool = False,
) -> DataFrame:
    """Apply ``step`` repeatedly while each SQL condition holds for at least one row.

    The step must keep the row count roughly constant. Each iteration coalesces the previous result
    based on its size, materializes the output (uncompressed if ``plain``), and deletes its input.
    """
    spark = initial_df.sparkSession
    base_path = new_scratch_path(spark, "passes")
    current_dir = folders.ManagedDir(spark, base_path)
    with _use_scratch_dir(current_dir):
        df, should_continue = materialize_and_check(
            initial_df, *conditions, plain=plain
        )
    while should_continue:
        previous_dir = current_dir
        current_dir = folders.ManagedDir(spark, base_path)
        # Coalesce the input: coalescing the output would run many partitions' joins in one task.
        num_partitions = 1 + estimate_size_bytes(df) // _ITERATION_BYTES_PER_TASK
        with _use_scratch_dir(current_dir):
            df, should_continue = materialize_and_check(
                step(df.coalesce(num_partitions)), *conditions, plain=plain
            )
        previous_dir.remove()
    return df


@contextmanager
def _use_scratch_dir(folder: folders.ManagedDir) -> Iterator[None]:
    token = _scoped_scratch_dir.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)


def _get_application_dir(spark: SparkSession) -> str:
    root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = folders.make_temp_dir(spark, root)
    return _application_dirs[cache_key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    # A local directory is shared by all tasks only in local mode, where they run on the driver.
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ConfigurationError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
