"""SparkSession setup and helpers. All jobs also accept an externally created session."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A few streaming jobs overflow the default codegen cache, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    conf = {**DEFAULT_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("ferryline").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent steps concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    This avoids having to install the library on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
