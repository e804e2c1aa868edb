"""Streaming test helpers for supplying input, injecting failures and counting Spark jobs."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferryline.sources.parquet import stream_table
from ferryline.streaming import runner


class StreamInput:
    """A Parquet file source. A job run after each ``send`` reads those rows as one micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: Path, schema: str) -> None:
        self.spark = spark
        self.folder = base_dir / "inbox"
        self.schema = StructType.fromDDL(schema)
        self.folder.mkdir()

    def send(self, rows: Sequence[Sequence]) -> DataFrame:
        records = [dict(zip(self.schema.names, row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(self.schema))
        pq.write_table(table, self.folder / f"{uuid.uuid4().hex}.parquet")
        return stream_table(self.spark, str(self.folder), self.schema)


@contextmanager
def crash_at_commit(moment: str) -> Iterator[None]:
    """Fail a job ``before`` or ``after`` its next commit, in both cases before it checkpoints."""
    original_transaction = runner.transaction
    depth = 0

    @contextmanager
    def failing_transaction(*args):
        nonlocal depth
        depth += 1
        with original_transaction(*args) as manifest:
            yield manifest
            depth -= 1
            assert depth or moment != "before", "stopped by the test"
        assert depth, "stopped by the test"

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "transaction", failing_transaction)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_count = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - initial_count
