from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from ferryline.operators.rows import create_report_df
from tests.llm.odd_rows import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support.plans import PlanRecorder


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    """Return edge-case documents in three partitions, with extra columns operators also use."""
    return with_conflicting_columns(
        create_report_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    ).repartition(3)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return create_report_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def empty_corpus_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), output_dir / name
        )
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark: SparkSession, sample_dir: str):
    """Yield the sample directory and fail the test if an executed plan has a scalability issue."""
    recorder = PlanRecorder(spark)
    yield sample_dir
    assert recorder.faults() == []
