import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ferryline.session import build_session, temporary_conf
from tests.support import awkward_tables
from tests.support.plans import PlanRecorder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
            ),
            # Without its native library, Hadoop forks a process per local file, so skip
            # checksum files and _SUCCESS markers.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # DST starts here on 2025-03-09, which exposes any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the large-table code paths."""
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles keep multiple partitions, like large ones."""
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write_all_tables(
        sample_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write_empty_tables(
        sample_dir, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[str]:
    """Yield each dataset directory, forcing large-table code paths for the edge-case dataset.

    Also fails the test if any executed query plan has a scalability issue.
    """
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("many_partitions")
    recorder = PlanRecorder(spark)
    yield request.getfixturevalue(f"{request.param}_dir")
    assert recorder.faults() == []
