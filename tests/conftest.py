"""Fixtures shared by all tests. Sample tables are read from TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from depotflow import Store, build_session
from tests import messy_chain, small_chain
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session in a daylight saving time zone, to expose time-zone-dependent results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """A second session that partitions and shuffles small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """An empty output store in a temporary directory."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample tables with about 600 products."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Directory of sample tables with about 6,000 products."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small tables with skewed keys and edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), messy_chain.make_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which only the retail chain's layout tables have rows."""
    return write_tables(tmp_path_factory.mktemp("empty"), small_chain.LAYOUT_TABLES)
