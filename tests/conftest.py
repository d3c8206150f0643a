"""Fixtures shared by all tests."""

import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from slotgrid.session import build_session
from slotgrid.sources.tables import ParquetSources
from slotgrid.storage.table import Table
from tests.awkward import make_edge_case_tables
from tests.support import session_settings, write_tables

# Pickle test-defined senders by value so Python workers can load them from any working directory.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Every example runs a Spark job, so property tests use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "slotgrid tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST gap on 2025-03-09, which exposes any use of the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, so caching generated code saves time.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={work_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread_out(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-input plans by disabling size-based broadcasts and partition coalescing."""
    monkeypatch.setattr("slotgrid.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, large_input_conf):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_sources(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., ParquetSources]:
    """Return a factory that builds source tables from lists of rows. Omitted tables are empty."""
    return lambda **tables: ParquetSources(
        spark, write_tables(tmp_path_factory.mktemp("in"), **tables)
    )


@pytest.fixture
def new_table(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[], Table]:
    return lambda: Table(spark, str(tmp_path_factory.mktemp("table")))
