import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockflow.operators.running import MIN_SLICE_SETTING
from stockflow.session import SHARED_FOLDER_SETTING
from tests.awkward import EdgeCaseGenerator
from tests.support import JOBS, collect_sorted_rows, write_source
from tests.workshop import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Test tables are tiny, so query planning and code generation dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), EdgeCaseGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "awkward"])
def source(request) -> str:
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def worked(spark, tmp_path_factory):
    """Return a function that runs a job on the example dataset, with optional table overrides."""

    def run_job(job: str, **table_overrides) -> list[tuple]:
        source = write_source(tmp_path_factory.mktemp(job), TABLES | table_overrides)
        return collect_sorted_rows(JOBS[job](spark, source))

    return run_job


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(settings, monkeypatch):
    """Lower the skew threshold so that even keys with few rows are split across tasks."""
    settings(MIN_SLICE_SETTING, 2)
    monkeypatch.setattr("stockflow.operators.running.SLICES_PER_TASK", 32)
