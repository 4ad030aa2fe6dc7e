"""Shared Spark session and test data fixtures."""

import os

import pytest

from tallyline.session import build_session
from tallyline.sources.store import Store
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_rows

_SAMPLES = {"small": "sf0.001", "medium": "sf0.01"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session that uses a DST time zone and keeps even tiny data in several partitions."""
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def every_history_is_long():
    """Lower the history size threshold so tiny tables exercise the large-table code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallyline.plans.lookups.SHORT_HISTORY_BYTES", 1)
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


class _SampleFolders(dict):
    """Resolve sample data paths lazily, so only tests that use them require TEST_DATA_DIR."""

    def __missing__(self, size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
        return os.path.join(os.environ["TEST_DATA_DIR"], _SAMPLES[size])


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Provide dataset directories: `small` and `medium` samples, `odd` edge cases, and `empty`."""
    return _SampleFolders(
        odd=write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
