import os
from pathlib import Path

import pytest

from tallyhouse.session import get_session
from tests.odd_tables import write_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # The test run is too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with daylight saving time to verify that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
        # Spark retains past query plans in memory even when the Spark UI is disabled.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session("local[4]", settings)


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(sample_data, tmp_path_factory):
    """Return a directory containing the smallest sample tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd tables")
    write_with_edge_cases(sample_data / "sf0.001", data_dir)
    return data_dir


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing so that even tiny tables exercise logic across partition boundaries."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
