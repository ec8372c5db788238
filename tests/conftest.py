import os
from pathlib import Path

import pytest

from martwright import build_session
from martwright.plans.build import build_from_staging
from tests.support import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        # The optimising JIT compiler and per-file checksums are not worth the overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a directory of small staging tables with frequent data quality issues of every kind."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sample_warehouse(spark, data_dir, tmp_path_factory):
    """Build a warehouse from the sf0.01 sample and return its directory."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_from_staging(spark, str(data_dir / "sf0.01"), warehouse_dir)
    return warehouse_dir


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Simulate large tables by disabling automatic broadcast joins and partition coalescing."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
