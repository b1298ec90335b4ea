"""Shared fixtures for the Spark session and test input folders."""

from __future__ import annotations

import pytest

from emptychair.plans.features import feature_matrix
from emptychair.session import create_local_session
from tests.samples import write_dirty_copy
from tests.support import data_folder

# Tests run many short jobs, which are fastest with only the JVM's C1 compiler. Partition coalescing is disabled so
# that even small inputs span multiple partitions.
_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(
        3,
        "4g",
        {**_SETTINGS, "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a folder of the smallest test tables with extra missing values, duplicate rows and a hot key."""
    return write_dirty_copy(data_folder("sf0.001"), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def matrix_dir(spark, data_dir, tmp_path_factory):
    """Write the feature matrix for ``data_dir`` and return its folder, for use as input to training jobs."""
    folder = str(tmp_path_factory.mktemp("matrix"))
    feature_matrix(spark, data_dir, folder)
    return folder


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
