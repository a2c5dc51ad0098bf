"""Fixtures shared by all tests."""

import os
from functools import cache

import pytest

from earshot.session import build_session
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import rows

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.driver.memory": "6g",
        # The tests run many short jobs, for which the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and automatic broadcast joins so Spark plans small inputs like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory):
    """Return the path to a copy of the smallest dataset with edge-case rows added."""
    return copy_with_edge_case_rows(
        f"{os.environ['TEST_DATA_DIR']}/sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset large enough to evaluate model quality."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def result(spark):
    """Return a function that runs a job on an input directory and caches the collected rows."""
    return cache(lambda job, input_dir: rows(job(spark, input_dir)))
