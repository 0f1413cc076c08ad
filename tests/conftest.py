"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample datasets."""

import os

import pytest

from ordermill.session import build_session
from ordermill.warehouse.store import Warehouse
from tests.samples import make_base_tables
from tests.support import connect_duckdb, copy_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler isn't worth its overhead for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def tiny_warehouse_dir(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tiny"))
    Warehouse.create(spark, root, make_base_tables(spark).get)
    return root


@pytest.fixture
def warehouse(spark, tiny_warehouse_dir, tmp_path) -> Warehouse:
    """Return a copy of the tiny warehouse that the test can modify."""
    return copy_warehouse(spark, tiny_warehouse_dir, tmp_path)


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable automatic broadcast joins and partition coalescing, so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
