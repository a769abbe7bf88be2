from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from daymark.operators.lookup import BROADCAST_BYTES_KEY
from daymark.runtime import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tests",
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "2g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic edge-case tables with a hot key, nulls, ties, missing days, duplicates and malformed lines."""
    return made_up.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable lookup broadcasts and AQE partition coalescing, so even small shuffles use all their partitions."""
    settings = {
        BROADCAST_BYTES_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
