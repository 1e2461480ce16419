from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from calltally.operators.skew import HOT_GROUP_ROWS, SMALL_INPUT_BYTES, TASK_ROWS
from calltally.session import build_session
from calltally.storage.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """A session that disables small-input plans and auto-broadcast, and treats keys with over three rows as hot."""
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS, "3")
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def cramped_spark(spark: SparkSession) -> SparkSession:
    """A session with one shuffle partition, a 100-row task size target, and no small-input plans or auto-broadcast."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS, "100")
    session.conf.set(HOT_GROUP_ROWS, "50")
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test with both the default query plans and the plans for large, skewed data."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables with ties, nulls, hot keys and unparseable text that still load successfully."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def faulty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Like the awkward tables, but some winning versions have no positive duration."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("faulty"),
        made_up.generate_edge_case_tables(seed=2, faulty=True),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
