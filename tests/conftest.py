"""Shared pytest fixtures for the SparkSession and input directories."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import Inbox
from tiffin.session import build_session
from tiffin.storage.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test; a ``None`` value unsets the key."""
    original_settings = {}

    def apply_settings(settings: dict[str, str | None]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield apply_settings
    apply_settings(original_settings)


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return (
        Inbox(spark, tmp_path_factory.mktemp("awkward"))
        .deliver(**generate_edge_case_tables())
        .folder
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return Inbox(spark, tmp_path_factory.mktemp("empty")).folder


@pytest.fixture
def folder(request) -> str:
    """Resolve one of the input directory fixtures above by name through indirect parametrization."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def lake(spark):
    with Lakehouse.temporary(spark) as lakehouse:
        yield lakehouse
