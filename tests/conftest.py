"""Shared pytest fixtures."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sinks import catalog
from tallyhouse.sinks.relational import Database
from tallyhouse.sources.topic import FileTopic
from tallyhouse.streaming.runtime import EventFeed, StreamOptions
from tests import odd_data, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession with a half-hour UTC offset and DST, to expose time zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    jit_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    session = build_session(
        "tallyhouse tests",
        "local[4]",
        settings={
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.driver.extraJavaOptions": f"{jit_options} -Dderby.system.home={base_dir}",
            "spark.driver.memory": "4g",
            # Tests run the same plans many times, so share the codegen cache across sessions.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write a small edge-case dataset with user skew, nulls, duplicates and boundary values."""
    return support.write_dataset(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Write a dataset of empty tables."""
    return support.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(
        support.to_arrow_table(rows, schema)
    )


@pytest.fixture
def db(spark, tmp_path) -> str:
    """Create a catalog database and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path / "tables"))
    return name


@pytest.fixture
def derby() -> Database:
    """Return a new in-memory Derby database."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def drain(tmp_path) -> StreamOptions:
    """Return options for a stream that processes all available data and then stops."""
    return StreamOptions(str(tmp_path / "checkpoint"), drain=True)


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an empty input directory for a file stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def feed(db, inbox) -> EventFeed:
    """Return an event feed that reads from ``inbox`` and has a quarantine table."""
    return EventFeed(FileTopic(str(inbox)), f"{db}.quarantine")
