"""Isolated workspace for one plan run: a directory, a catalog database and relational tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.scratch import scratch_folder
from tallyhouse.session import is_local
from tallyhouse.sinks import catalog
from tallyhouse.sinks.relational import Database, RelationalTable
from tallyhouse.sources.dataset import TABLES, read_table, table_path
from tallyhouse.sources.topic import FileTopic
from tallyhouse.streaming.runtime import EventFeed, StreamOptions

# Spark config key for the JDBC URL of the database that holds the plans' relational tables.
JDBC_URL_SETTING = "spark.tallyhouse.jdbc.url"

# Runs in the driver JVM and opens no port, so tasks can only reach it in local mode.
EMBEDDED_DATABASE = "jdbc:derby:memory:tallyhouse;create=true"


def behavior_topic(data_dir: str) -> FileTopic:
    """Return the archived behavior topic in ``data_dir``."""
    return FileTopic(table_path(data_dir, "behavior_topic"))


class Workspace:
    """Namespace for a plan's outputs. Files are stored under the shared scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = scratch_folder(spark, "plan")
        self.database = f"plan_{uuid.uuid4().hex[:16]}"
        catalog.create_database(spark, self.database, self.path("tables"))

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a workspace table."""
        return f"{self.database}.{name}"

    def source(self, name: str) -> str:
        """Register an input as an external table and return its qualified name."""
        self.spark.catalog.createTable(
            self.table(name), table_path(self.data_dir, name), "parquet"
        )
        return self.table(name)

    def copy(self, name: str) -> str:
        """Copy an input table for a job that modifies it, and return the copy's name."""
        source_df = read_table(self.spark, self.data_dir, name)
        catalog.insert_rows(source_df, self.table(name), TABLES[name])
        return self.table(name)

    def feed(self, **options) -> EventFeed:
        """Return an event feed for the archived topic, with a quarantine table in the workspace."""
        return EventFeed(
            behavior_topic(self.data_dir), self.table("quarantine"), **options
        )

    def drain(self) -> StreamOptions:
        """Return options for a stream that stops after processing all available input."""
        return StreamOptions(self.path("checkpoint"), drain=True)

    def relational_traffic(self, *keys: str) -> RelationalTable:
        """Create a relational table for hourly traffic metrics."""
        url = self.spark.conf.get(JDBC_URL_SETTING, None)
        if not url and not is_local(self.spark):
            raise RuntimeError(
                f"set {JDBC_URL_SETTING} to a database that all executors reach"
            )
        database = Database(url or EMBEDDED_DATABASE)
        table = RelationalTable(
            database, f"{self.database}_traffic", schemas.TRAFFIC, keys
        )
        return table.create(self.spark)
