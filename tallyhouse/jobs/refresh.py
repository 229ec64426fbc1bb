"""Scheduled incremental refresh of a persistent warehouse with new installs and events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.jobs.installs import install_table, upsert_installs
from tallyhouse.sinks import catalog
from tallyhouse.sinks.keyed import DEFAULT_BUCKETS
from tallyhouse.sources.topic import Topic
from tallyhouse.streaming.landing import land_daily_events
from tallyhouse.streaming.runtime import EventFeed, StreamOptions

DEFAULT_DATABASE = "tmp"


@dataclass(frozen=True)
class ShopWarehouse:
    """The ``installs``, ``events`` and ``events_quarantine`` tables in one ``database``.

    Runs share only the catalog and the ``checkpoint`` directory, so each can be a separate process.
    The first run creates the tables; later runs look them up by name and fail if their definitions
    do not match.
    """

    checkpoint: str
    database: str = DEFAULT_DATABASE
    buckets: int = DEFAULT_BUCKETS

    def refresh(self, installs: DataFrame, topic: Topic) -> None:
        """Upsert ``installs`` by key, and ingest messages added to ``topic`` since the last run."""
        upsert_installs(
            installs, install_table(f"{self.database}.installs", self.buckets)
        )
        events_table = f"{self.database}.events"
        feed = EventFeed(topic, f"{events_table}_quarantine")
        options = StreamOptions(self.checkpoint, drain=True)
        land_daily_events(installs.sparkSession, feed, events_table, options).wait()

    def inventory(self, spark: SparkSession) -> DataFrame:
        """Return the row counts visible to readers: a total for installs and one per event date."""

        def count_rows(name: str, *group_columns: str) -> DataFrame:
            counts = (
                catalog.read_current_table(spark, f"{self.database}.{name}")
                .groupBy(*group_columns)
                .count()
            )
            row_count = col("count").alias("row_count")
            return counts.select(
                lit(name).alias("table_name"), *group_columns, row_count
            )

        event_counts = count_rows("events", "event_date")
        return event_counts.unionByName(
            count_rows("installs"), allowMissingColumns=True
        )
