"""Batch reads of catalog tables, and temporary views over topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.decode import decode_events
from tallyhouse.schemas import require_columns
from tallyhouse.sources.topic import Topic


def scan_table(
    spark: SparkSession, table: str, schema: str, max_readers: int | None = None
) -> DataFrame:
    """Read the columns declared in ``schema`` from a table named ``[catalog.]database.table``.

    ``max_readers`` caps the number of concurrent read tasks to reduce load on the storage system.
    It does not limit the rows read.
    """
    df = require_columns(spark.table(table), schema)
    return df.coalesce(max_readers) if max_readers else df


def register_event_view(
    spark: SparkSession, name: str, topic: Topic, live: bool = False
) -> None:
    """Register a topic's events as temporary view ``name``: streaming if ``live``, else batch."""
    messages = topic.stream(spark) if live else topic.read(spark)
    decode_events(messages).createOrReplaceTempView(name)
