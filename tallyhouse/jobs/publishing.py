"""Republish stored events as messages to seed or backfill a topic."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nvl2,
    pmod,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    zeroifnull,
)

from tallyhouse import schemas
from tallyhouse.functions.numbers import lookup
from tallyhouse.operators.decode import EVENT_FIELDS
from tallyhouse.operators.ordered import with_running_aggregate, build_quantile_slices
from tallyhouse.sinks import catalog
from tallyhouse.sources.warehouse import scan_table

DEFAULT_PARTITIONS = 8

# The ``ts_type`` value for a producer-assigned record timestamp.
PRODUCER_TIMESTAMP_TYPE = 0


def publish_events(
    spark: SparkSession, source: str, topic: str, partitions: int = DEFAULT_PARTITIONS
) -> None:
    """Append one JSON message per ``source`` row to the ``topic`` table, keyed by user ID.

    A user's messages share a partition, and messages without a user are spread across all
    partitions. Offsets continue from each partition's end offset in timestamp order. They are
    computed per time slice, so no task sorts a whole partition. Streaming jobs can read the
    table's directory as a topic.
    """
    catalog.create_table(spark, topic, schemas.MESSAGE)
    published = catalog.read_current_table(spark, topic).groupBy("partition_id")
    end_offsets = dict(published.agg(F.max("msg_offset") + 1).collect())

    partition_hash = nvl2("user_id", F.hash("user_id"), F.hash("item_id", "ts"))
    events = scan_table(spark, source, schemas.EVENT).withColumns(
        {"partition_id": pmod(partition_hash, partitions), "millis": unix_millis("ts")}
    )
    order_by = ["millis", *EVENT_FIELDS]
    slices = build_quantile_slices(events, "millis")
    messages = with_running_aggregate(
        events, ["partition_id"], order_by, slices, "ahead", lit(1), F.sum
    ).select(
        zeroifnull(lookup(col("partition_id"), end_offsets)) + zeroifnull("ahead"),
        "partition_id",
        lit(topic.rpartition(".")[2]),
        col("user_id").cast("binary"),
        to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"}).cast("binary"),
        timestamp_millis("millis"),
        lit(PRODUCER_TIMESTAMP_TYPE),
    )
    catalog.insert_rows(messages, topic, schemas.MESSAGE)
