"""Land streams in warehouse tables and publish hourly partitions to downstream readers."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, format_string, greatest, lit, unix_micros

from tallyhouse import files, schemas
from tallyhouse.functions.times import (
    format_hour,
    epoch_hour,
    hour_partition,
    to_micros,
    utc_date,
)
from tallyhouse.operators.decode import EVENT_FIELDS
from tallyhouse.sinks import catalog
from tallyhouse.sinks.append import AppendTable
from tallyhouse.sinks.catalog import Partition
from tallyhouse.sources.topic import Topic
from tallyhouse.streaming.distinct import deduplicate_stream
from tallyhouse.streaming.runtime import (
    Batch,
    EventFeed,
    CheckpointedState,
    StreamJob,
    StreamOptions,
    require_table_ownership,
    start_append,
    start_batches,
)

# Partition commit policy, exposed to readers as properties of the hour-labelled table.
COMMIT_PROPERTIES = {
    "sink.partition-commit.trigger": "partition-time",
    "sink.partition-commit.delay": "1 min",
    "sink.partition-commit.policy.kind": "metastore,success-file",
}

# Placeholder metrics for the hour-labelled table, which is append-only and cannot hold totals.
PLACEHOLDER_PV = 100
PLACEHOLDER_UV = 200

# Commit delays are measured from the start of the hour. The first publishes a partition just after
# its hour begins; the second waits until the hour has ended.
COMMIT_DELAY = timedelta(minutes=1)
COMMIT_DELAY_AFTER_HOUR = timedelta(minutes=61)

SUCCESS_FILE = "_SUCCESS"


def archive_topic(
    spark: SparkSession, topic: Topic, table: str, options: StreamOptions
) -> StreamJob:
    """Append every message unchanged to ``table``, whose directory can then be read as a topic."""
    return start_append(topic.stream(spark), table, schemas.MESSAGE, options)


def to_hour_labelled_rows(events: DataFrame) -> DataFrame:
    """Return one row per event with its hour label and the placeholder metrics."""
    label = format_hour(epoch_hour("ts"))
    return events.select(label, lit(PLACEHOLDER_PV), lit(PLACEHOLDER_UV))


def land_hour_labels(
    spark: SparkSession, feed: EventFeed, table: str, options: StreamOptions
) -> StreamJob:
    """Convert a topic's events with :func:`to_hour_labelled_rows` and append them to ``table``.

    A run with a new checkpoint reads the topic from the beginning, so it drops and recreates
    the table and its quarantine table. A resumed run keeps them.
    """
    if feed.is_fresh(spark, options):
        for name in filter(None, (table, feed.quarantine)):
            catalog.drop_table(spark, name)

    def start_query(events: DataFrame, query_options: StreamOptions) -> StreamJob:
        labelled = to_hour_labelled_rows(events)
        return start_append(
            labelled, table, schemas.TRAFFIC, query_options, COMMIT_PROPERTIES
        )

    return feed.start(spark, options, start_query)


def event_table(name: str) -> AppendTable:
    """Return a table of decoded messages, partitioned by UTC date ``dt`` and hour ``hr``."""
    schema = f"{schemas.DECODED_MESSAGE}, dt STRING, hr STRING"
    return AppendTable(name, schema, ("dt", "hr"), ("partition_id", "msg_offset"))


def land_events(
    spark: SparkSession,
    feed: EventFeed,
    table: str,
    options: StreamOptions,
    commit_delay: timedelta | None = None,
) -> StreamJob:
    """Append every event, regardless of lateness, to the hourly partition of its record timestamp.

    Without a ``commit_delay``, a partition is registered in the catalog as soon as it has rows.
    With one, it is *published* (registered and given a success file) once the latest landed record
    timestamp passes the start of its hour plus the delay, and again whenever it gets late events.
    """
    target = event_table(table).create(spark)
    query_options = options.branch("events")
    require_table_ownership(spark, table, query_options)

    def write_batch(batch: Batch) -> None:
        batch = replace(
            batch, rows=batch.rows.withColumns(hour_partition(epoch_hour("ts")))
        )
        if commit_delay is None:
            target.append(batch.rows, batch.replay)
        else:
            _land_and_publish(
                batch, target, commit_delay, CheckpointedState(query_options.checkpoint)
            )

    return feed.start_batches(spark, options, write_batch)


def daily_event_table(name: str) -> AppendTable:
    """Return a table of decoded messages, partitioned by UTC ``event_date``."""
    schema = f"{schemas.DECODED_MESSAGE}, event_date DATE"
    return AppendTable(name, schema, ("event_date",), ("partition_id", "msg_offset"))


def land_daily_events(
    spark: SparkSession, feed: EventFeed, table: str, options: StreamOptions
) -> StreamJob:
    """Append every event, regardless of lateness, to the partition of its UTC date."""
    target = daily_event_table(table).create(spark)
    require_table_ownership(spark, table, options.branch("events"))

    def write_batch(batch: Batch) -> None:
        target.append(batch.rows.withColumn("event_date", utc_date("ts")), batch.replay)

    return feed.start_batches(spark, options, write_batch, daily_table=target)


def _land_and_publish(
    batch: Batch, target: AppendTable, delay: timedelta, state: CheckpointedState
) -> None:
    watermark, pending = state.before(batch, (None, []))
    watermark_expr = greatest(F.max(unix_micros("ts")), lit(watermark))
    write_result = target.write(batch.rows, batch.replay, watermark=watermark_expr)
    watermark = write_result.figures["watermark"]
    candidates = {*map(tuple, pending), *write_result.partitions}
    ready = {
        hour
        for hour in candidates
        if to_micros(_parse_partition_start(hour) + delay) < watermark
    }
    catalog.add_partitions(batch.spark, target.name, target.partition_by, sorted(ready))
    location = catalog.get_table_location(batch.spark, target.name)
    files.touch_all(
        batch.spark, (f"{location}/dt={dt}/hr={hr}/{SUCCESS_FILE}" for dt, hr in ready)
    )
    state.leave(batch, (watermark, sorted(candidates - ready)))


def _parse_partition_start(partition: Partition) -> datetime:
    dt, hr = partition
    return datetime.fromisoformat(f"{dt}T{hr}:00:00+00:00")


def get_publication_status(spark: SparkSession, table: str) -> DataFrame:
    """Return each partition's row count and whether it is registered and has a success file."""
    location = catalog.get_table_location(spark, table)
    marker_paths = files.glob_paths(spark, f"{location}/dt=*/hr=*/{SUCCESS_FILE}")
    marker_dirs = ["/".join(path.split("/")[-3:-1]) for path in marker_paths]
    registered_dirs = [
        f"dt={dt}/hr={hr}" for dt, hr in catalog.list_partitions(spark, table)
    ]
    partition_dir = format_string("dt=%s/hr=%s", "dt", "hr")
    return (
        event_table(table)
        .read_folder(spark)
        .groupBy("dt", "hr")
        .agg(count("*").alias("event_count"))
        .withColumns(
            {
                "registered": partition_dir.isin(registered_dirs),
                "has_marker": partition_dir.isin(marker_dirs),
            }
        )
    )


def deduplicated_event_table(name: str) -> AppendTable:
    """Return the output table of :func:`start_deduplicated_landing`, partitioned by UTC date."""
    schema = f"{schemas.EVENT}, event_date DATE"
    return AppendTable(name, schema, ("event_date",), (*EVENT_FIELDS, "ts"))


def start_deduplicated_landing(
    events: DataFrame, table: str, options: StreamOptions
) -> StreamJob:
    """Append each distinct event once, dropping producer retries however late they arrive."""
    target = deduplicated_event_table(table).create(events.sparkSession)
    require_table_ownership(events.sparkSession, table, options)
    deduplicated = deduplicate_stream(events.select(*target.identity)).withColumn(
        "event_date", utc_date("ts")
    )
    return start_batches(
        deduplicated, lambda batch: target.append(batch.rows, batch.replay), options
    )
