"""Utilities for starting, resuming and stopping streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, some
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse import files
from tallyhouse.functions.numbers import lookup
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.decode import (
    REJECT_SCHEMA,
    decode_events,
    get_rejected_messages,
)
from tallyhouse.schemas import bind_by_position
from tallyhouse.scratch import cached
from tallyhouse.session import overridden, get_shuffle_partitions
from tallyhouse.sinks import catalog
from tallyhouse.sinks.append import AppendTable
from tallyhouse.sinks.buffered import BufferedTable
from tallyhouse.sinks.partitions import partition_filter
from tallyhouse.sources.topic import Topic

DEFAULT_INTERVAL = "20 seconds"

# One day of micro-batches at the default trigger interval.
BATCHES_PER_SEGMENT = 4320

# Exact aggregates never evict state, so store it on disk and use changelog checkpointing.
# Values set explicitly on the session take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger settings for a streaming query.

    The checkpoint is retained after a stop, and reusing it resumes the query. With ``drain``,
    the query processes the data available at startup and then terminates.
    """

    checkpoint: str
    interval: str = DEFAULT_INTERVAL
    drain: bool = False

    def is_fresh(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint's offset log has no batches yet."""
        entries = files.list_dir(spark, f"{self.checkpoint}/offsets")
        return not any(entry.rpartition("/")[2].isdigit() for entry in entries)

    def branch(self, name: str) -> StreamOptions:
        """Return options with a checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``replay`` is true if a previous run may have written part or all of it."""

    rows: DataFrame
    number: int
    replay: bool

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the batch's DataFrame belongs to."""
        return self.rows.sparkSession

    @property
    def segment(self) -> int:
        """The segment number shared by consecutive batches, used as a log partition key."""
        return self.number // BATCHES_PER_SEGMENT


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries that are awaited and stopped together."""

    queries: tuple[StreamingQuery, ...]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            running = list(self.queries)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries, keeping their checkpoints."""
        for query in self.queries:
            if query.isActive:
                query.stop()


# Starts a job from a streaming DataFrame with the given options.
Consumer = Callable[[DataFrame, StreamOptions], StreamJob]


def start_batches(
    stream: DataFrame,
    handler: Callable[[Batch], object],
    options: StreamOptions,
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Start a query that passes each micro-batch's new or updated rows to ``handler``.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent.
    """
    spark = stream.sparkSession
    replay = not options.is_fresh(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal replay
        # The streaming plan is already fixed, so AQE can be enabled for the handler's joins and writes.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(Batch(batch_df, batch_id, replay))
        replay = False

    state_conf = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_DEFAULTS.items()
    }
    state_conf["spark.sql.shuffle.partitions"] = str(get_shuffle_partitions(spark))
    with overridden(spark, {**state_conf, **(settings or {})}):
        writer = (
            _create_stream_writer(stream, options)
            .outputMode("update")
            .foreachBatch(process_batch)
        )
        return StreamJob((writer.start(),))


def start_upserts(
    stream: DataFrame,
    table: BufferedTable,
    options: StreamOptions,
    upsert: Callable[[Batch], object] | None = None,
) -> StreamJob:
    """Upsert each micro-batch into a buffered table exactly once, using ``upsert`` if provided."""

    def process_batch(batch: Batch) -> None:
        table.settle(batch.spark, batch.number)
        if batch.replay and batch.number in table.batches(batch.spark):
            # The batch is already written, but it must still be evaluated to update the state store.
            batch.rows.write.format("noop").mode("append").save()
        elif upsert:
            upsert(batch)
        else:
            table.upsert(batch.rows, batch.number)

    return start_batches(stream, process_batch, options)


def start_append(
    stream: DataFrame,
    table: str,
    schema: str,
    options: StreamOptions,
    properties: Mapping[str, str] | None = None,
) -> StreamJob:
    """Append a stream exactly once to an unpartitioned Parquet table, matching columns by position."""
    spark = stream.sparkSession
    aligned_df = bind_by_position(stream, schema)
    catalog.create_table(spark, table, schema, properties=properties)
    # The file sink skips batch IDs already in its metadata log, even if another query wrote them.
    metadata_path = f"{catalog.get_table_location(spark, table)}/_spark_metadata"
    if options.is_fresh(spark) and files.list_dir(spark, metadata_path):
        raise _checkpoint_mismatch_error(table, options)
    return StreamJob(
        (
            _create_stream_writer(aligned_df, options)
            .format("parquet")
            .toTable(catalog.quoted(table)),
        )
    )


def require_table_ownership(
    spark: SparkSession, table: str, options: StreamOptions
) -> None:
    """Raise if a new checkpoint targets a non-empty partitioned table, to prevent duplicates."""
    if options.is_fresh(spark):
        entries = files.list_dir(spark, catalog.get_table_location(spark, table))
        if any("=" in entry.rpartition("/")[2] for entry in entries):
            raise _checkpoint_mismatch_error(table, options)


@dataclass(frozen=True)
class CheckpointedState:
    """A small state value passed between micro-batches and persisted with the checkpoint.

    Writes alternate between two files, so a replayed batch can still read the previous state.
    """

    folder: str

    def before(self, batch: Batch, initial: object):
        """Return the state saved by the previous batch, or ``initial`` for the first batch."""
        if batch.number == 0:
            return initial
        return files.read_json(batch.spark, self._path(batch.number - 1))

    def leave(self, batch: Batch, value: object) -> None:
        """Save the state for the next batch. Must be called for every batch."""
        files.write_json(batch.spark, self._path(batch.number), value)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/notes/{batch_id % 2}.json"


@dataclass(frozen=True)
class EventFeed:
    """A topic of JSON events and the policy for handling invalid messages.

    Invalid messages are appended to the ``quarantine`` table if set; ``strict`` fails the job
    instead. If ``start_time`` is set, the first run starts there instead of at the earliest offsets.
    """

    topic: Topic
    quarantine: str | None = None
    strict: bool = False
    start_time: datetime | None = None

    def is_fresh(self, spark: SparkSession, options: StreamOptions) -> bool:
        """Return whether :meth:`start` has no checkpoint to resume from with these options."""
        return all(
            options.branch(name).is_fresh(spark) for name in ("events", "quarantine")
        )

    def start(
        self, spark: SparkSession, options: StreamOptions, consumer: Consumer
    ) -> StreamJob:
        """Start ``consumer`` on the decoded events, plus the quarantine query if enabled."""
        return self.start_on_messages(
            spark,
            options,
            lambda messages, query_options: consumer(
                self.decode(messages), query_options
            ),
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode ``messages`` and return the valid events."""
        return decode_events(messages, strict=self.strict)

    def start_on_messages(
        self, spark: SparkSession, options: StreamOptions, consumer: Consumer
    ) -> StreamJob:
        """Start ``consumer`` on the raw messages, plus the quarantine query if enabled."""
        messages = self._messages(spark, options)
        job = consumer(messages, options.branch("events"))
        if self.strict or not self.quarantine:
            return job
        try:
            rejected_df = get_rejected_messages(messages)
            quarantine_job = start_append(
                rejected_df,
                self.quarantine,
                REJECT_SCHEMA,
                options.branch("quarantine"),
            )
        except BaseException:
            job.stop()
            raise
        return StreamJob(job.queries + quarantine_job.queries)

    def start_batches(
        self,
        spark: SparkSession,
        options: StreamOptions,
        handler: Callable[[Batch], object],
        daily_table: AppendTable | None = None,
    ) -> StreamJob:
        """Pass each batch's events to ``handler`` and quarantine invalid messages in a single read.

        Intended for stateless jobs. The checkpoint is stored in the ``events`` subdirectory.

        If ``handler`` only appends the events to a table partitioned by UTC date, pass that table
        as ``daily_table``. A batch starting after all stored offsets is then not marked ``replay``.
        """
        messages = self._messages(spark, options)
        query_options = options.branch("events")
        if self.strict or not self.quarantine:
            return start_batches(self.decode(messages), handler, query_options)
        quarantine_table = AppendTable(
            self.quarantine, REJECT_SCHEMA, (), ("partition_id", "msg_offset")
        )
        location = catalog.get_table_location(
            spark, quarantine_table.create(spark).name
        )
        # If a file sink has written to the table, readers only see files listed in its metadata log.
        has_metadata_log = files.exists(spark, f"{location}/_spark_metadata")
        if (
            has_metadata_log
            or query_options.is_fresh(spark)
            and files.list_dir(spark, location)
        ):
            raise _checkpoint_mismatch_error(quarantine_table.name, query_options)

        def process_batch(batch: Batch) -> None:
            with cached(batch.rows) as batch_df:
                if batch.replay and daily_table:
                    batch = replace(
                        batch,
                        replay=_may_contain_stored_offsets(
                            batch_df, daily_table, quarantine_table
                        ),
                    )
                handler(replace(batch, rows=self.decode(batch_df)))
                quarantine_table.write(get_rejected_messages(batch_df), batch.replay)

        return start_batches(messages, process_batch, query_options)

    def _messages(self, spark: SparkSession, options: StreamOptions) -> DataFrame:
        if self.start_time:
            return self.topic.stream_from(spark, self.start_time, options.checkpoint)
        return self.topic.stream(spark)


def _may_contain_stored_offsets(
    messages: DataFrame, daily_table: AppendTable, quarantine_table: AppendTable
) -> bool:
    """Return whether any stored offset is at or above the batch's minimum for its topic partition.

    No payloads are decoded and only aggregates are shuffled. Conservatively returns True if any
    partition ID, offset or timestamp in ``messages`` is null.
    """
    spark = messages.sparkSession
    offset_columns = ["partition_id", "msg_offset"]
    partition, offset = map(col, offset_columns)
    aggregations = (
        F.min(offset).alias("start"),
        collect_set(utc_date("ts").cast("string")).alias("dates"),
        some(partition.isNull() | offset.isNull() | isnull("ts")).alias("has_nulls"),
    )
    partition_stats = messages.groupBy(partition).agg(*aggregations).collect()
    if any(stats.has_nulls for stats in partition_stats):
        return True
    dates = sorted({(date,) for stats in partition_stats for date in stats.dates})
    start_offset = lookup(
        partition, {stats.partition_id: stats.start for stats in partition_stats}
    )
    stored_events = daily_table.read_folder(spark).filter(
        partition_filter(daily_table.partition_by, dates)
    )
    stored_offsets = stored_events.select(offset_columns).union(
        quarantine_table.read_folder(spark).select(offset_columns)
    )
    return not stored_offsets.filter(offset >= start_offset).isEmpty()


def _create_stream_writer(
    stream: DataFrame, options: StreamOptions
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True}
        if options.drain
        else {"processingTime": options.interval}
    )
    return stream.writeStream.option("checkpointLocation", options.checkpoint).trigger(
        **trigger
    )


def _checkpoint_mismatch_error(table: str, options: StreamOptions) -> ValueError:
    return ValueError(
        f"table {table} was filled under another checkpoint than {options.checkpoint}; "
        "resume with that checkpoint or choose a new table"
    )
