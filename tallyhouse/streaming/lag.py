"""Hourly traffic job that also logs its consumer lag."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    count,
    current_timestamp,
    lit,
    map_keys,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import epoch_hour
from tallyhouse.reports.traffic import with_hour_label
from tallyhouse.schemas import create_literal_df
from tallyhouse.scratch import cached
from tallyhouse.sinks.append import AppendTable
from tallyhouse.sources.topic import Topic
from tallyhouse.streaming.distinct import CHAINED_AGGREGATION_CONFIG, running_traffic
from tallyhouse.streaming.runtime import (
    Batch,
    EventFeed,
    CheckpointedState,
    StreamJob,
    StreamOptions,
    require_table_ownership,
    start_batches,
)
from tallyhouse.streaming.traffic import TrafficSink


def lag_table(name: str) -> AppendTable:
    """Return the lag table of :func:`serve_traffic_with_lag`: one row per batch and partition."""
    schema = (
        "batch_no BIGINT, partition_id BIGINT, next_offset BIGINT, end_offset BIGINT, "
        "pending_messages BIGINT, served_up_to TIMESTAMP, lag_ms BIGINT, stale_hours BIGINT, "
        "oldest_stale_dt STRING, recorded_at TIMESTAMP, segment BIGINT"
    )
    return AppendTable(name, schema, ("segment",), ("batch_no", "partition_id"))


def serve_traffic_with_lag(
    spark: SparkSession,
    feed: EventFeed,
    sink: TrafficSink,
    table: str,
    options: StreamOptions,
) -> StreamJob:
    """Upsert hourly traffic into ``sink`` and log consumer lag after each batch.

    For each topic partition, ``table`` records the unread offset range and its message count, the
    latest processed record timestamp, how far that trails the latest in the topic (``lag_ms``),
    and the hours that the unread messages will update.

    Unread messages are never fetched from a broker: end offsets come from the query's last
    progress, and ``lag_ms`` and the stale hours are null while messages are pending. An archive
    reports no offsets, so the partition, offset and timestamp of its new rows are scanned once.
    """
    sink.create(spark)
    lag_log = lag_table(table).create(spark)

    def start_query(messages: DataFrame, query_options: StreamOptions) -> StreamJob:
        require_table_ownership(spark, table, query_options)
        state = CheckpointedState(query_options.checkpoint)
        events = feed.decode(messages).withColumn("hour", epoch_hour("ts"))
        totals = running_traffic(events, ["hour"])
        offset_stats = _aggregate_offset_stats(messages, "partition_id")
        queries: list[StreamingQuery] = []

        def process_batch(batch: Batch) -> None:
            lags = defaultdict(_PartitionLag)
            lags.update(
                (partition, _PartitionLag(**lag))
                for partition, lag in state.before(batch, [])
            )
            with cached(batch.rows) as batch_df:
                is_total = col("partition_id").isNull()
                sink.upsert(
                    with_hour_label(batch_df.filter(is_total).select(*totals.columns))
                )
                for partition, *stats in (
                    batch_df.filter(~is_total).select(*offset_stats.columns).collect()
                ):
                    if feed.start_time and not lags[partition].messages_read:
                        # Reset the counts, which include messages skipped because of start_time.
                        lags[partition] = _PartitionLag()
                    lags[partition].advance(*stats)
            _update_backlog(batch.spark, feed.topic, lags, _get_last_progress(queries))
            lag_log.append(_build_lag_df(batch, lags), batch.replay)
            state.leave(
                batch, [(partition, asdict(lag)) for partition, lag in lags.items()]
            )

        # Compute both in one query so the offsets correspond exactly to the written totals.
        combined = totals.unionByName(offset_stats, allowMissingColumns=True)
        job = start_batches(
            combined, process_batch, query_options, CHAINED_AGGREGATION_CONFIG
        )
        queries.extend(job.queries)
        return job

    return feed.start_on_messages(spark, options, start_query)


@dataclass
class _PartitionLag:
    """Read progress and known backlog for one topic partition.

    ``unseen`` counts the offsets beyond ``end_offset`` whose messages have not been inspected. It
    is None in the first batch of a run, before the broker has reported its end offsets.
    """

    next_offset: int | None = None
    messages_read: int = 0
    served_ms: int | None = None
    end_offset: int | None = None
    messages_known: int = 0
    newest_ms: int | None = None
    stale_until_offset: dict[str, int] = field(default_factory=dict)
    unseen: int | None = 0

    def advance(self, next_offset: int, message_count: int, newest_ms: int) -> None:
        """Update read progress from the job's running totals for this partition."""
        self.next_offset, self.messages_read, self.served_ms = (
            next_offset,
            message_count,
            newest_ms,
        )
        self.messages_known = max(self.messages_known, message_count)
        self._reach(next_offset, newest_ms)
        stale_hours = self.stale_until_offset.items()
        self.stale_until_offset = {
            dt: end for dt, end in stale_hours if end > next_offset
        }

    def add_unread(
        self, dt: str, end_offset: int, message_count: int, newest_ms: int
    ) -> None:
        """Add newly discovered messages for hour ``dt`` to the backlog."""
        self.messages_known += message_count
        self._reach(end_offset, newest_ms)
        self.stale_until_offset[dt] = end_offset

    def _reach(self, end_offset: int, newest_ms: int) -> None:
        if self.end_offset is not None:
            end_offset = max(end_offset, self.end_offset)
            newest_ms = max(newest_ms, self.newest_ms)
        self.end_offset, self.newest_ms = end_offset, newest_ms


def _aggregate_offset_stats(messages: DataFrame, *keys: str) -> DataFrame:
    return messages.groupBy(*keys).agg(
        (F.max("msg_offset") + 1).alias("end_offset"),
        count("*").alias("messages"),
        F.max(unix_millis("ts")).alias("newest_ms"),
    )


def _get_last_progress(queries: list[StreamingQuery]) -> dict | None:
    progress = queries[0].lastProgress if queries else None
    return json.loads(progress.json) if progress else None


def _update_backlog(
    spark: SparkSession,
    topic: Topic,
    lags: dict[int, _PartitionLag],
    progress: dict | None,
) -> None:
    """Update ``lags`` with the backlog beyond each partition's known end offset."""
    end_offsets = topic.end_offsets(progress)
    if end_offsets is not None:
        for lag in lags.values():
            lag.unseen = None
        for partition, end in end_offsets.items():
            lags[partition].unseen = max(end - (lags[partition].end_offset or 0), 0)
        return
    new_messages = topic.read(
        spark, {partition: lag.end_offset for partition, lag in lags.items()}
    )
    hourly_stats = _aggregate_offset_stats(
        new_messages.withColumn("hour", epoch_hour("ts")), "hour", "partition_id"
    )
    for dt, partition, *stats in with_hour_label(hourly_stats).collect():
        lags[partition].add_unread(dt, *stats)


def _build_lag_df(batch: Batch, lags: dict[int, _PartitionLag]) -> DataFrame:
    schema = (
        "partition_id BIGINT, next_offset BIGINT, messages_read BIGINT, served_ms BIGINT, "
        "end_offset BIGINT, messages_known BIGINT, newest_ms BIGINT, "
        "stale_until_offset MAP<STRING, BIGINT>, unseen BIGINT"
    )
    records = [
        {"partition_id": partition, **asdict(lag)} for partition, lag in lags.items()
    ]
    unseen = col("unseen")
    stale_hours = when(unseen == 0, map_keys("stale_until_offset"))
    return create_literal_df(batch.spark, records, schema).select(
        lit(batch.number),
        "partition_id",
        "next_offset",
        zeroifnull("end_offset") + unseen,
        col("messages_known") - col("messages_read") + unseen,
        timestamp_millis("served_ms"),
        when(unseen == 0, col("newest_ms") - col("served_ms")),
        array_size(stale_hours),
        array_min(stale_hours),
        current_timestamp(),
        lit(batch.segment),
    )
