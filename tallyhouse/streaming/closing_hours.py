"""Hourly traffic aggregation with per-partition watermarks to keep visitor state bounded.

Each topic partition closes an hourly window independently, once one of its events is past the end
of the window by the allowed lateness. Offset order alone then determines whether an event is late.
Spark's built-in watermark is unsuitable: it is shared by all partitions and advances between
batches, so the events it drops depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    stack,
    when,
)

from tallyhouse import schemas
from tallyhouse.functions.numbers import lookup
from tallyhouse.functions.times import epoch_hour, shift_timestamp, utc_date
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.reports.traffic import with_hour_label
from tallyhouse.scratch import cached
from tallyhouse.sinks import catalog
from tallyhouse.sinks.append import AppendTable
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.streaming.landing import daily_event_table
from tallyhouse.streaming.runtime import (
    Batch,
    EventFeed,
    CheckpointedState,
    StreamJob,
    StreamOptions,
    require_table_ownership,
    start_batches,
)
from tallyhouse.streaming.traffic import hourly_table

ALLOWED_LATENESS = timedelta(minutes=10)

_METRIC_COLUMNS = ("pv", "uv", "late_events")


@dataclass(frozen=True)
class WatermarkedTrafficJob:
    """Writes hourly totals to ``table``, with ``_late`` and ``_visitors`` side tables."""

    table: str
    lateness: timedelta = ALLOWED_LATENESS

    @property
    def late_events(self) -> AppendTable:
        """Table of events that arrived after their partition had closed their hour."""
        return daily_event_table(f"{self.table}_late")

    @property
    def open_visitors(self) -> AppendTable:
        """Table of visitor state for hours that are still open in at least one partition."""
        schema = "user_id STRING, batch_no BIGINT, hour BIGINT"
        return AppendTable(
            f"{self.table}_visitors", schema, ("hour",), ("hour", "user_id")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return on-time ``pv`` and ``uv`` and the ``late_events`` count for each hour ``dt``."""
        return self._totals.read(spark).drop("batch_no")

    def start(
        self, spark: SparkSession, feed: EventFeed, options: StreamOptions
    ) -> StreamJob:
        """Start the job. Each partition's messages must arrive in offset order.

        The topic must declare its partitions, since a partition with no events yet keeps all
        hours open. An event from an undeclared partition fails the job.
        """
        partitions = feed.topic.partitions(spark)

        def start_query(events: DataFrame, query_options: StreamOptions) -> StreamJob:
            for table in (self._totals, self.late_events, self.open_visitors):
                require_table_ownership(spark, table.create(spark).name, query_options)
            state = CheckpointedState(query_options.checkpoint)
            return start_batches(
                events,
                lambda batch: self._step(batch, state, partitions),
                query_options,
            )

        return feed.start(spark, options, start_query)

    @property
    def _totals(self) -> KeyedTable:
        return hourly_table(
            self.table, f"{schemas.TRAFFIC}, late_events BIGINT, batch_no BIGINT"
        )

    def _step(
        self, batch: Batch, state: CheckpointedState, partitions: Sequence[int]
    ) -> None:
        """Process a batch. ``state`` tracks each partition's last offset and last closed hour."""
        progress, eviction_hour = state.before(batch, ([], None))
        offsets = {partition: offset for partition, offset, _ in progress}
        watermarks = {partition: hour for partition, _, hour in progress}
        # Eviction is deferred by one batch, in case the batch that closed the hours is replayed.
        self._forget(batch.spark, eviction_hour)
        # Evicted hours also count as closed for partitions first declared on a later run.
        previous_watermark = greatest(
            lookup(col("partition_id"), watermarks), lit(eviction_hour)
        )

        with cached(batch.rows) as events, cached(
            self._closings(events)
        ) as closing_offsets:
            for (
                partition,
                first_offset,
                last_offset,
                hour,
            ) in _collect_partition_progress(closing_offsets):
                if partition not in partitions:
                    raise ValueError(
                        f"partition {partition} is not among the declared ones"
                    )
                if partition in offsets and first_offset <= offsets[partition]:
                    raise ValueError(
                        f"partition {partition} went back to offset {first_offset}"
                    )
                offsets[partition] = last_offset
                watermarks[partition] = max(hour, watermarks.get(partition, hour))
            if watermarks and watermarks.keys() >= set(partitions):
                min_watermark = min(watermarks.values())
                eviction_hour = (
                    min_watermark
                    if eviction_hour is None
                    else max(eviction_hour, min_watermark)
                )

            flagged_events = _flag_late_events(
                events, closing_offsets, previous_watermark
            )
            late_events = flagged_events.filter("too_late").select(
                *events.columns, utc_date("ts")
            )
            self.late_events.append(late_events, batch.replay)
            self._count(batch, flagged_events, eviction_hour)
        state.leave(
            batch, ([(p, offsets[p], watermarks[p]) for p in offsets], eviction_hour)
        )

    def _closings(self, events: DataFrame) -> DataFrame:
        """Return the closing offset ``closed_at``, if any, per partition and ``hour`` in a batch.

        ``first`` and ``last`` are the min and max offsets of the events that close this hour but
        no later one. The window has one row per hour, which avoids sorting individual events.
        """
        closed_hour = epoch_hour(shift_timestamp(col("ts"), -self.lateness)) - 1
        hour_offsets = stack(lit(2), closed_hour, "msg_offset", epoch_hour("ts"))
        hour_desc_window = Window.partitionBy("partition_id").orderBy(desc("hour"))
        return (
            events.select("partition_id", hour_offsets.alias("hour", "offset"))
            .groupBy("partition_id", "hour")
            .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .withColumn("closed_at", F.min("first").over(hour_desc_window))
        )

    def _count(
        self, batch: Batch, flagged_events: DataFrame, eviction_hour: int | None
    ) -> None:
        """Add the batch to the totals and store its new visitors for hours that remain open."""
        visits = flagged_events.groupBy("hour", "user_id").agg(
            count_if(~col("too_late")).alias("pv"),
            count_if("too_late").alias("late_events"),
        )
        seen_visitors = self.open_visitors.read(batch.spark).filter(
            col("batch_no") < batch.number
        )
        is_new = col("batch_no").isNull() & col("user_id").isNotNull() & (col("pv") > 0)
        visits = visits.join(seen_visitors, ["hour", "user_id"], "left")
        with cached(visits.withColumn("uv", is_new.cast("int"))) as visits:
            increments = visits.groupBy("hour").agg(
                *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
            )
            batch_no = lit(batch.number).cast("bigint")
            self._totals.merge(
                with_hour_label(increments).withColumn("batch_no", batch_no),
                _apply_increments_idempotently,
            )
            new_visitors = visits.filter(col("uv") == 1).select(
                "user_id", batch_no, "hour"
            )
            if eviction_hour is not None:
                new_visitors = new_visitors.filter(col("hour") > eviction_hour)
            self.open_visitors.append(new_visitors, batch.replay)

    def _forget(self, spark: SparkSession, eviction_hour: int | None) -> None:
        if eviction_hour is not None:
            table = self.open_visitors
            hours = catalog.list_partitions(spark, table.name)
            expired_hours = [hour for hour in hours if int(hour[0]) <= eviction_hour]
            catalog.drop_partitions(
                spark, table.name, table.partition_by, expired_hours
            )


def _collect_partition_progress(closing_offsets: DataFrame) -> list:
    """Collect each topic partition's ID, min and max offsets, and last closed hour."""
    last_closed_hour = F.max(when(col("first").isNotNull(), col("hour")))
    aggregates = (F.min("first"), F.max("last"), last_closed_hour)
    return closing_offsets.groupBy("partition_id").agg(*aggregates).collect()


def _flag_late_events(
    events: DataFrame, closing_offsets: DataFrame, previous_watermark: Column
) -> DataFrame:
    """Add ``hour``, and set ``too_late`` if it was already closed in this or an earlier batch."""
    is_late = (col("msg_offset") > col("closed_at")) | (
        col("hour") <= previous_watermark
    )
    return (
        events.withColumn("hour", epoch_hour("ts"))
        .join(broadcast_if_small(closing_offsets), ["partition_id", "hour"])
        .withColumn("too_late", coalesce(is_late, lit(False)))
    )


def _apply_increments_idempotently(stored: DataFrame, gains: DataFrame) -> DataFrame:
    """Add a batch's increments to the totals, skipping hours that already have its batch number."""
    pending = gains.join(stored, ["dt", "batch_no"], "left_anti")
    sums = (F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    return (
        stored.unionByName(pending)
        .groupBy("dt")
        .agg(*sums, F.max("batch_no").alias("batch_no"))
    )
