"""Exact distinct counts and deduplication for streams with arbitrarily late data.

Streams do not support ``COUNT(DISTINCT)``, and ``dropDuplicates`` shuffles every row, sending all
rows of a hot key to one task. This module uses an aggregation instead, which combines rows before
the shuffle. It tracks the first and last batch in which each value occurred; a value is new if and
only if the two match. A batch is identified by its ``current_timestamp()``, which is checkpointed
and reused on replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    inline,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.streaming.runtime import Batch, StreamJob, StreamOptions, start_batches

# Spark rejects chained aggregations by default, because a watermark could drop updated rows between
# them and a plain sum would double-count them. Neither applies here: these streams have no
# watermark, and the second aggregation takes a maximum and counts flags that are true only once.
CHAINED_AGGREGATION_CONFIG = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode."""
    timestamped = df.withColumn("_batch", current_timestamp())
    return (
        timestamped.groupBy(*df.columns)
        .agg(_is_new().alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def running_traffic(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys``, ``pv`` and exact ``uv`` of each group updated by a batch.

    The metrics are running totals rather than increments, so rewriting them is idempotent. State
    is one small row per group and visitor, distributed evenly across the cluster. Requires update
    mode and the settings in :data:`CHAINED_AGGREGATION_CONFIG`.
    """
    counts = _group_by_visitor_and_total(events, keys).agg(
        count("*").alias("rows"), _is_new().alias("is_new")
    )
    return _totals(counts, keys)


def running_sliding_traffic(events: DataFrame, window_size: int) -> DataFrame:
    """Like :func:`running_traffic`, for windows of ``window_size`` consecutive ``step`` values.

    A ``window`` is identified by its first step. Windows that start in the same block of
    ``window_size`` steps share one state row per visitor, so an event updates at most two such
    rows instead of one per window.
    """
    step, block = col("step"), col("block")
    blocks = sequence(
        floor_div(step - window_size + 1, window_size), floor_div(step, window_size)
    )

    def aggregate_window(window_start: Column) -> Column:
        in_window = step.between(window_start, window_start + window_size - 1)
        # Compare batch timestamps only for equality, since the clock can move back on restart.
        batch_ts = when(in_window, col("_batch"))
        now = current_timestamp()
        return struct(
            window_start.alias("window"),
            count_if(in_window).alias("rows"),
            ((F.min(batch_ts) == now) & (F.max(batch_ts) == now)).alias("is_new"),
        )

    windows = array(
        *(
            aggregate_window(block * window_size + offset)
            for offset in range(window_size)
        )
    )
    counts = (
        _group_by_visitor_and_total(
            events.withColumn("block", explode(blocks)), ["block"]
        )
        .agg(windows.alias("windows"))
        .select("user_id", inline("windows"))
    )
    return _totals(counts.filter(col("rows") > 0), ["window"])


def start_traffic_totals(
    events: DataFrame,
    keys: Sequence[str],
    process_batch: Callable[[Batch], object],
    options: StreamOptions,
) -> StreamJob:
    """Start a query that calls ``process_batch`` on each batch of :func:`running_traffic`."""
    return start_batches(
        running_traffic(events, keys),
        process_batch,
        options,
        CHAINED_AGGREGATION_CONFIG,
    )


def _group_by_visitor_and_total(events: DataFrame, keys: Sequence[str]) -> GroupedData:
    timestamped = events.withColumn("_batch", current_timestamp())
    return timestamped.groupingSets([[*keys, "user_id"], [*keys]], *keys, "user_id")


def _totals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The subtotal row (null user_id) holds the group's row count, so it is always the maximum.
    return counts.groupBy(*keys).agg(
        F.max("rows").alias("pv"),
        count(when(col("is_new"), col("user_id"))).alias("uv"),
    )


def _is_new() -> Column:
    return F.min("_batch") == F.max("_batch")
