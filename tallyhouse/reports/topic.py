"""Topic health reports: offset gaps, late messages, retries, undeclared fields and delivery.

A topic has a few very large partitions, so these reports never sort a partition in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    length,
    lit,
    posexplode,
    sha2,
    shiftrightunsigned,
    unix_micros,
    when,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import (
    epoch_hour,
    hour_partition,
    to_micros,
    partition_time,
)
from tallyhouse.operators.decode import EVENT_FIELDS, extract_event_field_names
from tallyhouse.operators.ordered import with_running_aggregate
from tallyhouse.reports.traffic import with_hour_label
from tallyhouse.scratch import materialize

OFFSETS_PER_SLICE = 1 << 16


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report message count, payload bytes, time range and missing offsets per partition."""
    offset = col("msg_offset")
    # Encode offsets as a bitmap of 64-bit words. Words overlap by one offset, so each pair of
    # consecutive offsets maps to adjacent bits in exactly one word.
    word_id = floor_div(offset, 63)
    word_ids = when(offset % 63 == 0, array(word_id, word_id - 1)).otherwise(
        array(word_id)
    )
    is_primary_copy = col("copy") == 0
    bitmap = bit_or(expr("shiftleft(1L, int(msg_offset - word * 63))"))
    word_stats = (
        messages.select("partition_id", offset, "ts", length("payload").alias("bytes"))
        .select("*", posexplode(word_ids).alias("copy", "word"))
        .groupBy("partition_id", "word")
        .agg(
            count_if(is_primary_copy).alias("messages"),
            F.sum(when(is_primary_copy, col("bytes"))).alias("bytes"),
            bit_count(bitmap.bitwiseAND(shiftrightunsigned(bitmap, 1))).alias(
                "adjacent"
            ),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    count = F.sum("messages")
    min_offset = F.min("first_offset")
    max_offset = F.max("last_offset")
    return word_stats.groupBy("partition_id").agg(
        count.alias("messages"),
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        (max_offset - min_offset + 1 - count).alias("missing_offsets"),
        (count - 1 - F.sum("adjacent")).alias("gaps"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        coalesce(F.sum("bytes"), lit(0)).alias("payload_bytes"),
    )


def message_lateness(messages: DataFrame) -> DataFrame:
    """Report hourly counts and lateness of messages that arrive out of order in their partition."""
    offsets = messages.select("partition_id", "msg_offset", "ts")
    slice_id = floor_div(col("msg_offset"), OFFSETS_PER_SLICE)
    ts_micros = unix_micros("ts")
    lateness_micros = greatest(col("newest_before") - ts_micros, lit(0))
    lateness_ms = col("lateness_ms")
    hourly_stats = (
        with_running_aggregate(
            offsets,
            ["partition_id"],
            ["msg_offset"],
            slice_id,
            "newest_before",
            ts_micros,
        )
        .withColumn("lateness_ms", floor_div(lateness_micros, 1000))
        .groupBy(epoch_hour("ts").alias("hour"))
        .agg(
            F.count("*").alias("messages"),
            count_if(lateness_ms > 0).alias("late"),
            count_if(lateness_ms > 60_000).alias("over_minute"),
            count_if(lateness_ms > 3_600_000).alias("over_hour"),
            F.max(lateness_ms).alias("max_lateness_ms"),
        )
    )
    return with_hour_label(hourly_stats)


def producer_retries(messages: DataFrame) -> DataFrame:
    """Count duplicate messages (same partition, record timestamp and payload) per hour.

    Retries inflate page views. ``max_offset_distance`` is the largest offset difference between a
    retry and its original, which indicates the deduplication window required.
    """
    hourly_stats = (
        messages.groupBy("partition_id", "ts", sha2("payload", 256))
        .agg(
            F.count("*").alias("copies"),
            (F.max("msg_offset") - F.min("msg_offset")).alias("distance"),
        )
        .groupBy(epoch_hour("ts").alias("hour"))
        .agg(
            F.sum("copies").alias("messages"),
            F.sum(col("copies") - 1).alias("retries"),
            F.max("distance").alias("max_offset_distance"),
        )
    )
    return with_hour_label(hourly_stats)


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Report each top-level payload field's event count, time range and ``declared`` flag.

    Decoding ignores undeclared fields, so schema drift such as a renamed field only shows up here.
    """
    return (
        extract_event_field_names(messages)
        .groupBy("field")
        .agg(
            col("field").isin(*EVENT_FIELDS).alias("declared"),
            F.count("*").alias("events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def delivery_audit(
    messages: DataFrame, landed: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Audit exactly-once delivery per partition across the landing and quarantine tables.

    ``missing`` counts messages in neither table, ``doubled`` counts messages stored more than once,
    and ``unknown`` counts stored offsets that are not in the topic.
    """
    sources = {"messages": messages, "landed": landed, "quarantined": quarantined}
    topic_offsets, landed_offsets, quarantined_offsets = (
        df.select("partition_id", "msg_offset", lit(name).alias("side"))
        for name, df in sources.items()
    )
    stored_count = col("landed") + col("quarantined")
    return (
        topic_offsets.union(landed_offsets)
        .union(quarantined_offsets)
        .groupBy("partition_id", "msg_offset")
        .agg(*(count_if(col("side") == name).alias(name) for name in sources))
        .groupBy("partition_id")
        .agg(
            *(F.sum(name).alias(name) for name in sources),
            count_if(stored_count == 0).alias("missing"),
            count_if(stored_count > 1).alias("doubled"),
            count_if(col("messages") == 0).alias("unknown"),
        )
    )


def partition_readiness(
    events: DataFrame, delays: Mapping[str, timedelta]
) -> DataFrame:
    """Return each hourly partition with one boolean readiness column per named commit delay.

    A partition is ready once the ``watermark`` (the maximum event time) is strictly later than the
    start of its hour plus the delay.
    """
    hourly_stats = events.groupBy(epoch_hour("ts").alias("hour")).agg(
        F.count("*").alias("event_count"), F.max("ts").alias("newest")
    )
    hourly_stats = materialize(hourly_stats, "hours")
    elapsed_micros = unix_micros("watermark") - unix_micros("partition_time")
    return (
        hourly_stats.withColumns(hour_partition(col("hour")))
        .select(
            "dt",
            "hr",
            "event_count",
            partition_time().alias("partition_time"),
            hourly_stats.agg(F.max("newest")).scalar().alias("watermark"),
        )
        .withColumns(
            {name: elapsed_micros > to_micros(delay) for name, delay in delays.items()}
        )
    )
