"""Streaming jobs that load app installs and segment traffic by install history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    stack,
    unix_micros,
    when,
)

from tallyhouse.functions.keys import install_key
from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import (
    DAY,
    epoch_hour,
    to_micros,
    millis_to_micros,
    epoch_period,
)
from tallyhouse.operators.skew import SALT_COLUMN
from tallyhouse.reports.traffic import with_hour_label
from tallyhouse.schemas import require_columns
from tallyhouse.session import overridden, get_shuffle_partitions
from tallyhouse.sinks import catalog
from tallyhouse.sinks.buffered import BufferedTable
from tallyhouse.sinks.keyed import DEFAULT_BUCKETS, KeyedTable, hash_layout
from tallyhouse.streaming.distinct import start_traffic_totals
from tallyhouse.streaming.runtime import StreamJob, StreamOptions, start_upserts
from tallyhouse.streaming.traffic import hourly_table

# Number of salt values used to spread a single visitor's lookups across tasks.
LOOKUP_SALTS = 8

# Allow a join on user and period to reuse partitioning by user alone.
_COPARTITION_CONFIG = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def live_install_table(name: str, num_buckets: int = DEFAULT_BUCKETS) -> BufferedTable:
    """Return the output table of :func:`start_install_load`."""
    schema = "unique_id STRING, first_install_time BIGINT, last_seq BIGINT"
    order_by = "last_seq, first_install_time"
    return BufferedTable(
        name, schema, ("unique_id",), hash_layout("unique_id", num_buckets), order_by
    )


def start_install_load(
    installs: DataFrame,
    table: str,
    options: StreamOptions,
    num_buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Upsert install times by row key from a stream whose rows may arrive out of order.

    The stored ``last_seq`` prevents a late row from overwriting a newer one, so the query is
    stateless.
    """
    updates = installs.select(install_key(), "first_install_time", "seq")
    target = live_install_table(table, num_buckets).create(installs.sparkSession)
    return start_upserts(updates, target, options)


def audience_table(name: str) -> KeyedTable:
    """Return the output table of :func:`start_audience_traffic`."""
    return hourly_table(
        name, "dt STRING, audience STRING, pv BIGINT, uv BIGINT", "audience"
    )


def start_audience_traffic(
    events: DataFrame,
    installs: DataFrame,
    table: str,
    options: StreamOptions,
    recency: timedelta = DAY,
    spread: int = LOOKUP_SALTS,
) -> StreamJob:
    """Segment streaming hourly traffic by audience, using a snapshot of installs at job start.

    The ``audience`` is ``anonymous``, ``no_installs``, ``recent_install`` (an install within
    ``recency`` before the event) or ``other_install``.
    """
    spark = events.sparkSession
    target = audience_table(table).create(spark)
    enriched = with_audience(events, installs, f"{table}_spans", recency, spread)
    with overridden(spark, _COPARTITION_CONFIG):
        return start_traffic_totals(
            enriched,
            ["hour", "audience"],
            lambda batch: target.upsert(with_hour_label(batch.rows)),
            options,
        )


def with_audience(
    events: DataFrame,
    installs: DataFrame,
    spans_table: str,
    recency: timedelta,
    spread: int,
) -> DataFrame:
    """Return each event's ``user_id``, ``hour`` and ``audience``.

    The lookup data is bucketed in ``spans_table``, so each batch shuffles its events once and
    never shuffles the installs. Hot keys are not known in advance, so every user's spans are
    replicated across ``spread`` salt values and their events are salted to match. Anonymous events
    need no lookup and are distributed across all tasks.
    """
    join_keys = ["user_id", SALT_COLUMN]
    salt_values = explode(sequence(lit(0), lit(spread - 1)))
    spans = _build_recency_spans(installs, recency).withColumn(SALT_COLUMN, salt_values)
    spans = _write_bucketed_spans(spans, spans_table, join_keys)
    users = spans.filter(col("period").isNull()).select(
        *join_keys, lit(True).alias("installs")
    )

    event_hash = F.hash(spark_partition_id(), "ts")
    salt = when(col("user_id").isNull(), event_hash).otherwise(pmod(event_hash, spread))
    joined = (
        events.select("user_id", "ts", salt.alias(SALT_COLUMN))
        .join(users, join_keys, "left")
        .withColumn("period", epoch_period("ts", recency))
        .join(spans, [*join_keys, "period"], "left")
    )
    event_micros = unix_micros("ts")
    is_recent = (col("first_within") <= event_micros) | (
        col("last_before") >= event_micros - to_micros(recency)
    )
    audience = (
        when(col("user_id").isNull(), "anonymous")
        .when(col("installs").isNull(), "no_installs")
        .when(is_recent, "recent_install")
        .otherwise("other_install")
    )
    return joined.select(
        "user_id", epoch_hour("ts").alias("hour"), audience.alias("audience")
    )


def _write_bucketed_spans(spans: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Write spans bucketed by ``keys``. Overwrite an existing table only if it has span columns."""
    spark = spans.sparkSession
    quoted_name = catalog.quoted(table)
    if spark.catalog.tableExists(quoted_name):
        require_columns(
            spark.table(quoted_name),
            "period BIGINT, first_within BIGINT, last_before BIGINT",
        )
    catalog.rebuild_bucketed(spans, table, keys, get_shuffle_partitions(spark))
    return catalog.read_current_table(spark, table)


def _build_recency_spans(installs: DataFrame, recency: timedelta) -> DataFrame:
    """Build an install lookup with one row per user and period of length ``recency``.

    An event has a recent install if and only if it is at or after the first install of its own
    period, or within ``recency`` of the last install of the previous period. Each user also has
    one row with a null period.
    """
    install_micros = millis_to_micros("first_install_time")
    period = floor_div(install_micros, to_micros(recency))
    null = lit(None).cast("bigint")
    span_rows = stack(
        lit(3), period, install_micros, null, period + 1, null, install_micros, null
    )
    return (
        installs.filter(col("user_id").isNotNull())
        .select("user_id", span_rows.alias("period", "within", "before"))
        .groupBy("user_id", "period")
        .agg(
            F.min("within").alias("first_within"), F.max("before").alias("last_before")
        )
    )
