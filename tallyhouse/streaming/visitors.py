"""Streaming jobs that maintain per-visitor tables: profiles, sessions and carts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    md5,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.functions.times import (
    DAY,
    HOUR,
    to_micros,
    epoch_period,
    shift_timestamp,
    utc_date,
)
from tallyhouse.operators.ordered import as_of_join
from tallyhouse.scratch import cached
from tallyhouse.sinks.buffered import BATCH_NO_COLUMN, BufferedTable
from tallyhouse.sinks.keyed import (
    DEFAULT_BUCKETS,
    PARTITION_COLUMN,
    Layout,
    day_layout,
    hash_layout,
)
from tallyhouse.streaming.runtime import (
    Batch,
    StreamJob,
    StreamOptions,
    require_table_ownership,
    start_upserts,
)

SESSION_GAP = timedelta(minutes=30)

_USER_ITEM_KEY = ("user_id", "item_id")

# Partition for the rare sessions that last longer than a day.
_LONG_SESSIONS_PARTITION = "long"


def profile_table(name: str, buckets: int = DEFAULT_BUCKETS) -> BufferedTable:
    """Return the table maintained by :func:`start_user_profiles`."""
    schema = (
        "user_id STRING, row_key STRING, pv BIGINT, purchases BIGINT, "
        "first_ts TIMESTAMP, last_ts TIMESTAMP, last_item_id STRING"
    )
    return BufferedTable(name, schema, ("row_key",), hash_layout("row_key", buckets))


def start_user_profiles(
    events: DataFrame,
    table: str,
    options: StreamOptions,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamJob:
    """Upsert each identified user's totals and latest item, keyed by the MD5 of the user ID."""
    profiles = (
        events.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("pv"),
            _count_purchases(),
            F.min("ts").alias("first_ts"),
            F.max(struct("ts", "item_id")).alias("last"),
        )
        .select("user_id", md5("user_id"), "pv", "purchases", "first_ts", "last.*")
    )
    target = profile_table(table, buckets).create(events.sparkSession)
    return start_upserts(profiles, target, options)


def _count_purchases() -> Column:
    return count_if(col("behavior") == "buy").alias("purchases")


def session_table(name: str) -> BufferedTable:
    """Return the table maintained by :func:`start_sessions`, which includes open sessions.

    It is partitioned by session end date, with a separate partition for sessions longer than a
    day. An event therefore only affects that partition and nearby dates, however late it arrives.
    A row with null metrics is a tombstone for a superseded session.
    """
    schema = (
        "user_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, "
        "pv BIGINT, purchases BIGINT"
    )
    is_long = (
        f"unix_micros(session_end) - unix_micros(session_start) > {to_micros(DAY)}"
    )
    layout = Layout(
        f"if({is_long}, '{_LONG_SESSIONS_PARTITION}', string({day_layout('session_end').sql}))"
    )
    keys = ("user_id", "session_start", "session_end")
    return BufferedTable(
        name, schema, keys, layout, f"{BATCH_NO_COLUMN}, pv", present="pv IS NOT NULL"
    )


def start_sessions(
    events: DataFrame, table: str, options: StreamOptions, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Sessionize each identified user's events, splitting on inactivity longer than ``gap``.

    The table holds the job's state, so arbitrarily late events can extend or merge adjacent
    sessions. Spark's session windows would require a watermark, which drops late events.
    """
    target = _create_state_table(events.sparkSession, session_table(table), options)
    user_events = events.filter(col("user_id").isNotNull()).select(
        "user_id", "behavior", "ts"
    )
    return start_upserts(
        user_events, target, options, lambda batch: _upsert_sessions(batch, target, gap)
    )


def _create_state_table(
    spark: SparkSession, table: BufferedTable, options: StreamOptions
) -> BufferedTable:
    """Create a job's state table, raising if it already has data but the checkpoint is new."""
    for name in (table.create(spark).settled.name, table.recent):
        require_table_ownership(spark, name, options)
    return table


def _upsert_sessions(batch: Batch, target: BufferedTable, gap: timedelta) -> None:
    partial_sessions = _build_partial_sessions(batch.rows, gap)
    if batch.number == 0:
        target.upsert(_merge_intervals(partial_sessions, gap), batch.number)
        return
    with cached(partial_sessions), cached(
        _read_candidate_sessions(partial_sessions, target, gap)
    ) as stored_sessions:
        merged_sessions = _merge_intervals(
            stored_sessions.unionByName(partial_sessions), gap
        )
        tombstones = stored_sessions.select(*target.keys)
        target.upsert(
            merged_sessions.unionByName(tombstones, allowMissingColumns=True),
            batch.number,
        )


def _build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's events into tumbling windows of length ``gap``.

    Events in the same window always belong to the same session. The row count per user is then
    bounded by the time range, regardless of event volume.
    """
    return (
        events.groupBy("user_id", epoch_period("ts", gap).alias("period"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("*").alias("pv"),
            _count_purchases(),
        )
        .drop("period")
    )


def _read_candidate_sessions(
    partial_sessions: DataFrame, target: BufferedTable, gap: timedelta
) -> DataFrame:
    """Read the stored sessions within ``gap`` of a partial session.

    The result may also include other sessions that fall between a user's partial sessions.
    """
    user_bounds = partial_sessions.groupBy("user_id").agg(
        shift_timestamp(F.min("session_start"), -gap).alias("since"),
        shift_timestamp(F.max("session_end"), gap).alias("until"),
    )
    end_bounds = shift_timestamp(col("session_start"), -gap), shift_timestamp(
        col("session_end"), gap + DAY
    )
    partitions = [
        *_collect_covered_dates(partial_sessions, *end_bounds),
        _LONG_SESSIONS_PARTITION,
    ]
    versions = target.versions(
        partial_sessions.sparkSession, col(PARTITION_COLUMN).isin(partitions)
    )
    stored_sessions = target.current(versions.join(user_bounds, "user_id", "left_semi"))
    overlaps_bounds = (col("session_end") >= col("since")) & (
        col("session_start") <= col("until")
    )
    return (
        stored_sessions.join(user_bounds, "user_id")
        .filter(overlaps_bounds)
        .select(*stored_sessions.columns)
    )


def _collect_covered_dates(
    df: DataFrame, start_ts: Column, end_ts: Column
) -> list[str]:
    """Collect the distinct UTC dates covered by the rows' time ranges."""
    dates = df.select(
        explode(sequence(utc_date(start_ts), utc_date(end_ts)))
    ).distinct()
    return [str(date) for (date,) in dates.collect()]


def _merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > shift_timestamp(prev_max_end, gap)
    return (
        intervals.withColumn("opens", is_new_session)
        .withColumn("session_no", count_if("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("pv").alias("pv"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session_no")
    )


def cart_event_table(name: str) -> BufferedTable:
    """Return the date-partitioned table maintained by :func:`start_cart_matching`.

    It holds deduplicated cart and purchase events. Each cart row stores the timestamp of the
    earliest purchase matched so far.
    """
    schema = "user_id STRING, item_id STRING, behavior STRING, ts TIMESTAMP, buy_ts TIMESTAMP"
    keys = (*_USER_ITEM_KEY, "behavior", "ts")
    return BufferedTable(
        name, schema, keys, day_layout("ts"), order="-unix_micros(buy_ts)"
    )


def read_carts(spark: SparkSession, table: str) -> DataFrame:
    """Read all carts processed by :func:`start_cart_matching`; ``buy_ts`` is null if abandoned."""
    carts = cart_event_table(table).read(spark).filter(col("behavior") == "cart")
    return carts.select(*_USER_ITEM_KEY, col("ts").alias("cart_ts"), "buy_ts")


def start_cart_matching(
    events: DataFrame, table: str, options: StreamOptions, patience: timedelta = HOUR
) -> StreamJob:
    """Match each cart event to the user's first purchase of that item within ``patience``.

    Events may arrive out of order and arbitrarily late. A stream-stream join would require a
    watermark to emit abandoned carts and would pair every cart with every nearby purchase.
    """
    target = _create_state_table(events.sparkSession, cart_event_table(table), options)

    def upsert_matches(batch: Batch) -> None:
        with cached(batch.rows) as new_events:
            candidate_events = new_events
            if batch.number > 0:
                candidate_events = new_events.union(
                    _read_candidate_events(new_events, target, patience)
                )
            with cached(candidate_events):
                purchases = new_events.filter(col("behavior") == "buy").select(
                    "*", lit(None)
                )
                target.upsert(
                    _match_carts_to_purchases(candidate_events, patience).union(
                        purchases
                    ),
                    batch.number,
                )

    stream = (
        events.filter(col("behavior").isin("cart", "buy")).select(*target.keys).dropna()
    )
    return start_upserts(stream, target, options, upsert_matches)


def _read_candidate_events(
    new_events: DataFrame, target: BufferedTable, patience: timedelta
) -> DataFrame:
    """Read stored events with a new event's user and item, in the same or an adjacent time bucket."""
    dates = _collect_covered_dates(
        new_events,
        *(shift_timestamp(col("ts"), delta) for delta in (-patience, patience)),
    )
    stored_events = target.versions(
        new_events.sparkSession, col(PARTITION_COLUMN).isin(dates)
    )
    period = epoch_period("ts", patience)
    join_keys = new_events.select(
        *_USER_ITEM_KEY, explode(sequence(period - 1, period + 1)).alias("period")
    )
    candidate_events = stored_events.withColumn("period", period).join(
        join_keys.distinct(), join_keys.columns, "left_semi"
    )
    return candidate_events.select(*target.keys)


def _match_carts_to_purchases(
    candidate_events: DataFrame, patience: timedelta
) -> DataFrame:
    def select_event_times(behavior: str) -> DataFrame:
        filtered_events = candidate_events.filter(col("behavior") == behavior)
        return filtered_events.select(*_USER_ITEM_KEY, unix_micros("ts").alias("time"))

    carts = as_of_join(
        select_event_times("cart"),
        select_event_times("buy"),
        _USER_ITEM_KEY,
        "time",
        to_micros(patience),
        forward=True,
    )
    return carts.select(
        *_USER_ITEM_KEY,
        lit("cart"),
        timestamp_micros("time"),
        timestamp_micros("match.time"),
    )
