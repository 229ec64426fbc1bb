"""Page view and unique visitor reports over the stored event log.

``pv`` counts events of any behavior, including duplicates and null user ids. ``uv`` counts distinct
non-null user ids, compared exactly. Hours and dates are UTC unless a time zone is given.

Each report first aggregates the events to one row per group and visitor. Partial aggregation before
the shuffle means that a hot user id costs no more than any other continuously active visitor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    from_utc_timestamp,
    get,
    greatest,
    lit,
    map_from_entries,
    median,
    pmod,
    posexplode,
    row_number,
    sequence,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import (
    epoch_hour_to_date,
    format_hour,
    epoch_hour,
    utc_date,
    week_start,
)
from tallyhouse.operators.skew import Salting
from tallyhouse.scratch import materialize
from tallyhouse.session import (
    needs_small_task_grouping,
    group_in_small_tasks,
    overridden,
    limit_task_size,
    estimate_task_count,
)

ROBOT_EVENTS_PER_HOUR = 60
ANOMALY_SCORE = 5.0

# Pre-aggregation adds a shuffle, which pays off only if groups average more than two events.
MIN_EVENTS_PER_GROUP = 3

# A task that aggregates before sorting needs more memory, so it is split into smaller tasks.
PREAGGREGATION_TASK_SPLIT = 3

# The distinct key count is estimated by sampling one of this many hash buckets.
ESTIMATE_BUCKETS = 256


def hourly_visits(events: DataFrame) -> DataFrame:
    """Count ``pv`` per epoch ``hour`` and ``user_id``; null user ids share one row per hour."""
    return events.groupBy(_hour(), "user_id").agg(count("*").alias("pv"))


def traffic_aggregates() -> list[Column]:
    """Return the ``pv`` and ``uv`` aggregates for input with one row per group and visitor."""
    return [F.sum("pv").alias("pv"), count("user_id").alias("uv")]


def with_hour_label(totals: DataFrame) -> DataFrame:
    """Replace the leading epoch ``hour`` column with its formatted label ``dt``."""
    return totals.select(_label(), *totals.columns[1:])


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Return ``pv`` and ``uv`` for each hour ``dt`` that has events."""
    return with_hour_label(_aggregate_by_hour(events))


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Aggregate traffic per ``period`` at each ``grain``: hour, day, week (from Monday) and all."""
    hour = F.col("hour")
    day = epoch_hour_to_date(hour)
    grains = {
        "hour": hour,
        "day": unix_date(day),
        "week": unix_date(week_start(day)),
        "all": 0,
    }
    stack_args = [
        arg for grain, index in grains.items() for arg in _grain_literals(grain, index)
    ]
    periods = stack(lit(len(grains)), *stack_args).alias("grain", "number")
    totals = (
        hourly_visits(events)
        .select(periods, "user_id", "pv")
        .groupBy("grain", "number", "user_id")
        .agg(F.sum("pv").alias("pv"))
        .groupBy("grain", "number")
        .agg(*traffic_aggregates())
    )
    period = (
        when(F.col("grain") == "hour", format_hour(F.col("number")))
        .when(F.col("grain") == "all", "all")
        .otherwise(date_from_unix_date(F.col("number").cast("int")).cast("string"))
    )
    return totals.select("grain", period.alias("period"), "pv", "uv")


def traffic_by_category_and_behavior(events: DataFrame) -> DataFrame:
    """Aggregate daily traffic by category and behavior, with subtotals labeled in ``breakdown``.

    Within each subtotal, a visitor is counted only in their first group in sort order. This makes
    ``uv`` additive like ``pv``, so subtotals can be summed from groups instead of from visits.
    """
    # Sorts are fastest when the leading column has high cardinality.
    visitor_keys = ["user_id", "event_date"]
    dims = ["category_id", "behavior"]
    breakdowns = {"both": dims, "category": dims[:1], "behavior": dims[1:], "total": []}

    def deduplicate_user_id(group_cols: list[str]) -> Column:
        rolled_up = [name for name in dims if name not in group_cols]
        if not rolled_up:
            return F.col("user_id")
        rn = row_number().over(
            Window.partitionBy(*visitor_keys, *group_cols).orderBy(*rolled_up)
        )
        return when(rn == 1, F.col("user_id"))

    dated_events = events.withColumn("event_date", utc_date("ts"))
    row_count, visit_count = _count_rows_and_keys(dated_events, [*visitor_keys, *dims])
    uv_columns = {
        f"uv_{name}": deduplicate_user_id(cols) for name, cols in breakdowns.items()
    }
    with limit_task_size(events.sparkSession, row_count):
        groups = (
            _aggregate_visits_by_visitor(
                dated_events, visitor_keys, dims, row_count, visit_count
            )
            .withColumns(uv_columns)
            .groupBy("event_date", *dims)
            .agg(
                F.sum("pv").alias("pv"),
                *(count(name).alias(name) for name in uv_columns),
            )
        )
        groups = materialize(groups, "traffic-groups")

    # The grouping id sets one bit per rolled-up column, so it can index into the breakdowns.
    grouping_id = F.grouping_id().cast("int")
    grouping_sets = [["event_date", *cols] for cols in breakdowns.values()]
    totals = groups.groupingSets(grouping_sets, "event_date", *dims).agg(
        get(lit(list(breakdowns)), grouping_id).alias("breakdown"),
        F.sum("pv").alias("pv"),
        get(array(*(F.sum(f"uv_{name}") for name in breakdowns)), grouping_id).alias(
            "uv"
        ),
    )
    return totals.select("event_date", "breakdown", *dims, "pv", "uv")


def local_time_traffic(events: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Aggregate traffic by local hour in each time zone; an hour repeated by DST has one row."""
    hours = array(*(epoch_hour(from_utc_timestamp("ts", zone)) for zone in zones))
    return (
        events.select(posexplode(hours).alias("zone", "hour"), "user_id")
        .groupBy("zone", "hour")
        .agg(count("*").alias("pv"), count_distinct("user_id").alias("uv"))
        .select(get(lit(list(zones)), "zone").alias("time_zone"), _label(), "pv", "uv")
    )


def day_to_date_traffic(events: DataFrame) -> DataFrame:
    """Return cumulative traffic from midnight to the end of each hour.

    ``new_uv`` counts the visitors whose first event of the day is in that hour.
    """
    day = floor_div(F.col("hour"), 24)
    is_first_hour = F.col("hour") == F.min("hour").over(
        Window.partitionBy("user_id", day)
    )
    hourly = (
        hourly_visits(events)
        .withColumn("newcomer", when(is_first_hour, F.col("user_id")))
        .groupBy("hour")
        .agg(F.sum("pv").alias("pv"), count("newcomer").alias("new_uv"))
    )
    cumulative_window = Window.partitionBy("day").orderBy("hour")
    return fill_missing_hours(hourly).select(
        _label(),
        F.sum("pv").over(cumulative_window).alias("pv"),
        F.sum("new_uv").over(cumulative_window).alias("uv"),
        "new_uv",
    )


def period_comparison(events: DataFrame) -> DataFrame:
    """Compare every hour of each active date with the same hour a day and a week earlier."""

    def lag_by_days(column: str, days: int) -> Column:
        return F.max(column).over(
            _hour_of_day_window().orderBy("day").rangeBetween(-days, -days)
        )

    return (
        fill_missing_hours(_aggregate_by_hour(events))
        .select(
            _label(),
            "pv",
            "uv",
            lag_by_days("pv", 1).alias("pv_day_before"),
            lag_by_days("pv", 7).alias("pv_week_before"),
            lag_by_days("uv", 7).alias("uv_week_before"),
        )
        .withColumn("pv_week_ratio", try_divide("pv", "pv_week_before"))
    )


def traffic_without_robots(
    events: DataFrame, limit: int = ROBOT_EVENTS_PER_HOUR
) -> DataFrame:
    """Return hourly traffic with robot traffic counted separately.

    A user who exceeds ``limit`` events in any hour is treated as a robot for that whole date.
    """
    user_day = Window.partitionBy("user_id", floor_div(F.col("hour"), 24))
    is_robot = F.col("robot")
    return (
        hourly_visits(events)
        .withColumn(
            "robot", F.col("user_id").isNotNull() & (F.max("pv").over(user_day) > limit)
        )
        .groupBy("hour")
        .agg(
            F.sum(when(~is_robot, F.col("pv")).otherwise(0)).alias("pv"),
            count(when(~is_robot, F.col("user_id"))).alias("uv"),
            F.sum(when(is_robot, F.col("pv")).otherwise(0)).alias("robot_pv"),
            count_if(is_robot).alias("robot_uv"),
        )
        .select(_label(), "pv", "uv", "robot_pv", "robot_uv")
    )


def traffic_anomalies(events: DataFrame, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Score each hour against the baseline for its hour of day, and flag surges and drops.

    The score uses the median and the median absolute deviation, which are robust to outliers.
    """
    deviation = F.col("pv") - F.col("usual_pv")
    score = F.col("score")
    anomaly_type = when(score > threshold, "surge").when(score < -threshold, "drop")
    return (
        fill_missing_hours(hourly_page_views(events))
        .withColumn("usual_pv", median("pv").over(_hour_of_day_window()))
        .withColumn("spread", median(F.abs(deviation)).over(_hour_of_day_window()))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .withColumn("verdict", anomaly_type.otherwise("normal"))
        .select(_label(), "pv", "usual_pv", "spread", "score", "verdict")
    )


def reconcile_traffic(events: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Reconcile the serving table against traffic recomputed from ``events``.

    Each hour on either side gets a ``status``: equal, different, missing or orphan.
    """
    stored = serving_df.select("dt", "pv", "uv", lit(True))
    stored = stored.toDF("dt", "stored_pv", "stored_uv", "is_stored")
    metrics_match = (F.col("pv") == F.col("stored_pv")) & (
        F.col("uv") == F.col("stored_uv")
    )
    status = (
        when(F.col("is_stored").isNull(), "missing")
        .when(F.col("pv").isNull(), "orphan")
        .when(metrics_match, "equal")
        .otherwise("different")
    )
    joined = hourly_traffic(events).join(stored, "dt", "full")
    return joined.withColumn("status", status).drop("is_stored")


def hourly_page_views(events: DataFrame) -> DataFrame:
    """Count ``pv`` for each epoch ``hour`` that has events."""
    return events.groupBy(_hour()).agg(count("*").alias("pv"))


def fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Zero-fill an ``hour`` series to 24 rows a day, adding ``day`` and ``clock`` (hour of day)."""
    metrics = hourly.columns[1:]
    entry = struct(pmod("hour", 24), struct(*metrics))
    days = hourly.groupBy(floor_div(F.col("hour"), 24).alias("day")).agg(
        map_from_entries(collect_list(entry)).alias("by_clock")
    )
    hour_of_day = F.col("clock")
    return days.withColumn("clock", explode(sequence(lit(0), lit(23)))).select(
        "day",
        "clock",
        (F.col("day") * 24 + hour_of_day).alias("hour"),
        *(
            coalesce(F.col("by_clock")[hour_of_day][col], lit(0)).alias(col)
            for col in metrics
        ),
    )


def _count_rows_and_keys(events: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count and an estimate of distinct ``keys``, accurate enough to choose a plan.

    ``approx_count_distinct`` is slower because it does not support code generation.
    """
    key_hash = xxhash64(*keys)
    sampled_key_count = count_distinct(when(key_hash % ESTIMATE_BUCKETS == 0, key_hash))
    return tuple(events.agg(count("*"), sampled_key_count * ESTIMATE_BUCKETS).first())


def _aggregate_visits_by_visitor(
    events: DataFrame,
    visitor_keys: list[str],
    dims: list[str],
    row_count: int,
    visit_count: int,
) -> DataFrame:
    """Count ``pv`` per visit, partitioned by ``visitor_keys``.

    A visit is a visitor's events with the same ``dims``, so the aggregation can reuse the shuffle
    by visitor. Pre-aggregation adds a shuffle and is used only where it saves work or memory.
    ``row_count`` and the estimated ``visit_count`` guide that choice.
    """
    spark = events.sparkSession
    visit_keys = [*visitor_keys, *dims]
    num_tasks = estimate_task_count(spark, row_count)
    num_agg_tasks = estimate_task_count(spark, PREAGGREGATION_TASK_SPLIT * row_count)

    def preaggregate(df: DataFrame) -> DataFrame:
        return group_in_small_tasks(df, *visit_keys).agg(count("*").alias("pv"))

    if row_count >= MIN_EVENTS_PER_GROUP * visit_count or needs_small_task_grouping(
        events, row_count, num_agg_tasks
    ):
        return preaggregate(events).repartition(num_tasks, *visitor_keys)
    with overridden(spark, {"spark.sql.shuffle.partitions": str(num_tasks)}):
        is_hot_key = Salting.measure(events, visitor_keys).is_hot()
    return (
        events.filter(~is_hot_key)
        .select(*visit_keys, lit(1).alias("pv"))
        .unionByName(preaggregate(events.filter(is_hot_key)))
        .repartition(num_agg_tasks, *visitor_keys)
        .groupBy(*visit_keys)
        .agg(F.sum("pv").alias("pv"))
    )


def _aggregate_by_hour(events: DataFrame) -> DataFrame:
    return hourly_visits(events).groupBy("hour").agg(*traffic_aggregates())


def _hour() -> Column:
    return epoch_hour("ts").alias("hour")


def _label() -> Column:
    return format_hour(F.col("hour")).alias("dt")


def _grain_literals(grain: str, period_index: Column | int) -> tuple[Column, Column]:
    return lit(grain), lit(period_index).cast("bigint")


def _hour_of_day_window():
    """Return a window partitioned by hour of day; each partition has one row per date."""
    return Window.partitionBy("clock")
