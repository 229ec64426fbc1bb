"""Reports on visitor behavior over time. A visitor is a non-null ``user_id``; dates are UTC."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.times import DAY, to_micros, utc_date
from tallyhouse.operators.graph import page_rank
from tallyhouse.operators.ordered import with_running_aggregate, build_hot_key_slices
from tallyhouse.operators.skew import salted_join
from tallyhouse.scratch import materialize
from tallyhouse.session import limit_task_size

MAX_TRANSITION_GAP = timedelta(minutes=30)
QUANTILE_ACCURACY = 10_000


def _get_active_days(events: DataFrame) -> DataFrame:
    """Return one row per user and date, which bounds a per-user window by the number of dates."""
    return events.select("user_id", utc_date("ts").alias("day")).distinct()


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact unique visitors per date and trailing window, plus new and returning visitors.

    Each active day represents its visitor until their next active day, which avoids both double
    counting visitors and copying each event into every window that contains it.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_until_next = datediff(lead("day").over(user_window), "day")
    intervals = (
        _get_active_days(events)
        .withColumn("stay", least(days_until_next, lit(max(window_days))))
        .withColumn("is_new", row_number().over(user_window) == 1)
        .groupBy("day", "stay", "is_new")
        .agg(count("user_id").alias("visitors"))
    )
    age, is_new = col("age"), col("is_new")
    conditions = {f"uv_{days}d": age < days for days in window_days}
    conditions |= {
        "new_users": (age == 0) & is_new,
        "returning_users": (age == 0) & ~is_new,
    }
    agg_exprs = (
        F.sum(when(condition, col("visitors")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("stay") - 1)))
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(*agg_exprs, bool_or(age == 0).alias("has_events"))
        .filter("has_events")
        .drop("has_events")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute the share of each date's new visitors who are active ``day_no`` days later."""
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        _get_active_days(events.filter(col("user_id").isNotNull()))
        .withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_no"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def behavior_funnel(events: DataFrame, conversion_window: timedelta = DAY) -> DataFrame:
    """Compute the daily conversion funnel from each visitor's first view of an item.

    A view is ``interested`` if a cart or favorite event follows, and ``bought`` if a purchase
    follows that, all within ``conversion_window``. Equal timestamps count as following.
    """
    keys = ["user_id", "item_id"]
    behavior, time = col("behavior"), col("time")
    steps = events.select(*keys, behavior, unix_micros("ts").alias("time")).dropna()
    first_views = (
        steps.filter(behavior == "view").groupBy(*keys).agg(F.min(time).alias("start"))
    )
    first_views = materialize(first_views, "first-views")
    first_interest_time = F.min(when(behavior != "buy", time))
    outcomes = (
        salted_join(
            steps.filter(behavior.isin("cart", "fav", "buy")), first_views, keys
        )
        .filter((time - col("start")).between(0, to_micros(conversion_window)))
        .groupBy(*keys, "start")
        .agg(
            first_interest_time.isNotNull().alias("interested"),
            (F.max(when(behavior == "buy", time)) >= first_interest_time).alias(
                "bought"
            ),
        )
    )
    return (
        first_views.withColumn("viewed", lit(True))
        .unionByName(outcomes, allowMissingColumns=True)
        .groupBy(utc_date(timestamp_micros("start")).alias("event_date"))
        .agg(
            *(count_if(step).alias(step) for step in ("viewed", "interested", "bought"))
        )
        .withColumn("conversion", col("bought") / col("viewed"))
    )


def visit_depths(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return daily ``uv`` and the maximum and approximate percentiles of page views per visitor."""
    quantiles = percentile_approx(
        "depth", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        events.filter(col("user_id").isNotNull())
        .groupBy(utc_date("ts").alias("event_date"), "user_id")
        .agg(count("*").alias("depth"))
        .groupBy("event_date")
        .agg(
            count("*").alias("uv"),
            F.max("depth").alias("max_depth"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def item_transitions(
    events: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Count direct transitions from item ``src`` to ``dst`` within ``max_gap``, as ``weight``.

    Duplicate events sort next to each other and have the same item, so they add no transitions.
    """
    clicks = events.select(
        "user_id", unix_micros("ts").alias("time"), "item_id"
    ).dropna()
    order = ["time", "item_id"]
    slices = build_hot_key_slices(clicks, ["user_id"], "time")
    gap = col("time") - col("previous.time")
    return (
        with_running_aggregate(
            clicks, ["user_id"], order, slices, "previous", struct(*order)
        )
        .filter(
            (gap <= to_micros(max_gap)) & (col("previous.item_id") != col("item_id"))
        )
        .groupBy(col("previous.item_id").alias("src"), col("item_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def item_path_rank(
    events: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Rank items by PageRank over the browsing graph from :func:`item_transitions`."""
    with limit_task_size(events.sparkSession, events.count()):
        return page_rank(item_transitions(events, max_gap)).withColumnRenamed(
            "node", "item_id"
        )
