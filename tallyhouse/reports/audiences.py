"""Reports that join events and installs on ``user_id``. Null join keys never match.

A shared account can be a hot key in both tables, so each side is first reduced to what the report
needs. This avoids a many-to-many join between a user's raw events and installs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from tallyhouse.functions.times import WEEK, to_micros, millis_to_micros, utc_date
from tallyhouse.operators.ordered import as_of_join
from tallyhouse.operators.skew import salted_join
from tallyhouse.scratch import materialize


def _known(df: DataFrame) -> DataFrame:
    return df.filter(col("user_id").isNotNull())


def events_with_install_counts(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Return events of users with installs, adding distinct ``devices`` and ``packages`` counts."""
    install_counts = (
        _known(installs)
        .groupBy("user_id")
        .agg(
            count_distinct("device_id").alias("devices"),
            count_distinct("package_name").alias("packages"),
        )
    )
    user_events = _known(events).select("user_id", "item_id", "behavior", "ts")
    return salted_join(user_events, install_counts, ["user_id"])


def user_overview(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Summarize each user in either table, counting packages installed while they were active."""
    activity = (
        _known(events)
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    activity = materialize(activity, "activity")
    in_active_period = millis_to_micros("first_install_time").between(
        unix_micros("first_ts"), unix_micros("last_ts")
    )
    user_installs = _known(installs).select(
        "user_id", "package_name", "first_install_time"
    )
    install_counts = (
        salted_join(user_installs, activity.drop("event_count"), ["user_id"], "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("install_count"),
            count_distinct(when(in_active_period, col("package_name"))).alias(
                "packages"
            ),
        )
    )
    join_side = (
        when(col("install_count").isNull(), "events_only")
        .when(col("event_count").isNull(), "installs_only")
        .otherwise("both")
    )
    return activity.join(install_counts, "user_id", "full").select(
        "user_id",
        join_side.alias("side"),
        zeroifnull("event_count").alias("event_count"),
        zeroifnull("install_count").alias("install_count"),
        "first_ts",
        "last_ts",
        zeroifnull("packages").alias("packages_while_active"),
    )


def package_audience_traffic(events: DataFrame, installs: DataFrame) -> DataFrame:
    """Count daily page views and unique visitors among the users of each package."""
    daily_views = (
        _known(events)
        .groupBy("user_id", utc_date("ts").alias("event_date"))
        .agg(count("*").alias("pv"))
    )
    audience = materialize(
        installs.select("user_id", "package_name").dropna().distinct(), "users"
    )
    return (
        salted_join(audience, daily_views, ["user_id"])
        .groupBy("package_name", "event_date")
        .agg(F.sum("pv").alias("pv"), count("*").alias("uv"))
    )


def purchases_with_last_install(
    events: DataFrame, installs: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Left-join each purchase to the user's latest install in the preceding ``lookback`` window.

    Ties on install time are broken by the smallest package name.
    """
    purchases = events.filter(col("behavior") == "buy").select(
        "user_id", "item_id", unix_micros("ts").alias("time")
    )
    purchases = materialize(purchases, "purchases")
    candidates = installs.filter(col("package_name").isNotNull()).select(
        "user_id",
        millis_to_micros("first_install_time").alias("time"),
        "package_name",
        "first_install_time",
    )
    matches = as_of_join(
        _known(purchases), candidates, ["user_id"], "time", to_micros(lookback)
    )
    return salted_join(purchases, matches.dropna(), ["user_id", "time"], "left").select(
        "user_id",
        "item_id",
        timestamp_micros("time").alias("ts"),
        "match.package_name",
        "match.first_install_time",
    )
