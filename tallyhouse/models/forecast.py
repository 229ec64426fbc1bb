"""Forecast hourly page views from their daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    zeroifnull,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import HOUR, format_hour, to_micros
from tallyhouse.reports.traffic import hourly_page_views, fill_missing_hours
from tallyhouse.scratch import materialize

HOURS_PER_WEEK = 168

# Weight of each day in the last four weeks. It halves every four weeks, down to a minimum of 1.
RECENT_WEIGHT = 256
HALF_LIFE_DAYS = 28


def forecast_traffic(
    events: DataFrame, cutoff: datetime, hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Return ``pv_forecast`` and actual ``pv`` for the ``hours`` from an hour-aligned ``cutoff``.

    The forecast is the weekday's typical total times the typical share for the hour of day, both
    estimated from all days with events before the cutoff. Both are recency-weighted medians, so
    past outliers such as a sale or an outage do not carry into the forecast.
    """
    if to_micros(cutoff) % to_micros(HOUR):
        raise ValueError("the cutoff must be a full hour")
    cutoff_hour = to_micros(cutoff) // to_micros(HOUR)
    in_range = col("ts") < cutoff + hours * HOUR
    # Index hours relative to the cutoff so that every earlier day spans a full 24 hours.
    counts = hourly_page_views(events.filter(in_range)).withColumn(
        "hour", col("hour") - cutoff_hour
    )
    counts = materialize(counts, "hourly-counts")

    history = fill_missing_hours(counts.filter(col("hour") < 0))
    history = history.withColumn("day_pv", F.sum("pv").over(Window.partitionBy("day")))
    share = col("pv") / col("day_pv")
    # Add a fraction of the mean to keep an hourly profile when sparse traffic makes every median zero.
    shares = history.groupBy("clock").agg(
        (_recency_weighted_median(share) + 0.01 * avg(share)).alias("share")
    )
    levels = history.groupBy(pmod("day", 7).alias("weekday")).agg(
        _recency_weighted_median("day_pv").alias("level")
    )

    level = coalesce("level", levels.agg(avg("level")).scalar())
    forecast = level * col("share") / shares.agg(F.sum("share")).scalar()
    hour = col("hour")
    return (
        events.sparkSession.range(hours, numPartitions=1)
        .toDF("hour")
        .withColumns({"clock": hour % 24, "weekday": floor_div(hour, 24) % 7})
        .join(counts, "hour", "left")
        .join(shares, "clock", "left")
        .join(levels, "weekday", "left")
        .select(
            format_hour(hour + cutoff_hour).alias("dt"),
            zeroifnull("pv").alias("pv"),
            zeroifnull(forecast).alias("pv_forecast"),
        )
    )


def _recency_weighted_median(value: Column | str) -> Column:
    """Return the weighted median of ``value``, with weights that decay with the age of ``day``."""
    half_lives = floor_div(-1 - col("day"), HALF_LIFE_DAYS)
    return percentile(
        value, 0.5, greatest(floor(RECENT_WEIGHT * 0.5**half_lives), lit(1))
    )
