"""Models trained on the event log. Predictions use only the events before a cutoff."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.models import forecast, propensity, recommendations, segments
from tallyhouse.sources.dataset import read_table

CUTOFF = datetime(2024, 11, 4, tzinfo=timezone.utc)


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast hourly page views for the week starting at the cutoff."""
    return forecast.forecast_traffic(read_table(spark, data_dir, "user_log"), cutoff)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each visitor's purchase probability for the week starting at the cutoff."""
    return propensity.score_purchase_propensity(
        read_table(spark, data_dir, "user_log"), cutoff
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten items per visitor, excluding items they saw before the cutoff."""
    events = read_table(spark, data_dir, "user_log")
    return recommendations.recommend_items(events.filter(col("ts") < cutoff))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the visitors into four segments by their mix of behaviors."""
    return segments.segment_visitors(read_table(spark, data_dir, "user_log"))
