"""Approximate reports with bounded error and bounded memory usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.plans.workspace import Workspace
from tallyhouse.reports import estimates
from tallyhouse.reports.visitors import visit_depths
from tallyhouse.sinks import catalog
from tallyhouse.sources.dataset import read_table


def uv_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visitor sketches per hour and category, then merge them to estimate weekly visitors."""
    table = Workspace(spark, data_dir).table("visitor_summaries")
    sketches = estimates.visitor_summaries(read_table(spark, data_dir, "user_log"))
    catalog.insert_rows(sketches, table, estimates.SUMMARY_COLUMNS, overwrite=True)
    return estimates.weekly_visitors(catalog.read_current_table(spark, table))


def frequent_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, items and categories each account for at least 0.5% of events."""
    events = read_table(spark, data_dir, "user_log")
    columns = ["user_id", "item_id", "category_id"]
    return find_frequent_values(events, columns, share=0.005, error=0.001).drop("share")


def visit_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of page views per visitor."""
    return visit_depths(read_table(spark, data_dir, "user_log"))


def category_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of categories."""
    return estimates.category_overlap(read_table(spark, data_dir, "user_log"))
