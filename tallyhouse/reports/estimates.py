"""Audience size estimates from mergeable HyperLogLog (HLL) sketches, accurate to a few percent."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    timestamp_micros,
)

from tallyhouse.functions.times import HOUR, epoch_hour, to_micros, utc_date, week_start
from tallyhouse.operators.sketches import build_hll_sketch
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

SUMMARY_COLUMNS = "hour_start TIMESTAMP, category_id STRING, pv BIGINT, visitors BINARY"

# Inclusion-exclusion combines the errors of three estimates, so use twice the usual sketch size.
OVERLAP_LOG_SIZE = 15
CATEGORIES_PER_BLOCK = 16


def visitor_summaries(events: DataFrame) -> DataFrame:
    """Aggregate exact page views and a bounded-size visitor sketch per UTC hour and category."""
    return (
        events.groupBy(epoch_hour("ts").alias("hour"), "category_id")
        .agg(count("*").alias("pv"), build_hll_sketch("user_id").alias("visitors"))
        .withColumn("hour", timestamp_micros(col("hour") * to_micros(HOUR)))
        .withColumnRenamed("hour", "hour_start")
    )


def weekly_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up the output of :func:`visitor_summaries` to weekly traffic per category."""
    week = week_start(utc_date("hour_start")).alias("week_start")
    return summaries.groupBy(week, "category_id").agg(
        F.sum("pv").alias("pv"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("uv_estimate"),
    )


def category_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of categories.

    Events are aggregated to one sketch per category, avoiding a self-join on ``user_id``.
    Categories are then hashed into blocks, so each pair of blocks is a small join.
    """
    sketches = (
        events.dropna(subset=["user_id", "category_id"])
        .groupBy("category_id")
        .agg(build_hll_sketch("user_id", OVERLAP_LOG_SIZE).alias("visitors"))
        .withColumn("size", hll_sketch_estimate("visitors"))
    )
    sketches = materialize(sketches, "audiences")
    num_blocks = max(math.ceil(sketches.count() / CATEGORIES_PER_BLOCK), 1)
    join_keys = ["block_a", "block_b"]

    def replicate(block_col: str, other_block_col: str) -> DataFrame:
        return (
            sketches.withColumn(block_col, pmod(F.hash("category_id"), num_blocks))
            .withColumn(other_block_col, explode(sequence(lit(0), lit(num_blocks - 1))))
            .repartition(get_shuffle_partitions(events.sparkSession), *join_keys)
        )

    left = replicate("block_a", "block_b").alias("a")
    right = replicate("block_b", "block_a").alias("b")
    is_ordered = col("a.category_id") < col("b.category_id")
    pairs = left.join(right.hint("shuffle_hash"), join_keys).filter(is_ordered)
    union_size = hll_sketch_estimate(hll_union("a.visitors", "b.visitors"))
    intersection_size = col("a.size") + col("b.size") - col("union_estimate")
    return pairs.withColumn(
        "union_estimate", greatest(union_size, "a.size", "b.size")
    ).select(
        col("a.category_id").alias("category_a"),
        col("b.category_id").alias("category_b"),
        "union_estimate",
        greatest(intersection_size, lit(0)).alias("shared_estimate"),
    )
