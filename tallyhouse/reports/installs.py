"""Reports on the packages, devices and users in the install table."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    posexplode,
    size,
    split,
    timestamp_millis,
    when,
)

from tallyhouse.functions.keys import (
    IDENTITY_COLUMNS,
    has_valid_device_id,
    has_plausible_time,
    is_non_empty,
)
from tallyhouse.functions.times import utc_date
from tallyhouse.operators.graph import component_roots
from tallyhouse.operators.skew import salted_join
from tallyhouse.schemas import create_empty_df
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions


def daily_package_installs(installs: DataFrame) -> DataFrame:
    """Count first installs per package and UTC date, with a running total per package.

    Each identity is counted once, at its earliest plausible install time, to exclude reinstalls.
    """
    cumulative_window = Window.partitionBy("package_name").orderBy("install_date")
    return (
        installs.filter(col("package_name").isNotNull() & has_plausible_time())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            utc_date(timestamp_millis(F.min("first_install_time"))).alias(
                "install_date"
            )
        )
        .groupBy("package_name", "install_date")
        .agg(count("*").alias("installs"))
        .withColumn("total_installs", F.sum("installs").over(cumulative_window))
    )


def package_prefix_reach(installs: DataFrame) -> DataFrame:
    """Count rows, packages and users for every prefix of the dot-separated package names."""
    package_counts = (
        _with_prefixes(installs.groupBy("package_name").count())
        .groupBy("prefix", (col("position") + 1).alias("depth"))
        .agg(F.sum("count").alias("row_count"), count("*").alias("packages"))
    )
    user_counts = (
        _with_prefixes(installs).groupBy("prefix").agg(count_distinct("user_id"))
    )
    return package_counts.join(user_counts.toDF("prefix", "users"), "prefix")


def _with_prefixes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per package name ``prefix``, with a zero-based ``position``."""
    segments = col("pieces")
    position = col("position")
    return (
        df.withColumn("pieces", array_remove(split("package_name", r"\."), ""))
        .select("*", posexplode(segments).alias("position", "piece"))
        .withColumn("prefix", array_join(F.slice(segments, 1, position + 1), "."))
    )


def identity_groups(installs: DataFrame) -> DataFrame:
    """Find connected components of users sharing devices, labelled by their minimum ``user_id``."""
    device_id = when(has_valid_device_id(), col("device_id")).alias("device_id")
    user_devices = (
        installs.filter(is_non_empty("user_id")).select("user_id", device_id).distinct()
    )
    user_devices = materialize(user_devices, "device-links")
    owners = (
        user_devices.dropna().groupBy("device_id").agg(F.min("user_id"), count("*"))
    )
    owners = materialize(owners.toDF("device_id", "owner", "users"), "device-owners")
    # Link each user of a device to its minimum user_id to avoid generating all pairwise edges.
    edges = salted_join(
        user_devices.dropna(), owners.filter(col("users") > 1), ["device_id"]
    )
    roots = component_roots(edges.select("user_id", "owner").toDF("src", "dst"))

    members = (
        owners.select(col("owner").alias("user_id"), "device_id")
        .unionByName(user_devices.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(count("device_id").alias("devices"))
        .join(roots.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("group_id"), "devices")
    )
    members = materialize(members, "members")
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_users"), F.sum("devices").alias("group_devices")
    )
    members_with_sizes = salted_join(members.drop("devices"), group_sizes, ["group_id"])
    return members_with_sizes.select("user_id", *group_sizes.columns)


def frequent_package_sets(
    installs: DataFrame, min_devices: int = 5, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Mine frequent itemsets of two or more packages with FP-growth, one basket per device."""
    spark = installs.sparkSession
    device_packages = installs.filter(
        has_valid_device_id() & is_non_empty("package_name")
    )
    device_packages = materialize(
        device_packages.select("device_id", "package_name").distinct(),
        "device-packages",
    )
    num_devices = device_packages.select("device_id").distinct().count()
    min_count = max(min_devices, math.ceil(min_support * num_devices))
    if min_count > num_devices:
        return create_empty_df(
            spark, "packages STRING, set_size INT, devices BIGINT, support DOUBLE"
        )

    # Prune infrequent packages, which cannot appear in a frequent itemset. This bounds the number
    # of packages, and hence the largest basket, by the mean basket size divided by min_support.
    frequent_packages = (
        device_packages.groupBy("package_name")
        .count()
        .filter(col("count") >= min_count)
        .drop("count")
    )
    baskets = (
        device_packages.join(
            materialize(frequent_packages, "common-packages"),
            "package_name",
            "left_semi",
        )
        .groupBy("device_id")
        .agg(collect_list("package_name").alias("items"))
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_devices,
        numPartitions=get_shuffle_partitions(spark),
    )
    itemsets = fp_growth.fit(
        materialize(baskets.select("items"), "baskets")
    ).freqItemsets
    return itemsets.filter((size("items") >= 2) & (col("freq") >= min_count)).select(
        array_join(array_sort("items"), ",").alias("packages"),
        size("items").alias("set_size"),
        col("freq").alias("devices"),
        (col("freq") / num_devices).alias("support"),
    )
