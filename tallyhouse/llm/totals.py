"""Distributed prefix sums over a whole table, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from tallyhouse.scratch import ScratchSpace


def with_prefix_sums(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    values: Mapping[str, Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry of ``values``, ordered by ``sort_keys``.

    The rows are range-partitioned and materialized to pin the sampled partition boundaries. Only
    one row of totals per partition is combined across partitions and broadcast.
    """
    partitioned_df = df.withColumns(dict(values)).repartitionByRange(*sort_keys)
    partitioned_df = scratch.save(
        partitioned_df.withColumn("_range", spark_partition_id())
    )

    preceding_rows = (Window.unboundedPreceding, -1)
    global_window = Window.orderBy("_range").rowsBetween(*preceding_rows)
    local_window = (
        Window.partitionBy("_range").orderBy(*sort_keys).rowsBetween(*preceding_rows)
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    carry = struct(
        *(zeroifnull(F.sum(name).over(global_window)).alias(name) for name in values)
    )
    prefix_sums = {
        n: col("_carried")[n] + zeroifnull(F.sum(n).over(local_window)) for n in values
    }
    return (
        partitioned_df.join(
            broadcast(totals_df.select("_range", carry.alias("_carried"))), "_range"
        )
        .withColumns(prefix_sums)
        .drop("_range", "_carried")
    )
