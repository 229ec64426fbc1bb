"""Jobs that merge, export, diff and range-partition the cells of the wide-column install store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, conv, count, get, left, lit, struct

from tallyhouse import schemas
from tallyhouse.functions.cell_bytes import NULL_MARKER
from tallyhouse.functions.keys import install_key
from tallyhouse.functions.numbers import bucketize
from tallyhouse.operators.cells import CELL_KEY, to_cells
from tallyhouse.operators.winners import get_max_row_per_key
from tallyhouse.reports.row_keys import (
    FAMILY,
    compare_with_store,
    get_latest_install_times,
)
from tallyhouse.scratch import materialize
from tallyhouse.sinks import catalog
from tallyhouse.sinks.buffered import BufferedTable
from tallyhouse.sinks.keyed import DEFAULT_BUCKETS, hash_layout

CHANGE_SET_SCHEMA = (
    "row_key STRING, source_time BIGINT, stored_time BIGINT, status STRING"
)

# Length of a split point's key prefix in hex digits; short enough to fit exactly in a double.
SPLIT_PREFIX_DIGITS = 12
SPLIT_RELATIVE_ERROR = 1e-4


def cell_table(name: str, buckets: int = DEFAULT_BUCKETS) -> BufferedTable:
    """Define a table of current cells, bucketed by ``row_key`` to co-locate each row's cells."""
    return BufferedTable(name, schemas.CELL, CELL_KEY, hash_layout("row_key", buckets))


def merge_install_times(installs: DataFrame, store: BufferedTable) -> None:
    """Upsert the install time cell for each row key, leaving all other cells unchanged."""
    family = struct("first_install_time").alias(FAMILY)
    cells = to_cells(get_latest_install_times(installs).select("row_key", family))
    store.create(installs.sparkSession).load(cells)


def write_change_set(installs: DataFrame, cells: DataFrame, table: str) -> DataFrame:
    """Overwrite ``table`` with the pending inserts and updates, and return the full comparison."""
    comparison = materialize(compare_with_store(installs, cells), "comparison")
    changes = comparison.filter(col("status").isin("insert", "update"))
    catalog.insert_rows(changes, table, CHANGE_SET_SCHEMA, overwrite=True)
    return comparison


def export_cells(
    installs: DataFrame,
    path: str,
    null_marker: str = NULL_MARKER,
    split_points: Sequence[str] | None = None,
) -> None:
    """Export the latest install per row key to a new directory as sorted cells for bulk loading.

    Output files have non-overlapping key ranges. If the store's ``split_points`` are given, the
    output is partitioned into ``region=<n>`` directories and no file spans a split point.
    """
    family = struct("first_install_time", "unique_id_md5", "unique_id").alias(FAMILY)
    keyed_installs = installs.select(install_key().alias("row_key"), "seq", family)
    latest_installs = get_max_row_per_key(keyed_installs, ["row_key"], ["seq"]).drop(
        "seq"
    )
    cells = to_cells(latest_installs.repartitionByRange("row_key"), null_marker)
    if split_points is None:
        cells.sortWithinPartitions(*CELL_KEY).write.parquet(path)
        return
    cells = cells.withColumn("region", bucketize(col("row_key"), sorted(split_points)))
    cells.sortWithinPartitions("region", *CELL_KEY).write.partitionBy("region").parquet(
        path
    )


def choose_split_points(keys: DataFrame, num_ranges: int) -> list[str]:
    """Return strictly increasing bounds that evenly split distinct hex ``row_key`` values."""
    prefixes = keys.select(
        conv(left("row_key", lit(SPLIT_PREFIX_DIGITS)), 16, 10).cast("bigint")
    )
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = prefixes.toDF("prefix").approxQuantile(
        "prefix", probabilities, SPLIT_RELATIVE_ERROR
    )
    bounds = [0]
    for quantile in quantiles or [
        p * 16**SPLIT_PREFIX_DIGITS - 1 for p in probabilities
    ]:
        bounds.append(
            max(min(int(quantile), 16**SPLIT_PREFIX_DIGITS - num_ranges), bounds[-1])
            + 1
        )
    return [f"{bound:0{SPLIT_PREFIX_DIGITS}x}" for bound in bounds[1:]]


def count_keys_per_range(keys: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Count the keys in each range defined by ``split_points``. Unbounded ends are null."""
    range_no = col("range_no")
    ranges = keys.sparkSession.range(len(split_points) + 1, numPartitions=1)
    bucketed_keys = keys.select(
        bucketize(col("row_key"), split_points).alias("range_no"), "row_key"
    )
    bounds = lit(list(split_points)).cast("array<string>")
    return (
        bucketed_keys.union(ranges.select(col("id").cast("int"), lit(None)))
        .groupBy(range_no)
        .agg(
            get(bounds, range_no - 1).alias("start_key"),
            get(bounds, range_no).alias("end_key"),
            count("row_key").alias("key_count"),
        )
    )
