"""Parquet catalog tables with one row per key.

Parquet does not support upserts. A keyed table is therefore partitioned by a function of its key
(its *layout*), and an upsert is a regular job that rewrites the affected partitions. This works
well when updates are clustered by key, such as by hour. For keys spread across many partitions,
see :mod:`tallyhouse.sinks.buffered`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.operators.winners import anti_join_null_safe
from tallyhouse.schemas import bind_by_position, create_empty_df
from tallyhouse.scratch import cached
from tallyhouse.sinks import catalog
from tallyhouse.sinks.partitions import (
    recover_pending_replacements,
    count_rows_by_partition,
    replace_partitions,
)

PARTITION_COLUMN = "part"
DEFAULT_BUCKETS = 16

# Takes the existing rows of the affected partitions and the updates, and returns the merged rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme: a SQL expression over the key columns, with optional hash settings."""

    sql: str
    hashed_column: str | None = None
    buckets: int = 1


def hash_layout(column: str, num_buckets: int = DEFAULT_BUCKETS) -> Layout:
    """Partition evenly by hash, for keys without locality. A partition may hold multiple files."""
    return Layout(f"pmod(hash(`{column}`), {num_buckets})", column, num_buckets)


def month_layout(date_col: str) -> Layout:
    """Partition by the month of a date or hour string. Malformed values go to ``other``."""
    return Layout(
        f"if(`{date_col}` RLIKE '^[0-9]{{4}}-[0-9]{{2}}', left(`{date_col}`, 7), 'other')"
    )


def day_layout(timestamp_col: str) -> Layout:
    """Partition by the UTC date of a timestamp, formatted as ``yyyy-MM-dd``."""
    return Layout(
        f"date_from_unix_date(int(floor(unix_seconds(`{timestamp_col}`) / 86400)))"
    )


@dataclass(frozen=True)
class KeyedTable:
    """A table with the schema ``columns`` whose rows are unique by ``keys``."""

    name: str
    columns: str
    keys: tuple[str, ...]
    layout: Layout

    def create(self, spark: SparkSession) -> KeyedTable:
        """Create the table if needed; fail if its existing schema, keys or layout differ."""
        properties = {
            "keyed.columns": ",".join(self.keys),
            "keyed.layout": self.layout.sql,
        }
        catalog.create_table(
            spark,
            self.name,
            f"{self.columns}, {PARTITION_COLUMN} STRING",
            [PARTITION_COLUMN],
            properties,
        )
        return self

    def read(
        self, spark: SparkSession, partition_predicate: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on :data:`PARTITION_COLUMN`."""
        df = catalog.read_current_table(spark, self.name)
        return (
            df if partition_predicate is None else df.filter(partition_predicate)
        ).drop(PARTITION_COLUMN)

    def get(self, spark: SparkSession, *key_values: Any) -> DataFrame:
        """Look up the row with the given key values, if any, scanning only its partition."""
        df = catalog.read_current_table(spark, self.name).filter(
            col(PARTITION_COLUMN) == self.part()
        )
        for name, value in zip(self.keys, key_values, strict=True):
            df = df.filter(col(name) == value)
        return df.drop(PARTITION_COLUMN)

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether the table has no rows."""
        return not catalog.list_partitions(spark, self.name)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows by key, matching columns by position. Input keys must be unique."""

        def replace_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return anti_join_null_safe(existing_df, incoming_df, self.keys).unionByName(
                incoming_df
            )

        self.merge(bind_by_position(updates_df, self.columns), replace_by_key)

    def merge(self, updates_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``merge_fn`` must only return rows that belong to those partitions. By the time the next
        merge begins, an interrupted merge has either been completed or had no effect.
        """
        spark = updates_df.sparkSession
        recover_pending_replacements(spark, self.name)
        if self.is_empty(spark):
            merged_df = self._arranged(
                merge_fn(create_empty_df(spark, self.columns), updates_df)
            )
            merged_df.write.insertInto(catalog.quoted(self.name), overwrite=True)
            return
        with cached(updates_df):
            affected_partitions = list(
                count_rows_by_partition(
                    updates_df.withColumn(PARTITION_COLUMN, self.part()),
                    [PARTITION_COLUMN],
                )
            )
            if affected_partitions:
                existing_df = self.read(
                    spark,
                    col(PARTITION_COLUMN).isin(
                        [value for (value,) in affected_partitions]
                    ),
                )
                replace_partitions(
                    self._arranged(merge_fn(existing_df, updates_df)),
                    self.name,
                    affected_partitions,
                )

    def part(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return expr(self.layout.sql).cast("string")

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition to limit files per task, and sort by key so lookups skip Parquet pages."""
        partitioned_df = bind_by_position(df, self.columns).withColumn(
            PARTITION_COLUMN, self.part()
        )
        if self.keys == (self.layout.hashed_column,):
            # The layout uses Spark's shuffle hash, so rows just grouped by key need no new shuffle.
            # Each task holds one bucket if the task count is a multiple of the bucket count.
            partitioned_df = partitioned_df.repartition(*self.keys)
        else:
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            partitioned_df = partitioned_df.hint("rebalance", PARTITION_COLUMN)
        return partitioned_df.sortWithinPartitions(PARTITION_COLUMN, *self.keys)
