"""Salted joins and group aggregates that distribute hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. It does not apply when one side is aggregated on the join key or in a stateful stream,
which are the usual cases here, so hot keys are salted explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import lookup
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Bounds the number of hot keys, and the size of the sketch that finds them.
MIN_HOT_SHARE = 0.001

# Using several salts per task smooths out uneven hash partitioning.
SALTS_PER_TASK = 8

# Keeps the hash table of a few narrow columns under about 100 MB.
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Salting:
    """Salting plan for ``keys``, where ``salts`` maps each hot key's hash to its salt count.

    The salt count is proportional to the key's share of rows, so total right-side replication
    across all hot keys is only a few copies per task.
    """

    keys: tuple[str, ...]
    salts: Mapping[int, int]

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> Salting:
        """Detect hot keys in ``rows``: those larger than half an average shuffle partition.

        Takes one pass over the key columns in bounded memory and shuffles only sketches.
        """
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        min_share = max(0.5 / num_partitions, MIN_HOT_SHARE)
        key_hashes = rows.select(xxhash64(*keys).alias("hash"))
        hot_keys = find_frequent_values(
            key_hashes, ["hash"], min_share, min_share / 2
        ).collect()
        salt_counts = {
            row.key_value: math.ceil(SALTS_PER_TASK * num_partitions * row.share)
            for row in hot_keys
        }
        return cls(tuple(keys), salt_counts)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return [*self.keys, SALT_COLUMN] if self.salts else list(self.keys)

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each hot-key row a salt that is deterministic across task retries."""
        if not self.salts:
            return rows
        salt = pmod(F.hash(spark_partition_id(), *rows.columns), self._salt_count())
        return rows.withColumn(SALT_COLUMN, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, partners: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self.salts:
            return partners
        max_salt = when(self.is_hot(), self._salt_count() - 1).otherwise(0)
        return partners.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def join(
        self, rows: DataFrame, partners: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join on the salted keys. The right side, ``partners``, should have few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted {how} join would repeat unmatched partner rows")
        return (
            self.scatter(rows)
            .join(self.replicate(partners), self.join_keys, how)
            .drop(SALT_COLUMN)
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(list(self.salts))

    def _salt_count(self) -> Column:
        return lookup(xxhash64(*self.keys), self.salts).cast("int")


def salted_join(
    rows: DataFrame, partners: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join potentially skewed ``rows`` to ``partners``, which should have few rows per key."""
    return Salting.measure(rows, keys).join(rows, partners, how)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough.

    Above ``MAX_BROADCAST_ROWS``, the join shuffles both sides and AQE handles any skew.
    """
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    output_col: str,
    value: Column,
    agg_func: Callable[[Column | str], Column],
) -> DataFrame:
    """Add ``agg_func(value)`` over each row's group as ``output_col``.

    Equivalent to a window over non-null ``keys``, but combines salted partial aggregates so no task
    holds an entire group. ``agg_func`` must be ``sum``, ``min`` or ``max``.
    """
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(SALT_COLUMN, pmod(xxhash64(*rows.columns), num_salts))
    partial_aggregates = salted.groupBy(*keys, SALT_COLUMN).agg(
        agg_func(value).alias(output_col)
    )
    aggregates = partial_aggregates.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(aggregates, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)
