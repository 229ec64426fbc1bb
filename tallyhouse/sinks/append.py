"""Partitioned Parquet tables with exactly-once streaming appends."""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, struct

from tallyhouse.operators.winners import anti_join_null_safe
from tallyhouse.schemas import bind_by_position
from tallyhouse.scratch import cached
from tallyhouse.sinks import catalog
from tallyhouse.sinks.catalog import Partition
from tallyhouse.sinks.partitions import partition_filter


@dataclass(frozen=True)
class WriteSummary:
    """The partitions that a batch belongs to and the aggregate metrics computed over it."""

    partitions: list[Partition]
    figures: dict[str, Any]


@dataclass(frozen=True)
class AppendTable:
    """A partitioned table that appends each row exactly once, even when a batch is replayed.

    ``identity`` lists the columns that uniquely identify a row. Files are never rewritten, so
    downstream jobs can use the table directory as a streaming source.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...]
    identity: tuple[str, ...]

    def create(self, spark: SparkSession) -> AppendTable:
        """Create the table if it does not exist; fail if the existing definition differs."""
        catalog.create_table(spark, self.name, self.columns, self.partition_by)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the partitions registered in the catalog."""
        return catalog.read_current_table(spark, self.name)

    def read_folder(self, spark: SparkSession) -> DataFrame:
        """Read all rows in the table directory, including unregistered partitions."""
        return spark.read.schema(self.columns).parquet(
            catalog.get_table_location(spark, self.name)
        )

    def append(self, rows: DataFrame, replay: bool) -> list[Partition]:
        """:meth:`write` rows, then register their partitions in the catalog and return them."""
        partitions = self.write(rows, replay).partitions
        catalog.add_partitions(
            rows.sparkSession, self.name, self.partition_by, partitions
        )
        return partitions

    def write(self, rows: DataFrame, replay: bool, **metrics: Column) -> WriteSummary:
        """Append ``rows`` to the table directory without updating the catalog.

        Columns are matched by position. The aggregates in ``metrics`` are computed over all input
        rows in the same pass. With ``replay``, rows written by an earlier attempt are skipped.
        """
        rows = bind_by_position(rows, self.columns)
        partition = struct(*(col(name).cast("string") for name in self.partition_by))
        aggregates = {"partitions": collect_set(partition), **metrics}
        exprs = [expr.alias(name) for name, expr in aggregates.items()]
        stats = (
            self._write_missing(rows, exprs) if replay else self._write_all(rows, exprs)
        )
        return WriteSummary(
            [tuple(values) for values in stats.pop("partitions")], stats
        )

    def _write_all(self, rows: DataFrame, agg_exprs: list[Column]) -> dict[str, Any]:
        observation = Observation()
        writer = (
            rows.hint("rebalance", *self.partition_by)
            .observe(observation, *agg_exprs)
            .write
        )
        # With the default attempt id, the commit would pick up task output from a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        location = catalog.get_table_location(rows.sparkSession, self.name)
        writer.partitionBy(*self.partition_by).parquet(location, mode="append")
        return dict(observation.get)

    def _write_missing(
        self, rows: DataFrame, agg_exprs: list[Column]
    ) -> dict[str, Any]:
        with cached(rows):
            stats = rows.agg(*agg_exprs).first().asDict()
            if stats["partitions"]:
                predicate = partition_filter(self.partition_by, stats["partitions"])
                existing = self.read_folder(rows.sparkSession).filter(predicate)
                self._write_all(
                    anti_join_null_safe(rows, existing, self.identity), agg_exprs
                )
        return stats
