"""Merge-on-read keyed tables for loads and micro-batches far smaller than the target partitions."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import StructType

from tallyhouse.schemas import SchemaMismatchError, bind_by_position
from tallyhouse.sinks import catalog
from tallyhouse.sinks.keyed import PARTITION_COLUMN, KeyedTable, Layout
from tallyhouse.sinks.partitions import recover_pending_replacements

BATCH_NO_COLUMN = "batch_no"

# Half an hour at one batch every 20 seconds.
BATCHES_PER_MERGE = 90

# Streams compact incrementally, so that no micro-batch waits for a full table rewrite.
BUCKETS_PER_BATCH = 2

_DEFINITION_PROPERTY = "buffered.definition"


@dataclass(frozen=True)
class BufferedTable:
    """A merge-on-read keyed table whose upsert cost scales with batch size, not table size.

    Each batch of changes becomes a partition of the buffer table ``<name>_recent``. These are
    periodically compacted into the keyed base table ``<name>_settled``. The view ``name`` shows
    each key's current row: the greatest by ``order``, comma-separated SQL expressions that may use
    :data:`BATCH_NO_COLUMN`. To resolve columns independently instead, give a SQL aggregate for each
    in ``aggregates``. A current row that fails the SQL predicate ``present`` is a tombstone and
    deletes its key.

    Batch jobs call :meth:`load` and :meth:`merge`; streams call :meth:`upsert` and :meth:`settle`.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    layout: Layout
    order: str = BATCH_NO_COLUMN
    present: str = "true"
    batches_per_merge: int = BATCHES_PER_MERGE
    aggregates: tuple[str, ...] = ()

    @classmethod
    def find(cls, spark: SparkSession, name: str) -> BufferedTable:
        """Load an existing table by name from its definition in the catalog."""
        fields = json.loads(
            catalog.get_table_properties(spark, f"{name}_recent")[_DEFINITION_PROPERTY]
        )
        fields.update(
            keys=tuple(fields["keys"]), aggregates=tuple(fields["aggregates"])
        )
        return cls(name, **fields | {"layout": Layout(**fields["layout"])})

    @property
    def settled(self) -> KeyedTable:
        """The base table, which holds the rows as of the last compaction."""
        return KeyedTable(f"{self.name}_settled", self.columns, self.keys, self.layout)

    @property
    def recent(self) -> str:
        """The name of the buffer table, which holds the batches since the last compaction."""
        return f"{self.name}_recent"

    def create(self, spark: SparkSession) -> BufferedTable:
        """Create both tables and the view if needed; fail if the existing definitions differ."""
        exists = spark.catalog.tableExists
        if exists(catalog.quoted(self.name)) and not exists(
            catalog.quoted(self.recent)
        ):
            raise SchemaMismatchError(
                f"{self.name} exists and is not a table of this kind"
            )
        self.settled.create(spark)
        fields = {key: value for key, value in asdict(self).items() if key != "name"}
        properties = {_DEFINITION_PROPERTY: json.dumps(fields)}
        ddl = f"{self.columns}, {BATCH_NO_COLUMN} BIGINT"
        catalog.create_table(spark, self.recent, ddl, [BATCH_NO_COLUMN], properties)
        spark.sql(f"""
            CREATE OR REPLACE VIEW {catalog.quoted(self.name)} AS
            SELECT {", ".join(self._names)} FROM (
                SELECT {", ".join([*self.keys, *self._winning_values()])} FROM (
                    SELECT * EXCEPT ({PARTITION_COLUMN}), -1 AS {BATCH_NO_COLUMN}
                    FROM {catalog.quoted(self.settled.name)}
                    UNION ALL SELECT * FROM {catalog.quoted(self.recent)})
                GROUP BY {", ".join(self.keys)})
            WHERE {self.present}
            """)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        if not self.batches(spark):
            return self.settled.read(spark)
        return self.current(self.versions(spark))

    def get(self, spark: SparkSession, *key: Any) -> DataFrame:
        """Look up the current row for ``key``, if any, scanning only one base table partition."""
        recent = catalog.read_current_table(spark, self.recent)
        for name, value in zip(self.keys, key, strict=True):
            recent = recent.filter(col(name) == value)
        return self.current(_union_with_recent(self.settled.get(spark, *key), recent))

    def batches(self, spark: SparkSession) -> list[int]:
        """Return the sorted numbers of the batches committed since the last compaction."""
        return sorted(
            int(batch_no) for (batch_no,) in catalog.list_partitions(spark, self.recent)
        )

    def versions(
        self, spark: SparkSession, predicate: Column | None = None
    ) -> DataFrame:
        """Return all row versions, optionally filtered by a predicate on :data:`PARTITION_COLUMN`.

        Filter the result by key before calling :meth:`current` to avoid shuffling unneeded rows.
        """
        recent = catalog.read_current_table(spark, self.recent)
        if predicate is not None:
            recent = (
                recent.withColumn(PARTITION_COLUMN, self.settled.part())
                .filter(predicate)
                .drop(PARTITION_COLUMN)
            )
        return _union_with_recent(self.settled.read(spark, predicate), recent)

    def current(self, versions: DataFrame) -> DataFrame:
        """Resolve the output of :meth:`versions` to one row per key and drop tombstones."""
        return self._winners(versions).filter(self.present)

    def load(self, changes: DataFrame) -> None:
        """Load changes, one row per key, without modifying any existing file.

        Columns are matched by position. The initial load has nothing to merge with, so it is
        written directly to the base table.
        """
        spark = changes.sparkSession
        recover_pending_replacements(spark, self.settled.name)
        batch_numbers = self.batches(spark)
        if not batch_numbers and self.settled.is_empty(spark):
            self.settled.upsert(changes)
        else:
            self._add(
                bind_by_position(changes, self.columns),
                max(batch_numbers, default=0) + 1,
            )

    def merge(self, spark: SparkSession) -> None:
        """Compact all buffered batches into the base table without changing the current rows.

        Superseded rows are dropped, and each remaining row is written once.
        """
        batch_numbers = self.batches(spark)
        self._merge_batches(spark, batch_numbers)
        self._drop_batches(spark, batch_numbers)

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Atomically upsert a micro-batch, matching columns by position.

        A stream's first batch contains its whole backlog, so it is merged immediately.
        """
        spark = changes.sparkSession
        changes = bind_by_position(changes, self.columns).withColumn(
            BATCH_NO_COLUMN, lit(batch_no)
        )
        if batch_no == 0:
            self.merge(spark)
            self._merge(changes)
        else:
            self._add(self._winners(changes), batch_no)

    def settle(self, spark: SparkSession, next_batch_no: int) -> None:
        """Run one incremental compaction step. Call this in every batch, before reading the table.

        The batches from one cycle are compacted during the next, a few buckets at a time.
        """
        recover_pending_replacements(spark, self.settled.name)
        num_steps = min(
            math.ceil(self.layout.buckets / BUCKETS_PER_BATCH), self.batches_per_merge
        )
        step = (next_batch_no - 1) % self.batches_per_merge
        if step < num_steps:
            batches_to_merge = [
                n for n in self.batches(spark) if n < next_batch_no - step
            ]
            bucket = zeroifnull(self.settled.part().try_cast("int"))
            self._merge_batches(spark, batches_to_merge, bucket % num_steps == step)
            if step == num_steps - 1:
                self._drop_batches(spark, batches_to_merge)

    @cached_property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    def _winning_values(self) -> list[str]:
        value_cols = [name for name in self._names if name not in self.keys]
        current_row = f"max_by(struct({', '.join(value_cols)}), struct({self.order}))"
        aggregates = self.aggregates or [f"{current_row}.{name}" for name in value_cols]
        return [
            f"{sql} AS {name}" for sql, name in zip(aggregates, value_cols, strict=True)
        ]

    def _winners(self, versions: DataFrame) -> DataFrame:
        agg_exprs = map(expr, self._winning_values())
        return versions.groupBy(*self.keys).agg(*agg_exprs).select(*self._names)

    def _merge(self, versions: DataFrame) -> None:
        self.settled.merge(
            versions, lambda base, new: self.current(_union_with_recent(base, new))
        )

    def _add(self, df: DataFrame, batch_no: int) -> None:
        spark = df.sparkSession
        path = f"{catalog.get_table_location(spark, self.recent)}/{BATCH_NO_COLUMN}={batch_no}"
        df.write.parquet(path, mode="overwrite")
        catalog.add_partitions(
            spark, self.recent, [BATCH_NO_COLUMN], [(str(batch_no),)]
        )

    def _merge_batches(
        self,
        spark: SparkSession,
        batch_numbers: list[int],
        predicate: Column | bool = True,
    ) -> None:
        if batch_numbers:
            recent = catalog.read_current_table(spark, self.recent)
            self._merge(
                recent.filter(col(BATCH_NO_COLUMN).isin(batch_numbers) & predicate)
            )

    def _drop_batches(self, spark: SparkSession, batch_numbers: list[int]) -> None:
        # Drop the oldest first, so batches left after an interruption can safely be merged again.
        for batch_no in batch_numbers:
            catalog.drop_partitions(
                spark, self.recent, [BATCH_NO_COLUMN], [(str(batch_no),)]
            )


def _union_with_recent(base: DataFrame, recent: DataFrame) -> DataFrame:
    return base.withColumn(BATCH_NO_COLUMN, lit(-1)).unionByName(recent)
