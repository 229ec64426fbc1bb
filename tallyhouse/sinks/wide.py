"""Wide-column tables: a string row key followed by one struct per column family.

A write replaces the column families it contains and leaves the row's other families unchanged.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, isnotnull, struct, when
from pyspark.sql.types import StructType

from tallyhouse.functions.keys import is_non_empty
from tallyhouse.schemas import bind_by_position
from tallyhouse.sinks import catalog
from tallyhouse.sinks.buffered import BATCH_NO_COLUMN, BufferedTable
from tallyhouse.sinks.keyed import DEFAULT_BUCKETS, hash_layout


@dataclass(frozen=True)
class WideTarget(ABC):
    """Storage-independent base class for wide-column tables. Later loads override earlier ones."""

    name: str
    columns: str

    @cached_property
    def key(self) -> str:
        """The name of the row key column."""
        return StructType.fromDDL(self.columns).names[0]

    @cached_property
    def families(self) -> list[str]:
        """The names of the column families."""
        return StructType.fromDDL(self.columns).names[1:]

    @abstractmethod
    def create(self, spark: SparkSession) -> WideTarget:
        """Prepare the table for loading."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the row key and column families of every row."""

    def load(self, writes_df: DataFrame, quarantine_table: str | None = None) -> None:
        """Apply writes whose columns are, in order, a sequence number, the key and family structs.

        A null struct leaves its family unchanged. For each key and family, the write with the
        highest sequence number is kept, with ties broken by the greatest values. Writes with a null
        or empty key are rejected; ``quarantine_table``, if given, is overwritten with them.
        """
        schema = f"seq BIGINT, {self.columns}"
        writes_df = bind_by_position(writes_df, schema)
        if quarantine_table:
            missing_key_df = writes_df.filter(~is_non_empty(self.key))
            catalog.insert_rows(
                missing_key_df, quarantine_table, schema, overwrite=True
            )
        has_family = array_contains(array(*map(isnotnull, self.families)), True)
        valid_df = writes_df.filter(is_non_empty(self.key) & has_family)
        self._store(self._winners(valid_df))

    def load_in_pieces(self, writes_df: DataFrame, num_batches: int) -> None:
        """Apply ``writes_df`` in ``num_batches`` roughly equal batches, in ascending ``seq`` order.

        Each batch is committed independently, so a failure late in a long log loses little work.
        """
        probabilities = [i / num_batches for i in range(1, num_batches)]
        for boundary in (
            writes_df.approxQuantile("seq", probabilities, 0.1 / num_batches)
            if probabilities
            else ()
        ):
            self.load(writes_df.filter(col("seq") < int(boundary)))
            writes_df = writes_df.filter(col("seq") >= int(boundary))
        self.load(writes_df)

    @abstractmethod
    def _store(self, latest_df: DataFrame) -> None:
        """Write the deduplicated column families returned by :meth:`_winners`."""

    def _winners(self, writes_df: DataFrame) -> DataFrame:
        """Return each family's latest value and sequence number (``<family>_seq``) per key."""
        write_struct = struct("seq", *self.families)
        latest_exprs = (
            F.max(when(isnotnull(name), write_struct)).alias(name)
            for name in self.families
        )
        return (
            writes_df.groupBy(self.key)
            .agg(*latest_exprs)
            .select(
                self.key,
                *(col(name)[name].alias(name) for name in self.families),
                *(col(name)["seq"].alias(f"{name}_seq") for name in self.families),
            )
        )


@dataclass(frozen=True)
class WideTable(WideTarget):
    """A wide-column Parquet table with ``buckets`` partitions. A load writes only incoming keys."""

    buckets: int = DEFAULT_BUCKETS

    def create(self, spark: SparkSession) -> WideTable:
        """Create the table if needed; fail if its existing definition differs."""
        self._table().create(spark)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the row key and column families of every row."""
        return self._table().read(spark).select(self.key, *self.families)

    def get(self, spark: SparkSession, key: Column | str) -> DataFrame:
        """Look up the row with the given key, if any."""
        return self._table().get(spark, key).select(self.key, *self.families)

    def merge(self, spark: SparkSession) -> None:
        """Compact the buffered loads into the base table to speed up reads."""
        self._table().merge(spark)

    def _table(self) -> BufferedTable:
        layout = hash_layout(self.key, self.buckets)
        aggregates = tuple(self._aggregates())
        columns = self._stored_columns()
        return BufferedTable(
            self.name, columns, (self.key,), layout, aggregates=aggregates
        )

    def _stored_columns(self) -> str:
        return self.columns

    def _aggregates(self) -> list[str]:
        """Return SQL aggregates that select each column's latest value per key across loads."""
        return [
            f"max_by({name}, nvl2({name}, {BATCH_NO_COLUMN}, NULL))"
            for name in self.families
        ]

    def _store(self, latest_df: DataFrame) -> None:
        table = self._table()
        table.load(latest_df.select(*StructType.fromDDL(table.columns).names))


class SequencedWideTable(WideTable):
    """A wide-column table loaded in batches from a single sequenced write log.

    Each column family is stored with its sequence number, so batches may arrive out of order
    or be replayed.
    """

    def _stored_columns(self) -> str:
        return ", ".join(
            [self.columns, *(f"{name}_seq BIGINT" for name in self.families)]
        )

    def _aggregates(self) -> list[str]:
        value_exprs = [f"max_by({name}, {name}_seq)" for name in self.families]
        return [*value_exprs, *(f"max({name}_seq)" for name in self.families)]
