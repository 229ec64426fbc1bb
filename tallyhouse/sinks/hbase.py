"""Wide-column HBase tables accessed through Apache's ``hbase-spark`` connector.

The connector and the cluster's ``hbase-site.xml`` must be on the classpath. Values are serialized
here and passed to the connector as bytes, so the encoding matches that of a cell export.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.cell_bytes import NULL_MARKER, from_cell_bytes
from tallyhouse.operators.cells import cell_value
from tallyhouse.sinks.wide import WideTarget

CONNECTOR = "org.apache.hadoop.hbase.spark"


@dataclass(frozen=True)
class HBaseTable(WideTarget):
    """An existing HBase table and its column families. ``options`` pass through to the connector.

    Each row key's cells are written once per load, so task retries and reloads are idempotent.
    """

    null_marker: str = NULL_MARKER
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, spark: SparkSession) -> HBaseTable:
        """Do nothing; the table and its regions must be created with HBase tooling."""
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the row key and column families of every row. A family with no cells is null."""
        cells_df = spark.read.load(format=CONNECTOR, **self._connector_options())
        return cells_df.select(self.key, *map(self._decoded, self._family_types()))

    def _store(self, latest_df: DataFrame) -> None:
        cells = (
            cell_value(family, qualifier, self.null_marker).alias(
                _cell_column_name(family, qualifier)
            )
            for family in self._family_types()
            for qualifier in family.dataType
        )
        writer = latest_df.select(self.key, *cells).write
        writer.save(format=CONNECTOR, mode="append", **self._connector_options())

    def _decoded(self, family: StructField) -> Column:
        cells = [
            col(_cell_column_name(family, qualifier)) for qualifier in family.dataType
        ]
        values = (
            from_cell_bytes(cell, qualifier.dataType, self.null_marker).alias(
                qualifier.name
            )
            for cell, qualifier in zip(cells, family.dataType)
        )
        return when(coalesce(*cells).isNotNull(), struct(*values)).alias(family.name)

    def _family_types(self) -> list[StructField]:
        return StructType.fromDDL(self.columns).fields[1:]

    def _connector_options(self) -> dict[str, str]:
        column_mappings = (
            f"{_cell_column_name(family, qualifier)} BINARY {family.name}:{qualifier.name}"
            for family in self._family_types()
            for qualifier in family.dataType
        )
        return {
            "hbase.table": self.name,
            "hbase.columns.mapping": ", ".join(
                [f"{self.key} STRING :key", *column_mappings]
            ),
            "hbase.spark.use.hbasecontext": "false",
            **self.options,
        }


def _cell_column_name(family: StructField, qualifier: StructField) -> str:
    return f"{family.name}__{qualifier.name}"
