"""Convert between wide rows and the binary cells of a wide-column store.

A wide row is a key followed by one struct per column family. A cell is a ``row_key``,
``col_family`` and ``qualifier`` with a binary ``cell_value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.cell_bytes import NULL_MARKER, from_cell_bytes, to_cell_bytes

CELL_KEY = ("row_key", "col_family", "qualifier")


def cell_value(
    family: StructField, field: StructField, null_marker: str = NULL_MARKER
) -> Column:
    """Encode one field of a wide row as bytes, or return null if its column family is null."""
    family_struct = col(family.name)
    encoded = to_cell_bytes(family_struct[field.name], field.dataType, null_marker)
    return when(family_struct.isNotNull(), encoded)


def to_cells(wide_rows: DataFrame, null_marker: str = NULL_MARKER) -> DataFrame:
    """Unpivot wide rows into one cell per field, skipping null column families."""
    key_field, *families = wide_rows.schema
    cell_structs = [
        struct(
            lit(family.name).alias("col_family"),
            lit(field.name).alias("qualifier"),
            cell_value(family, field, null_marker).alias("cell_value"),
        )
        for family in families
        for field in family.dataType
    ]
    cells = wide_rows.select(
        col(key_field.name).alias("row_key"), inline(array(*cell_structs))
    )
    return cells.filter(col("cell_value").isNotNull())


def get_latest_cells(versions: DataFrame) -> DataFrame:
    """Return the latest value of each cell by ``written_at``."""
    return versions.groupBy(*CELL_KEY).agg(
        max_by("cell_value", "written_at").alias("cell_value")
    )


def latest_value_aggregates(
    family: str, schema_ddl: str, null_marker: str = NULL_MARKER
) -> list[Column]:
    """Build aggregates that decode a row's latest value for each ``schema_ddl`` field in a family.

    If the latest version cannot be decoded, the result is null rather than an older value.
    """
    agg_exprs = []
    for field in StructType.fromDDL(schema_ddl):
        matches_field = (col("col_family") == family) & (col("qualifier") == field.name)
        decoded = from_cell_bytes(col("cell_value"), field.dataType, null_marker)
        written_at = when(matches_field, col("written_at"))
        agg_exprs.append(
            max_by(when(matches_field, decoded), written_at).alias(field.name)
        )
    return agg_exprs


def scan_family(
    versions: DataFrame, family: str, schema_ddl: str, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Return a typed row for each key with at least one ``schema_ddl`` field in the family."""
    qualifiers = StructType.fromDDL(schema_ddl).names
    matching_cells = versions.filter(
        (col("col_family") == family) & col("qualifier").isin(qualifiers)
    )
    return matching_cells.groupBy("row_key").agg(
        *latest_value_aggregates(family, schema_ddl, null_marker)
    )


def profile_cells(
    versions: DataFrame, family: str, schema_ddl: str, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Compute cell counts, version counts and byte sizes per column family and qualifier.

    For fields in ``schema_ddl``, ``unreadable`` counts cells whose latest bytes are neither a valid
    value nor an encoded null; a scan returns these as null. The count is null for other qualifiers.
    """
    value = col("cell_value")
    num_bytes = length("cell_value")
    is_unreadable = lit(None).cast("boolean")
    for field in StructType.fromDDL(schema_ddl):
        matches_field = (col("col_family") == family) & (col("qualifier") == field.name)
        decoded = from_cell_bytes(value, field.dataType, null_marker)
        fails_round_trip = to_cell_bytes(decoded, field.dataType, null_marker) != value
        is_unreadable = when(matches_field, fails_round_trip).otherwise(is_unreadable)
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("versions", "bytes", "live_bytes", "unreadable")
    )
    return (
        versions.groupBy(*CELL_KEY)
        .agg(
            count("*").alias("versions"),
            F.sum(num_bytes).alias("bytes"),
            max_by(num_bytes, "written_at").alias("live_bytes"),
            max_by(is_unreadable.cast("int"), "written_at").alias("unreadable"),
        )
        .groupBy("col_family", "qualifier")
        .agg(count("*").alias("cells"), *sum_exprs)
    )


def flatten_families(wide_rows: DataFrame) -> DataFrame:
    """Flatten all column family structs into top-level columns after the row key."""
    key_col, *families = wide_rows.columns
    return wide_rows.select(key_col, *(f"{family}.*" for family in families))


def hex_encode_cells(cells: DataFrame) -> DataFrame:
    """Encode cell values as upper-case hex in ``value_hex``."""
    return cells.select(*CELL_KEY, F.hex("cell_value").alias("value_hex"))
