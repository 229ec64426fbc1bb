"""Input table schemas and schema validation helpers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import DataType, NullType, StructType

EVENT = (
    "user_id STRING, item_id STRING, category_id STRING, behavior STRING, ts TIMESTAMP"
)
MESSAGE = (
    "msg_offset BIGINT, partition_id BIGINT, topic STRING, msg_key BINARY, payload BINARY, "
    "ts TIMESTAMP, ts_type INT"
)
DECODED_MESSAGE = f"partition_id BIGINT, msg_offset BIGINT, {EVENT}"
INSTALL = "seq BIGINT, user_id STRING, device_id STRING, package_name STRING, first_install_time BIGINT"
INSTALL_WITH_IDS = f"{INSTALL}, unique_id_md5 STRING, unique_id STRING"
CELL = "row_key STRING, col_family STRING, qualifier STRING, cell_value BINARY"
CELL_VERSION = f"{CELL}, written_at TIMESTAMP"
TRAFFIC = "dt STRING, pv BIGINT, uv BIGINT"
TRAFFIC_REVISION = f"seq BIGINT, {TRAFFIC}"
TRAFFIC_FAMILIES = "dt STRING, family1 STRUCT<pv: BIGINT>, family2 STRUCT<uv: BIGINT>"
FAMILY_WRITE = f"seq BIGINT, {TRAFFIC_FAMILIES}"
TEXT_LINE = "line_text STRING"

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or stored table does not match the schema that a job declares."""


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(f"SELECT CAST(NULL AS STRUCT<{ddl}>) AS blank LIMIT 0").select(
        "blank.*"
    )


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few JSON-serializable records without using Python workers."""
    parsed = from_json(lit(json.dumps(records)), f"ARRAY<STRUCT<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def require_columns(df: DataFrame, expected_ddl: str) -> DataFrame:
    """Select the expected columns, raising if one is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    schema = StructType.fromDDL(expected_ddl)
    for field in schema:
        expected = field.dataType.simpleString()
        if actual_types.get(field.name) != expected:
            actual = actual_types.get(field.name, "missing")
            raise SchemaMismatchError(
                f"column {field.name} must be {expected} but is {actual}"
            )
    return df.select(*schema.names)


def bind_by_position(df: DataFrame, target_ddl: str) -> DataFrame:
    """Rename and cast columns to match ``target_ddl`` by position, like ``INSERT ... SELECT``.

    Struct fields are also matched by position. Type widening is allowed; a column or field count
    mismatch, or a potentially lossy cast, is rejected before anything is written.
    """
    schema = StructType.fromDDL(target_ddl)
    _check_assignable(df.schema, schema, "the row")
    casts = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in schema
    )
    return df.toDF(*schema.names).selectExpr(*casts)


def _check_assignable(source: DataType, target: DataType, name: str) -> None:
    if isinstance(source, StructType) and isinstance(target, StructType):
        if len(source) != len(target):
            raise SchemaMismatchError(
                f"{name} takes {len(target)} fields but got {len(source)}"
            )
        for actual, expected in zip(source, target):
            _check_assignable(actual.dataType, expected.dataType, expected.name)
        return
    actual = source.simpleString()
    expected = target.simpleString()
    if not (
        isinstance(source, NullType)
        or expected in {actual, *_WIDER_TYPES.get(actual, ())}
    ):
        raise SchemaMismatchError(f"{name} is {expected} and cannot take {actual}")
