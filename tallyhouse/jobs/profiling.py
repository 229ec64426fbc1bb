"""Compute and store column statistics for data quality checks and load sizing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    unix_micros,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    TimestampType,
)

from tallyhouse.operators.sketches import build_hll_sketch
from tallyhouse.sinks import catalog
from tallyhouse.sinks.keyed import KeyedTable, Layout

# An HLL sketch with 2**14 buckets estimates distinct counts with a standard error under 1%.
HLL_LG_CONFIG_K = 14


def statistics_table(name: str) -> KeyedTable:
    """Define a table with one row per profiled column, partitioned by table name."""
    schema = (
        "table_name STRING, column_name STRING, row_count BIGINT, null_count BIGINT, "
        "min_value STRING, max_value STRING, max_bytes BIGINT, distinct_estimate BIGINT"
    )
    return KeyedTable(name, schema, ("table_name", "column_name"), Layout("table_name"))


def profile_tables(
    spark: SparkSession, tables: Sequence[str], target: KeyedTable
) -> None:
    """Profile each table in a single scan and replace its statistics, keyed by unqualified name.

    Min and max values are stored as strings, with timestamps in epoch microseconds and binary
    values in hex. Nested columns get only row and null counts.
    """
    names = [table.rpartition(".")[2] for table in tables]
    if len(set(names)) < len(names):
        raise ValueError("tables of the same name need separate tables of statistics")
    profiles = (
        _profile_table(catalog.read_current_table(spark, t), name)
        for t, name in zip(tables, names)
    )
    target.create(spark).merge(
        reduce(DataFrame.union, profiles), lambda existing, updates: updates
    )


def _profile_table(df: DataFrame, table_name: str) -> DataFrame:
    column_stats = df.agg(array(*map(_column_statistics, df.schema)).alias("columns"))
    return column_stats.select(lit(table_name).alias("table_name"), inline("columns"))


def _column_statistics(field: StructField) -> Column:
    quoted_name = "`" + field.name.replace("`", "``") + "`"
    data_type = field.dataType
    min_value = max_value = max_bytes = distinct_estimate = lit(None)
    if isinstance(data_type, AtomicType):
        min_value = F.min(quoted_name)
        max_value = F.max(quoted_name)
        distinct_estimate = hll_sketch_estimate(
            build_hll_sketch(quoted_name, HLL_LG_CONFIG_K)
        )
    if isinstance(data_type, StringType):
        max_bytes = F.max(octet_length(quoted_name))
    if encode := {TimestampType(): unix_micros, BinaryType(): F.hex}.get(data_type):
        min_value = encode(min_value)
        max_value = encode(max_value)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(isnull(quoted_name)).alias("null_count"),
        min_value.cast("string").alias("min_value"),
        max_value.cast("string").alias("max_value"),
        max_bytes.cast("bigint").alias("max_bytes"),
        distinct_estimate.cast("bigint").alias("distinct_estimate"),
    )
