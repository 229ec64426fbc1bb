"""Parquet tables in the session catalog, addressed as ``[catalog.]database.table``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import SchemaMismatchError, bind_by_position

# A partition is identified by its partition column values, as strings.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quoted(name: str) -> str:
    """Quote each part of a dotted name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = f" LOCATION {_to_sql_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{location_clause}")


def create_table(
    spark: SparkSession,
    name: str,
    columns: str,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
    location: str | None = None,
) -> None:
    """Create a Parquet table and its database if they do not exist.

    An existing table keeps its rows, but must match the given schema, partitioning and properties.
    Partition columns come last in ``columns``. Passing ``location`` creates an external table,
    so dropping it does not delete its files.
    """
    if spark.catalog.tableExists(quoted(name)):
        _validate_table_definition(spark, name, columns, partition_by, properties or {})
        return
    database = name.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(quoted(database)):
        create_database(spark, database)
    clauses = [f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}) USING parquet"]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if location:
        clauses.append(f"LOCATION {_to_sql_literal(location)}")
    if properties:
        pairs = (
            f"{_to_sql_literal(key)} = {_to_sql_literal(value)}"
            for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    spark.sql(" ".join(clauses))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists."""
    if spark.catalog.tableExists(quoted(name)):
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")


def is_same_table(spark: SparkSession, name: str, other: str) -> bool:
    """Return whether ``other`` resolves to the existing table ``name``."""
    if not spark.catalog.tableExists(quoted(other)):
        return False
    return _get_qualified_name(spark, name) == _get_qualified_name(spark, other)


def insert_rows(
    rows: DataFrame, name: str, columns: str, overwrite: bool = False
) -> None:
    """Insert ``rows`` by column position into an unpartitioned table, creating it if needed."""
    aligned_df = bind_by_position(rows, columns)
    create_table(rows.sparkSession, name, columns)
    aligned_df.write.insertInto(quoted(name), overwrite)


def rebuild_bucketed(
    rows: DataFrame, name: str, keys: Sequence[str], buckets: int
) -> None:
    """Drop and recreate a table from ``rows``, bucketed by ``keys`` to avoid shuffling it in joins.

    The table is created before any data is inserted. An interrupted ``saveAsTable`` would leave
    an orphaned directory that blocks the next attempt.
    """
    spark = rows.sparkSession
    drop_table(spark, name)
    spark.sql(
        f"CREATE TABLE {quoted(name)} ({rows.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({', '.join(map(quoted, keys))}) INTO {buckets} BUCKETS"
    )
    rows.repartition(buckets, *keys).write.insertInto(quoted(name))


def read_current_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, picking up writes from streams and other sessions."""
    spark.catalog.refreshTable(quoted(name))
    return spark.table(quoted(name))


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location."""
    return _describe_table(spark, name)["Location"]


def get_managed_location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location, raising ``ValueError`` if it is not a managed table."""
    details = _describe_table(spark, name)
    if details["Type"] != "MANAGED":
        raise ValueError(
            f"cannot replace files of {name}, which the catalog does not manage"
        )
    return details["Location"]


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").collect())


def get_partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return a table's partition column names."""
    names = [
        row.col_name for row in spark.sql(f"DESCRIBE TABLE {quoted(name)}").collect()
    ]
    return names[names.index("# col_name") + 1 :] if "# col_name" in names else []


def list_partitions(spark: SparkSession, name: str) -> list[Partition]:
    """Return the partitions registered in the catalog for a table."""
    return list(map(partition_at, list_partition_paths(spark, name)))


def list_partition_paths(spark: SparkSession, name: str) -> list[str]:
    """Return the registered partitions as paths relative to the table location."""
    return [row[0] for row in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()]


def partition_at(folder: str) -> Partition:
    """Parse a Hive-style ``column=value/...`` path into partition values."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/"))
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def add_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Register partitions in the catalog, skipping any that already exist."""
    if specs := _format_partition_specs(columns, partitions):
        spark.sql(f"ALTER TABLE {quoted(name)} ADD IF NOT EXISTS {' '.join(specs)}")


def drop_partitions(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    partitions: Iterable[Partition],
) -> None:
    """Drop partitions from a table, skipping any that do not exist."""
    if specs := _format_partition_specs(columns, partitions):
        spark.sql(f"ALTER TABLE {quoted(name)} DROP IF EXISTS {', '.join(specs)}")


def truncate(
    spark: SparkSession, name: str, columns: Sequence[str], partition: Partition
) -> None:
    """Truncate one partition of a managed table, or the whole table if ``columns`` is empty."""
    spec = _format_partition_specs(columns, [partition])[0] if columns else ""
    spark.sql(f"TRUNCATE TABLE {quoted(name)} {spec}")


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()
    return {row.col_name: row.data_type for row in metadata_rows}


def _get_qualified_name(spark: SparkSession, name: str) -> str:
    table = spark.catalog.getTable(quoted(name))
    return ".".join([table.catalog or "", *(table.namespace or ()), table.name]).lower()


def _format_partition_specs(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> list[str]:
    def format_spec(values: Partition) -> str:
        pairs = (
            f"{quoted(name)} = {_to_sql_literal(value)}"
            for name, value in zip(columns, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    return [format_spec(values) for values in partitions]


def _to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _validate_table_definition(
    spark: SparkSession,
    name: str,
    columns: str,
    partition_by: Sequence[str],
    properties: Mapping[str, str],
) -> None:
    actual_properties = get_table_properties(spark, name)
    schema = spark.table(quoted(name)).schema
    comparisons = (
        ("columns", schema.simpleString(), StructType.fromDDL(columns).simpleString()),
        ("partition columns", get_partition_columns(spark, name), list(partition_by)),
        (
            "properties",
            {key: actual_properties.get(key) for key in properties},
            dict(properties),
        ),
    )
    for label, actual, expected in comparisons:
        if actual != expected:
            raise SchemaMismatchError(
                f"table {name} has the {label} {actual}, not {expected}"
            )
