"""Replace partitions of a Parquet table so that an interrupted job can be safely rerun.

Assumes one writer per table at a time. An unpartitioned table is treated as one partition, ``()``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import filterfalse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, concat_ws, lit, nullif

from tallyhouse import files
from tallyhouse.sinks import catalog
from tallyhouse.sinks.catalog import Partition

# Readers skip folders whose name starts with an underscore.
STAGING_FOLDER = "_staged"


def count_rows_by_partition(
    rows: DataFrame, columns: Sequence[str]
) -> dict[Partition, int]:
    """Return the row count of each non-empty partition."""
    counts_df = rows.groupBy(*(col(name).cast("string") for name in columns)).count()
    return {tuple(row[:-1]): row[-1] for row in counts_df.collect()}


def partition_filter(columns: Sequence[str], partitions: Sequence[Partition]) -> Column:
    """Build a predicate on partition columns only, so Spark prunes all other partitions."""
    return _partition_key_expr(columns).isin(
        [_encode_partition_key(partition) for partition in partitions]
    )


def partition_index(columns: Sequence[str], partitions: Sequence[Partition]) -> Column:
    """Return the zero-based index of a row's partition in ``partitions``, or null if absent."""
    partition_keys = lit([_encode_partition_key(partition) for partition in partitions])
    return nullif(
        array_position(partition_keys, _partition_key_expr(columns)).cast("int") - 1,
        lit(-1),
    )


def _partition_key_expr(columns: Sequence[str]) -> Column:
    values = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    return concat_ws("\0", *values)


def _encode_partition_key(partition: Partition) -> str:
    return "\0".join(value or "" for value in partition)


def replace_partitions(
    rows: DataFrame,
    table: str,
    partitions: Sequence[Partition],
    validate_counts: Callable[[dict[Partition, int]], None] | None = None,
) -> None:
    """Overwrite ``partitions`` of a managed table with ``rows``, which may be derived from it.

    The rows are written once to a staging folder, which is marked ready after ``validate_counts``
    has checked the per-partition row counts. Each partition is then truncated through the catalog
    and the staged files are moved in. If the job is interrupted after writing the ready marker,
    :func:`recover_pending_replacements` completes the replacement.

    Only data files that existed at the start are replaced. Marker files are preserved, as are
    files that another job adds between an interruption and the next run.
    """
    spark = rows.sparkSession
    columns = catalog.get_partition_columns(spark, table)
    location = catalog.get_managed_location(spark, table)
    folders = [""]
    if columns:
        target_partitions = set(partitions)
        registered_paths = catalog.list_partition_paths(spark, table)
        folders = [
            folder
            for folder in registered_paths
            if catalog.partition_at(folder) in target_partitions
        ]

    def list_data_files() -> dict[str, list[str]]:
        files_by_folder = {
            folder: _names(spark, f"{location}/{folder}") for folder in folders
        }
        return {
            folder: list(filterfalse(_is_marker_file, names))
            for folder, names in files_by_folder.items()
        }

    if not all(files.exists(spark, f"{location}/{folder}") for folder in folders):
        raise ValueError(f"cannot replace partitions that lie outside {location}")
    files_to_replace = list_data_files()
    with files.work_folder(spark, _get_staging_path(location, bool(columns))) as stage:
        rows.write.partitionBy(*columns).parquet(f"{stage}/rows")
        if validate_counts:
            staged_df = spark.read.schema(rows.schema).parquet(f"{stage}/rows")
            validate_counts(count_rows_by_partition(staged_df, columns))
        if list_data_files() != files_to_replace:
            raise RuntimeError(
                f"another job wrote to {table} meanwhile; no file was replaced"
            )
        plan = {
            "columns": columns,
            "replaced": files_to_replace,
            "filled": _list_staged_partitions(spark, stage, columns),
        }
        files.write_json(spark, f"{stage}/plan.json", plan)
        files.touch(spark, f"{stage}/ready")
        _install(spark, table, location, stage)


def recover_pending_replacements(spark: SparkSession, table: str) -> None:
    """Complete any replacement that an earlier run staged but did not finish.

    That run's staging folder, which then holds no rows, is marked as installed and left in place.
    """
    location = catalog.get_table_location(spark, table)
    for is_partitioned in (True, False):
        for stage in files.list_dir(spark, _get_staging_path(location, is_partitioned)):
            if files.exists(spark, f"{stage}/ready"):
                _install(spark, table, location, stage)


def delete_rows(
    spark: SparkSession,
    table: str,
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    found: DataFrame | None = None,
) -> None:
    """Delete rows by rewriting their partitions. ``split`` returns ``(to_delete, to_retain)``.

    If the rows to delete are already known, pass them as ``found``; a subset of columns and
    duplicates are allowed. If it includes every partition column, the full table scan is skipped.

    Call :func:`recover_pending_replacements` before reading any data the deletion depends on.
    """
    columns = catalog.get_partition_columns(spark, table)
    df = catalog.read_current_table(spark, table)
    if found is None or not set(columns) <= set(found.columns):
        found, _ = split(df)
    counts = count_rows_by_partition(found, columns)
    if affected_partitions := [
        partition for partition, count in counts.items() if count
    ]:
        _, retained_df = split(
            df.filter(partition_filter(columns, affected_partitions))
        )
        if columns:
            # Rebalance so that each task does not write a small file to every partition.
            retained_df = retained_df.hint("rebalance", *columns)
        replace_partitions(retained_df.select(*df.columns), table, affected_partitions)


def _get_staging_path(location: str, is_partitioned: bool) -> str:
    """Return a table's staging path.

    Truncating an unpartitioned table clears its whole folder, so it uses a sibling folder instead.
    """
    parent, _, name = location.rpartition("/")
    return (
        f"{location}/{STAGING_FOLDER}"
        if is_partitioned
        else f"{parent}/{STAGING_FOLDER}/{name}"
    )


def _names(spark: SparkSession, folder: str) -> list[str]:
    return [path.rpartition("/")[2] for path in files.list_dir(spark, folder)]


def _is_marker_file(name: str) -> bool:
    return name.startswith("_")


def _list_staged_partitions(
    spark: SparkSession, stage: str, columns: Sequence[str]
) -> list[str]:
    """Return the relative paths of the staged partitions."""
    folders = [""]
    for _ in columns:
        folders = [
            f"{folder}/{name}".lstrip("/")
            for folder in folders
            for name in _names(spark, f"{stage}/rows/{folder}")
            if "=" in name
        ]
    return folders


def _install(spark: SparkSession, table: str, location: str, stage: str) -> None:
    """Commit the staged files to the table, one partition at a time.

    Files to preserve are moved to staging before the truncate, then moved back with the new files.
    This includes files an interrupted attempt already committed, so a retry is safe at any point.
    """
    plan = files.read_json(spark, f"{stage}/plan.json")
    columns = plan["columns"]
    files_to_replace = plan["replaced"]
    folders = sorted({*files_to_replace, *plan["filled"]})
    if columns:
        catalog.add_partitions(
            spark, table, columns, map(catalog.partition_at, folders)
        )
    for folder in folders:
        target_path = f"{location}/{folder}"
        staged_path = f"{stage}/rows/{folder}"
        staged_files = set(_names(spark, staged_path))
        for name in set(_names(spark, target_path)).difference(
            staged_files, files_to_replace.get(folder, ())
        ):
            files.rename(spark, f"{target_path}/{name}", f"{staged_path}/{name}")
            staged_files.add(name)
        catalog.truncate(spark, table, columns, catalog.partition_at(folder))
        for name in sorted(staged_files, key=_is_marker_file):
            files.rename(spark, f"{staged_path}/{name}", f"{target_path}/{name}")
        if columns and not staged_files:
            catalog.drop_partitions(
                spark, table, columns, [catalog.partition_at(folder)]
            )
    spark.catalog.refreshTable(catalog.quoted(table))
    files.rename(spark, f"{stage}/ready", f"{stage}/installed")
