"""Jobs that delete rows from stored tables: user erasure and cell store rollback.

Only the affected partitions are rewritten. The catalog removes the old files, so the tables must
be managed tables. Both jobs are safe to rerun after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from tallyhouse import schemas
from tallyhouse.functions.keys import install_key
from tallyhouse.operators.cells import CELL_KEY
from tallyhouse.scratch import ScratchSpace, materialize
from tallyhouse.sinks import catalog
from tallyhouse.sinks.partitions import delete_rows, recover_pending_replacements
from tallyhouse.sources.warehouse import scan_table

ERASURE_REPORT_SCHEMA = "table_name STRING, rows_deleted BIGINT, rows_kept BIGINT, ids_deleted BIGINT, ids_kept BIGINT"

# Number of table rows represented by each entry in a summary of rows to delete.
_ROW_COUNT_COLUMN = "_rows"


def erase_inactive_users(
    spark: SparkSession,
    events_table: str,
    install_tables: Sequence[str],
    cells_table: str,
    cutoff: datetime,
) -> DataFrame:
    """Erase users whose events all precede ``cutoff``, and return deletion statistics per table.

    Deletes their rows from ``events_table`` and ``install_tables``, and all cells under their
    installs' row keys from ``cells_table``. Dependent tables are processed first (cells, installs,
    then events), so a rerun after an interruption can still find all remaining rows.

    The scans that identify the users and their row keys also count the rows to delete.
    """
    for table in (events_table, *install_tables, cells_table):
        recover_pending_replacements(spark, table)
    with ScratchSpace(spark, "erasure") as scratch:
        events = scan_table(spark, events_table, schemas.EVENT).dropna(subset="user_id")
        activity = events.groupBy("user_id").agg(
            F.max("ts").alias("ts"), count("*").alias(_ROW_COUNT_COLUMN)
        )
        event_counts = scratch.save(activity.filter(col("ts") < cutoff).drop("ts"))
        inactive_users = event_counts.select("user_id")
        user_installs = [
            scratch.save(_find_user_installs(table, inactive_users))
            for table in install_tables
        ]
        row_keys = scratch.save(
            reduce(DataFrame.union, user_installs).select("row_key").distinct()
        )
        cell_counts = scratch.save(_count_cell_versions(cells_table, row_keys))

        stats = [_delete_rows(cells_table, row_keys, cell_counts)]
        stats += [
            _delete_rows(t, inactive_users, df.drop("row_key"))
            for t, df in zip(install_tables, user_installs)
        ]
        stats.append(_delete_rows(events_table, inactive_users, event_counts))
    return schemas.create_literal_df(spark, stats, ERASURE_REPORT_SCHEMA)


def roll_back_cells(
    spark: SparkSession, table: str, restore_time: datetime
) -> DataFrame:
    """Delete cell versions written after ``restore_time``, and return one row per affected cell.

    Each row has the ``versions_undone`` count, the latest deleted value, the timestamp and value of
    the version that is now current, and an ``outcome``: ``removed``, ``same`` or ``restored``.
    """
    recover_pending_replacements(spark, table)
    is_newer = isnotnull("written_at") & (col("written_at") > restore_time)
    latest_value = F.hex(max_by("cell_value", "written_at"))
    newer_by_cell = (
        scan_table(spark, table, schemas.CELL_VERSION)
        .filter(is_newer)
        .groupBy(*CELL_KEY)
    )
    reverted = newer_by_cell.agg(
        count("*").alias("versions_undone"), latest_value.alias("undone_hex")
    )
    reverted = materialize(reverted, "undone-cells")
    delete_rows(
        spark, table, lambda rows: (rows.filter(is_newer), rows.filter(~is_newer))
    )

    restored = (
        catalog.read_current_table(spark, table)
        .join(reverted, list(CELL_KEY), "left_semi")
        .groupBy(*CELL_KEY)
        .agg(
            F.max("written_at").alias("restored_at"), latest_value.alias("restored_hex")
        )
    )
    outcome = (
        when(col("restored_at").isNull(), "removed")
        .when(col("restored_hex") == col("undone_hex"), "same")
        .otherwise("restored")
    )
    return reverted.join(restored, list(CELL_KEY), "left").withColumn(
        "outcome", outcome
    )


def _find_user_installs(table: str, users: DataFrame) -> DataFrame:
    """Return the user ID, row key and a row count of 1 for each install belonging to ``users``."""
    matched, _ = _split_by_ids(
        users, scan_table(users.sparkSession, table, schemas.INSTALL)
    )
    return matched.select(
        "user_id", install_key().alias("row_key"), lit(1).alias(_ROW_COUNT_COLUMN)
    )


def _count_cell_versions(table: str, row_keys: DataFrame) -> DataFrame:
    """Count the cell versions per partition for each of the given ``row_keys``."""
    spark = row_keys.sparkSession
    matched, _ = _split_by_ids(row_keys, catalog.read_current_table(spark, table))
    group_columns = sorted({"row_key", *catalog.get_partition_columns(spark, table)})
    return matched.groupBy(*group_columns).agg(count("*").alias(_ROW_COUNT_COLUMN))


def _delete_rows(table: str, ids: DataFrame, delete_counts: DataFrame) -> dict:
    """Delete rows matching ``ids``; return the ``delete_counts`` totals and the remaining counts."""
    spark = ids.sparkSession
    id_count = count_distinct(*ids.columns)
    rows_deleted, ids_deleted = delete_counts.agg(
        zeroifnull(F.sum(_ROW_COUNT_COLUMN)), id_count
    ).first()
    delete_rows(
        spark,
        table,
        partial(_split_by_ids, ids),
        found=delete_counts.drop(_ROW_COUNT_COLUMN),
    )
    rows_kept, ids_kept = (
        catalog.read_current_table(spark, table).agg(count("*"), id_count).first()
    )
    return {
        "table_name": table.rpartition(".")[2],
        "rows_deleted": rows_deleted,
        "rows_kept": rows_kept,
        "ids_deleted": ids_deleted,
        "ids_kept": ids_kept,
    }


def _split_by_ids(ids: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that match ``ids`` and those that do not.

    Both inputs are stored tables, so adaptive query execution can handle skewed join keys.
    """
    return rows.join(ids, ids.columns, "left_semi"), rows.join(
        ids, ids.columns, "left_anti"
    )
