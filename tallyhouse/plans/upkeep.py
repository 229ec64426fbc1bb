"""Table maintenance plans: user erasure, rollback, republishing and column statistics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.jobs import deletions, profiling
from tallyhouse.jobs.publishing import publish_events
from tallyhouse.operators.decode import decode_events
from tallyhouse.plans import sql
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sinks import catalog

INACTIVE_SINCE = datetime(2024, 10, 28, tzinfo=timezone.utc)
RESTORE_TIME = datetime(2024, 11, 11, tzinfo=timezone.utc)
PROFILED_TABLES = ("user_log", "app_installs", "install_ids", "pvuv_rows")

INACTIVE_USER_ERASURE_SQL = f"""
WITH {sql.LOG_CTE},
due AS (SELECT user_id FROM log GROUP BY user_id HAVING max(ts) < TIMESTAMP '2024-10-28'),
keys AS (
    SELECT {sql.ROW_KEY} FROM (FROM app_installs UNION ALL BY NAME FROM install_ids)
    SEMI JOIN due USING (user_id)),
judged AS (
    SELECT 'user_log' AS table_name, user_id AS id, (id IN (FROM due)) IS TRUE AS gone FROM log
    UNION ALL SELECT 'app_installs', user_id, (user_id IN (FROM due)) IS TRUE FROM app_installs
    UNION ALL SELECT 'install_ids', user_id, (user_id IN (FROM due)) IS TRUE FROM install_ids
    UNION ALL SELECT 'install_cells', row_key, row_key IN (FROM keys) FROM install_cells)
SELECT table_name, count(*) FILTER (gone) AS rows_deleted, count(*) FILTER (NOT gone) AS rows_kept,
       count(DISTINCT id) FILTER (gone) AS ids_deleted,
       count(DISTINCT id) FILTER (NOT gone) AS ids_kept
FROM unnest(['user_log', 'app_installs', 'install_ids', 'install_cells']) names(table_name)
LEFT JOIN judged USING (table_name) GROUP BY table_name"""


def inactive_user_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = INACTIVE_SINCE
) -> DataFrame:
    """Delete inactive users from the event log, install tables and cell store."""
    workspace = Workspace(spark, data_dir)
    table_names = "user_log", "install_cells", "app_installs", "install_ids"
    events_table, cells_table, *install_tables = map(workspace.copy, table_names)
    return deletions.erase_inactive_users(
        spark, events_table, install_tables, cells_table, cutoff
    )


STORE_ROLLBACK_SQL = """
WITH versions AS (
    SELECT *, make_timestamp(epoch_us(written_at)) AS time, time > TIMESTAMP '2024-11-11' AS undone
    FROM install_cells)
SELECT row_key, col_family, qualifier, count(*) FILTER (undone) AS versions_undone,
       hex(arg_max(cell_value, time)) AS undone_hex, max(time) FILTER (NOT undone) AS restored_at,
       hex(arg_max(cell_value, time) FILTER (NOT undone)) AS restored_hex,
       CASE WHEN restored_at IS NULL THEN 'removed' WHEN restored_hex = undone_hex THEN 'same'
            ELSE 'restored' END AS outcome
FROM versions GROUP BY row_key, col_family, qualifier HAVING versions_undone > 0"""


def store_rollback(
    spark: SparkSession, data_dir: str, restore_time: datetime = RESTORE_TIME
) -> DataFrame:
    """Roll back the cell store to ``restore_time`` and return the affected cells."""
    table = Workspace(spark, data_dir).copy("install_cells")
    return deletions.roll_back_cells(spark, table, restore_time)


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event log as keyed JSON messages, then read them back and decode them."""
    workspace = Workspace(spark, data_dir)
    publish_events(spark, workspace.source("user_log"), workspace.table("behavior"))
    messages = catalog.read_current_table(spark, workspace.table("behavior"))
    return decode_events(
        messages, beside=[col("msg_key").cast("string").alias("key_text")]
    )


def warehouse_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the warehouse source tables and save the statistics."""
    workspace = Workspace(spark, data_dir)
    target = profiling.statistics_table(workspace.table("column_statistics"))
    profiling.profile_tables(
        spark, [workspace.source(name) for name in PROFILED_TABLES], target
    )
    return target.read(spark)
