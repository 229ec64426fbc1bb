"""Streaming ingestion into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.times import partition_time
from tallyhouse.jobs import traffic
from tallyhouse.operators.cells import hex_encode_cells, to_cells
from tallyhouse.plans import sql
from tallyhouse.plans.workspace import Workspace
from tallyhouse.reports.topic import delivery_audit
from tallyhouse.sinks import catalog
from tallyhouse.sources.dataset import stream_table
from tallyhouse.streaming import landing

STREAM_LANDING_SQL = f"""
WITH {sql.DECODED_CTE} SELECT dt, 100::BIGINT AS pv, 200::BIGINT AS uv FROM decoded"""


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per topic event to a Parquet table, labelled with the event's hour."""
    workspace = Workspace(spark, data_dir)
    landing.land_hour_labels(
        spark, workspace.feed(), workspace.table("landed"), workspace.drain()
    ).wait()
    return catalog.read_current_table(spark, workspace.table("landed"))


PARTITIONED_LANDING_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT * EXCLUDE (dt), strftime(ts, '%Y-%m-%d') AS dt, strftime(ts, '%H') AS hr,
       date_trunc('hour', ts) AS partition_time
FROM decoded"""


def partitioned_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's events into a table partitioned by date and hour."""
    workspace = Workspace(spark, data_dir)
    landing.land_events(
        spark, workspace.feed(), workspace.table("events"), workspace.drain()
    ).wait()
    events = catalog.read_current_table(spark, workspace.table("events"))
    return events.withColumn("partition_time", partition_time())


LANDING_AUDIT_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT partition_id, count(*) AS messages, count(*) - count(reason) AS landed,
       count(reason) AS quarantined, 0::BIGINT AS missing, 0::BIGINT AS doubled,
       0::BIGINT AS unknown
FROM messages GROUP BY partition_id"""


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and reconcile offsets to check that each message was stored exactly once."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed()
    table = workspace.table("events")
    landing.land_events(spark, feed, table, workspace.drain()).wait()
    outputs = (
        catalog.read_current_table(spark, name) for name in (table, feed.quarantine)
    )
    return delivery_audit(feed.topic.read(spark), *outputs)


PARTITIONS_PUBLISHED_SQL = f"""
WITH {sql.DECODED_CTE},
hours AS (
    SELECT date_trunc('hour', ts) AS hour, count(*) AS event_count,
           max(max(ts)) OVER () > hour + INTERVAL 1 MINUTE AS ready
    FROM decoded GROUP BY 1)
SELECT strftime(hour, '%Y-%m-%d') AS dt, strftime(hour, '%H') AS hr, event_count,
       ready AS registered, ready AS has_marker
FROM hours"""


def partitions_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, commit hourly partitions when ready, and report catalog and marker status."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("events")
    landing.land_events(
        spark, workspace.feed(), table, workspace.drain(), landing.COMMIT_DELAY
    ).wait()
    return landing.get_publication_status(spark, table)


STREAM_DEDUPLICATE_SQL = f"""
WITH {sql.LOG_CTE} SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM log"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event log as a stream, dropping duplicates caused by producer retries."""
    workspace = Workspace(spark, data_dir)
    events = stream_table(spark, data_dir, "user_log")
    landing.start_deduplicated_landing(
        events, workspace.table("events"), workspace.drain()
    ).wait()
    return catalog.read_current_table(spark, workspace.table("events")).drop(
        "event_date"
    )


TOPIC_TO_WIDE_TABLE_SQL = f"""
WITH {sql.DECODED_CTE}, totals AS (SELECT dt, {sql.PV_UV} FROM decoded GROUP BY dt)
SELECT dt AS row_key, 'family1' AS col_family, 'pv' AS qualifier,
       lpad(hex(pv), 16, '0') AS value_hex FROM totals
UNION ALL SELECT dt, 'family2', 'uv', lpad(hex(uv), 16, '0') FROM totals"""


def topic_to_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, load hourly aggregates into a wide-column table, and return its cells."""
    workspace = Workspace(spark, data_dir)
    target = traffic.wide_traffic_table(workspace.table("served"))
    events_table = workspace.table("events")
    totals_table = workspace.table("totals")
    traffic.topic_to_wide_table(
        spark,
        workspace.feed(),
        events_table,
        totals_table,
        target,
        workspace.path("checkpoint"),
    )
    return hex_encode_cells(to_cells(target.read(spark)))
