"""Basic table operations: scans, inserts, extracts, SQL on temporary views and synthetic data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs.warehouse import extract_purchases
from tallyhouse.plans import sql
from tallyhouse.plans.workspace import Workspace, behavior_topic
from tallyhouse.sinks import catalog
from tallyhouse.sources import generator
from tallyhouse.sources.dataset import read_table
from tallyhouse.sources.warehouse import register_event_view, scan_table
from tallyhouse.streaming.landing import to_hour_labelled_rows
from tallyhouse.streaming.runtime import start_append

CATALOG_SCAN_SQL = "SELECT * FROM app_installs"


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the install table by its fully qualified name and validate its schema."""
    table = f"{spark.catalog.currentCatalog()}.{Workspace(spark, data_dir).source('app_installs')}"
    return scan_table(spark, table, schemas.INSTALL)


SESSION_TABLE_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT behavior, {sql.PV_UV}, max(ts) AS last_ts FROM decoded GROUP BY behavior"""


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the topic's events as a temporary view and query traffic per behavior in SQL."""
    register_event_view(spark, "topic_events", behavior_topic(data_dir))
    return spark.sql("""
        SELECT behavior, count(*) AS pv, count(DISTINCT user_id) AS uv, max(ts) AS last_ts
        FROM topic_events GROUP BY behavior
        """)


INSERT_SELECT_SQL = (
    f"WITH {sql.LOG_CTE} SELECT dt, 100::BIGINT AS pv, 200::BIGINT AS uv FROM log"
)


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hour-labelled landing table from the event log, matching columns by position."""
    table = Workspace(spark, data_dir).table("landed")
    landing_df = to_hour_labelled_rows(read_table(spark, data_dir, "user_log"))
    catalog.insert_rows(landing_df, table, schemas.TRAFFIC)
    return catalog.read_current_table(spark, table)


PURCHASE_EXTRACT_SQL = f"""
WITH {sql.LOG_CTE}
SELECT user_id, item_id, category_id, behavior, ts FROM log
WHERE behavior = 'buy' AND user_id IS NOT NULL"""


def purchase_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the purchases table from the event log, excluding rows with a null ``user_id``."""
    workspace = Workspace(spark, data_dir)
    extract_purchases(spark, workspace.source("user_log"), workspace.table("purchases"))
    return catalog.read_current_table(spark, workspace.table("purchases"))


def generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible random users and costs for load testing, one row per logged event."""
    return generator.random_table(
        spark, read_table(spark, data_dir, "user_log").count()
    )


def generate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-test the streaming table sink with one synthetic row per topic message."""
    workspace = Workspace(spark, data_dir)
    messages = behavior_topic(data_dir).stream(spark)
    stream = generator.generate_synthetic_rows(messages, ["partition_id", "msg_offset"])
    start_append(
        stream,
        workspace.table("generated"),
        generator.get_generated_schema(),
        workspace.drain(),
    ).wait()
    return catalog.read_current_table(spark, workspace.table("generated"))
