"""Reports that join the event log with the install table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import sql
from tallyhouse.reports import audiences
from tallyhouse.sources.dataset import read_table


def _read_events_and_installs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "user_log"), read_table(
        spark, data_dir, "app_installs"
    )


EVENTS_JOIN_INSTALLS_SQL = f"""
WITH {sql.LOG_CTE},
counts AS (
    SELECT user_id, count(DISTINCT device_id) AS devices, count(DISTINCT package_name) AS packages
    FROM app_installs GROUP BY user_id)
SELECT user_id, item_id, behavior, ts, devices, packages FROM log JOIN counts USING (user_id)"""


def events_join_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with each user's device and package counts."""
    return audiences.events_with_install_counts(
        *_read_events_and_installs(spark, data_dir)
    )


USER_COGROUP_SQL = f"""
WITH {sql.LOG_CTE},
activity AS (
    SELECT user_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts FROM log GROUP BY ALL)
SELECT user_id,
       CASE WHEN n IS NULL THEN 'installs_only' WHEN count(seq) = 0 THEN 'events_only'
            ELSE 'both' END AS side,
       coalesce(n, 0) AS event_count, count(seq) AS install_count, first_ts, last_ts,
       count(DISTINCT package_name) FILTER (first_install_time::HUGEINT * 1000
           BETWEEN epoch_us(first_ts) AND epoch_us(last_ts)) AS packages_while_active
FROM activity FULL JOIN app_installs USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id, n, first_ts, last_ts"""


def user_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events and installs per user, including users present in only one table."""
    return audiences.user_overview(*_read_events_and_installs(spark, data_dir))


PACKAGE_AUDIENCE_PVUV_SQL = f"""
WITH {sql.LOG_CTE}
SELECT package_name, event_date, {sql.PV_UV}
FROM log JOIN (SELECT DISTINCT user_id, package_name FROM app_installs) USING (user_id)
WHERE package_name IS NOT NULL GROUP BY ALL"""


def package_audience_pvuv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic for the users of each installed package."""
    return audiences.package_audience_traffic(
        *_read_events_and_installs(spark, data_dir)
    )


PURCHASE_LAST_INSTALL_SQL = f"""
WITH {sql.LOG_CTE}, purchases AS (SELECT *, row_number() OVER () AS n FROM log WHERE behavior = 'buy')
SELECT p.user_id, item_id, ts, package_name, first_install_time
FROM purchases p LEFT JOIN app_installs i
  ON i.user_id = p.user_id AND package_name IS NOT NULL AND first_install_time::HUGEINT * 1000
     BETWEEN epoch_us(ts - INTERVAL 168 HOUR) AND epoch_us(ts)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY first_install_time DESC, package_name) = 1"""


def purchase_last_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's latest install within a seven-day lookback window."""
    return audiences.purchases_with_last_install(
        *_read_events_and_installs(spark, data_dir)
    )
