"""Traffic reports over the stored event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import sql
from tallyhouse.reports import traffic
from tallyhouse.sources.dataset import read_table

LOCAL_ZONES = ("Asia/Shanghai", "Asia/Kolkata", "Europe/Berlin")

PVUV_HOURLY_SQL = f"WITH {sql.LOG_CTE} SELECT dt, {sql.PV_UV} FROM log GROUP BY dt"


def pvuv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views and exact unique visitors (batch version of the streaming job)."""
    return traffic.hourly_traffic(read_table(spark, data_dir, "user_log"))


PVUV_ROLLUP_SQL = f"""
WITH {sql.LOG_CTE},
periods AS (
    SELECT user_id, unnest(['hour', 'day', 'week', 'all']) AS grain,
           unnest([dt, event_date::TEXT, date_trunc('week', ts)::DATE::TEXT, 'all']) AS period
    FROM log)
SELECT grain, period, {sql.PV_UV} FROM periods GROUP BY grain, period"""


def pvuv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by hour, day and week, with a grand total."""
    return traffic.traffic_rollup(read_table(spark, data_dir, "user_log"))


PVUV_BY_CATEGORY_BEHAVIOR_SQL = f"""
WITH {sql.LOG_CTE}
SELECT event_date,
       ['both', 'category', 'behavior', 'total'][grouping(category_id, behavior) + 1] AS breakdown,
       category_id, behavior, {sql.PV_UV}
FROM log GROUP BY event_date, CUBE (category_id, behavior)"""


def pvuv_by_category_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by category and behavior, with subtotals."""
    return traffic.traffic_by_category_and_behavior(
        read_table(spark, data_dir, "user_log")
    )


PVUV_LOCAL_TIME_SQL = f"""
SELECT time_zone, strftime(timezone(time_zone, ts), '%Y-%m-%d %H:00') AS dt, {sql.PV_UV}
FROM (SELECT *, unnest({list(LOCAL_ZONES)}) AS time_zone FROM user_log) GROUP BY ALL"""


def pvuv_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic in the Shanghai, Kolkata and Berlin time zones."""
    return traffic.local_time_traffic(
        read_table(spark, data_dir, "user_log"), LOCAL_ZONES
    )


PVUV_DAY_TO_DATE_SQL = f"""
WITH {sql.LOG_CTE}, {sql.HOUR_SPINE_CTE},
so_far AS (
    SELECT hours.event_date, hours.dt, count(ts) AS pv, count(DISTINCT user_id) AS uv
    FROM hours LEFT JOIN log ON log.event_date = hours.event_date AND log.dt <= hours.dt
    GROUP BY ALL)
SELECT dt, pv, uv, uv - lag(uv, 1, 0) OVER (PARTITION BY event_date ORDER BY dt) AS new_uv
FROM so_far"""


def pvuv_day_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative page views and unique visitors since midnight for each hour."""
    return traffic.day_to_date_traffic(read_table(spark, data_dir, "user_log"))


_GAPLESS_SERIES_CTE = f"""{sql.LOG_CTE}, {sql.HOUR_SPINE_CTE},
series AS (
    SELECT hour, dt, count(ts) AS pv, count(DISTINCT user_id) AS uv
    FROM hours LEFT JOIN log USING (dt) GROUP BY hour, dt)"""

PVUV_PERIOD_COMPARE_SQL = f"""
WITH {_GAPLESS_SERIES_CTE}
SELECT s.dt, s.pv, s.uv, d.pv AS pv_day_before, w.pv AS pv_week_before, w.uv AS uv_week_before,
       s.pv / nullif(w.pv, 0) AS pv_week_ratio
FROM series s
LEFT JOIN series d ON d.hour = s.hour - INTERVAL 24 HOUR
LEFT JOIN series w ON w.hour = s.hour - INTERVAL 168 HOUR"""


def pvuv_period_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled hourly traffic with day-over-day and week-over-week comparisons."""
    return traffic.period_comparison(read_table(spark, data_dir, "user_log"))


TRAFFIC_ANOMALIES_SQL = f"""
WITH {_GAPLESS_SERIES_CTE},
levels AS (SELECT *, median(pv) OVER (PARTITION BY hour(hour)) AS usual_pv FROM series),
spreads AS (
    SELECT *, median(abs(pv - usual_pv)) OVER (PARTITION BY hour(hour)) AS spread FROM levels)
SELECT dt, pv, usual_pv, spread, (pv - usual_pv) / greatest(spread, 1) AS score,
       CASE WHEN score > 5 THEN 'surge' WHEN score < -5 THEN 'drop' ELSE 'normal' END AS verdict
FROM spreads"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose page views are outliers relative to the median for that hour of day."""
    return traffic.traffic_anomalies(read_table(spark, data_dir, "user_log"))


PVUV_WITHOUT_ROBOTS_SQL = f"""
WITH {sql.LOG_CTE},
robots AS (
    SELECT DISTINCT event_date, user_id, true AS robot FROM log
    GROUP BY event_date, user_id, dt HAVING count(*) > 60)
SELECT dt, count(*) FILTER (robot IS NULL) AS pv,
       count(DISTINCT user_id) FILTER (robot IS NULL) AS uv,
       count(robot) AS robot_pv, count(DISTINCT user_id) FILTER (robot) AS robot_uv
FROM log LEFT JOIN robots USING (event_date, user_id) GROUP BY dt"""


def pvuv_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic, counting bots and shared accounts separately."""
    return traffic.traffic_without_robots(read_table(spark, data_dir, "user_log"))


PVUV_RECONCILE_SQL = f"""
SELECT dt, r.pv, r.uv, s.pv AS stored_pv, s.uv AS stored_uv, CASE
    WHEN s.dt IS NULL THEN 'missing' WHEN r.dt IS NULL THEN 'orphan'
    WHEN r.pv = s.pv AND r.uv = s.uv THEN 'equal' ELSE 'different' END AS status
FROM ({PVUV_HOURLY_SQL}) r FULL JOIN pvuv_sink s USING (dt)"""


def pvuv_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the serving table's hourly metrics with those recomputed from the event log."""
    events, stored_metrics = (
        read_table(spark, data_dir, name) for name in ("user_log", "pvuv_sink")
    )
    return traffic.reconcile_traffic(events, stored_metrics)
