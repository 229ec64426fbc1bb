"""Batch and streaming plans for visitor activity and browsing paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import sql
from tallyhouse.plans.workspace import Workspace
from tallyhouse.reports import visitors as reports
from tallyhouse.sources.dataset import read_table, stream_table
from tallyhouse.streaming import visitors as live

ACTIVE_USERS_ROLLING_SQL = f"""
WITH {sql.LOG_CTE},
active AS (
    SELECT DISTINCT user_id, event_date AS day,
           min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM log)
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS uv_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS uv_7d,
       count(DISTINCT user_id) AS uv_30d,
       count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users,
       uv_1d - new_users AS returning_users
FROM (SELECT DISTINCT event_date FROM log) JOIN active ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-, 7- and 30-day unique visitor counts, plus daily new and returning users."""
    return reports.rolling_active_users(read_table(spark, data_dir, "user_log"))


RETENTION_COHORTS_SQL = f"""
WITH {sql.LOG_CTE},
members AS (
    SELECT user_id, min(event_date) AS cohort_date,
           count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
    FROM log WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT cohort_date, (event_date - cohort_date)::INT AS day_no,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM log JOIN members USING (user_id) GROUP BY cohort_date, day_no, cohort_size"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts defined by first visit date."""
    return reports.retention_cohorts(read_table(spark, data_dir, "user_log"))


BEHAVIOR_FUNNEL_SQL = f"""
WITH {sql.LOG_CTE},
starts AS (
    SELECT user_id, item_id, min(ts) AS start, min(ts) + INTERVAL 24 HOUR AS deadline FROM log
    WHERE behavior = 'view' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
interests AS (
    SELECT *, (SELECT min(ts) FROM log WHERE user_id = s.user_id AND item_id = s.item_id
               AND behavior IN ('cart', 'fav') AND ts BETWEEN start AND deadline) AS interest
    FROM starts s),
outcomes AS (
    SELECT *, (SELECT min(ts) FROM log WHERE user_id = s.user_id AND item_id = s.item_id
               AND behavior = 'buy' AND ts BETWEEN interest AND deadline) AS purchase
    FROM interests s)
SELECT start::DATE AS event_date, count(*) AS viewed, count(interest) AS interested,
       count(purchase) AS bought, bought / viewed AS conversion
FROM outcomes GROUP BY 1"""


def behavior_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour conversion funnel from first view to cart or favourite to purchase."""
    return reports.behavior_funnel(read_table(spark, data_dir, "user_log"))


def item_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items based on the transitions in visitors' browsing paths."""
    return reports.item_path_rank(read_table(spark, data_dir, "user_log"))


STREAM_SESSIONS_SQL = f"""
WITH {sql.LOG_CTE},
flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM log WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM flagged)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS pv,
       count(*) FILTER (behavior = 'buy') AS purchases
FROM numbered GROUP BY user_id, n"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream, closing a session after more than 30 minutes of inactivity."""
    workspace = Workspace(spark, data_dir)
    events = stream_table(spark, data_dir, "user_log")
    live.start_sessions(events, workspace.table("sessions"), workspace.drain()).wait()
    return live.session_table(workspace.table("sessions")).read(spark)


STREAM_USER_PROFILE_SQL = f"""
WITH {sql.LOG_CTE}
SELECT user_id, md5(user_id) AS row_key, count(*) AS pv,
       count(*) FILTER (behavior = 'buy') AS purchases, min(ts) AS first_ts, max(ts) AS last_ts,
       first(item_id ORDER BY ts DESC, item_id DESC NULLS LAST) AS last_item_id
FROM log WHERE user_id IS NOT NULL GROUP BY user_id"""


def stream_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table with each user's totals and latest item."""
    workspace = Workspace(spark, data_dir)
    events = stream_table(spark, data_dir, "user_log")
    live.start_user_profiles(
        events, workspace.table("profiles"), workspace.drain()
    ).wait()
    return live.profile_table(workspace.table("profiles")).read(spark)


STREAM_CART_TO_BUY_SQL = f"""
WITH {sql.LOG_CTE}
SELECT c.user_id, c.item_id, c.ts AS cart_ts, min(b.ts) AS buy_ts
FROM log c LEFT JOIN log b
  ON b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
 AND b.ts BETWEEN c.ts AND c.ts + INTERVAL 60 MINUTE
WHERE c.behavior = 'cart' AND c.user_id IS NOT NULL AND c.item_id IS NOT NULL GROUP BY ALL"""


def stream_cart_to_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming cart events to purchases within an hour to identify abandoned carts."""
    workspace = Workspace(spark, data_dir)
    events = stream_table(spark, data_dir, "user_log")
    live.start_cart_matching(events, workspace.table("carts"), workspace.drain()).wait()
    return live.read_carts(spark, workspace.table("carts"))
