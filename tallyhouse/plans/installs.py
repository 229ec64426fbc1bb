"""Reports on the install tables and their row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import sql
from tallyhouse.reports import installs, row_keys
from tallyhouse.sources.dataset import read_table

MD5_ROWKEY_SQL = f"""
SELECT DISTINCT user_id, device_id, package_name,
       concat_ws('', user_id, device_id, package_name) AS joined_text, {sql.ROW_KEY} AS row_key
FROM app_installs"""


def md5_rowkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reverse lookup from row keys to their identities and concatenated hash inputs."""
    return row_keys.build_key_directory(read_table(spark, data_dir, "app_installs"))


ROWKEY_COLLISIONS_SQL = f"""
SELECT {sql.ROW_KEY} AS row_key, count(DISTINCT [user_id, device_id, package_name]) AS identities,
       count(*) AS row_count, count(DISTINCT first_install_time) AS install_times
FROM app_installs GROUP BY row_key HAVING identities > 1"""


def rowkey_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row keys shared by two or more identities."""
    return row_keys.key_collisions(read_table(spark, data_dir, "app_installs"))


STORED_KEY_AUDIT_SQL = f"""
WITH judged AS (
    SELECT {sql.ROW_KEY} AS row_key,
           CASE WHEN coalesce(unique_id_md5, '') = '' THEN 'missing'
                WHEN unique_id_md5 = row_key THEN 'equal'
                WHEN lower(unique_id_md5) = row_key THEN 'case_only'
                ELSE 'different' END AS key_status,
           CASE WHEN unique_id IS NULL OR key_status = 'missing' THEN 'unknown'
                WHEN lower(unique_id_md5) = md5(unique_id) THEN 'consistent'
                ELSE 'inconsistent' END AS digest_status
    FROM install_ids)
SELECT key_status, digest_status, count(*) AS row_count, count(DISTINCT row_key) AS key_count
FROM judged GROUP BY ALL"""


def stored_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check upstream identifiers for consistency with the computed row keys and with each other."""
    return row_keys.upstream_key_audit(read_table(spark, data_dir, "install_ids"))


INSTALL_TIME_HISTORY_SQL = f"""
WITH writes AS (
    SELECT {sql.ROW_KEY} AS row_key, seq, max(first_install_time) AS time
    FROM app_installs GROUP BY ALL),
changes AS (
    SELECT * FROM writes WINDOW in_order AS (PARTITION BY row_key ORDER BY seq)
    QUALIFY row_number() OVER in_order = 1 OR time IS DISTINCT FROM lag(time) OVER in_order)
SELECT row_key, row_number() OVER in_order AS version_no, time AS first_install_time,
       seq AS from_seq, lead(seq) OVER in_order AS to_seq
FROM changes WINDOW in_order AS (PARTITION BY row_key ORDER BY seq)"""


def install_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's install time history (SCD Type 2), which an upsert would overwrite."""
    return row_keys.install_time_history(read_table(spark, data_dir, "app_installs"))


DAILY_PACKAGE_INSTALLS_SQL = f"""
WITH firsts AS (
    SELECT package_name, epoch_ms(min(first_install_time))::DATE AS install_date FROM app_installs
    WHERE package_name IS NOT NULL AND {sql.PLAUSIBLE_TIME}
    GROUP BY user_id, device_id, package_name)
SELECT package_name, install_date, count(*) AS installs,
       (sum(count(*)) OVER (PARTITION BY package_name ORDER BY install_date))::BIGINT
           AS total_installs
FROM firsts GROUP BY package_name, install_date"""


def daily_package_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first installs per package and day, with running totals."""
    return installs.daily_package_installs(read_table(spark, data_dir, "app_installs"))


PACKAGE_PREFIX_REACH_SQL = """
WITH cut AS (SELECT *, regexp_extract_all(package_name, '[^.]+') AS pieces FROM app_installs),
levels AS (SELECT *, unnest(range(1, len(pieces) + 1))::INT AS depth FROM cut)
SELECT array_to_string(pieces[:depth], '.') AS prefix, depth, count(*) AS row_count,
       count(DISTINCT package_name) AS packages, count(DISTINCT user_id) AS users
FROM levels GROUP BY ALL"""


def package_prefix_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct packages and users per package name prefix (publisher or namespace)."""
    return installs.package_prefix_reach(read_table(spark, data_dir, "app_installs"))


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, CASE WHEN {sql.HAS_DEVICE} THEN device_id END AS device_id
    FROM app_installs WHERE user_id <> ''),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT b.user_id, origin FROM reached JOIN links a USING (user_id)
    JOIN links b ON a.device_id = b.device_id WHERE origin < b.user_id),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users,
           count(DISTINCT device_id) AS group_devices
    FROM members JOIN links USING (user_id) GROUP BY group_id)
SELECT * FROM members JOIN sizes USING (group_id)"""


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by shared devices into connected components."""
    return installs.identity_groups(read_table(spark, data_dir, "app_installs"))


FREQUENT_PACKAGE_SETS_SQL = f"""
WITH RECURSIVE owned AS (
    SELECT DISTINCT device_id, package_name FROM app_installs
    WHERE {sql.HAS_DEVICE} AND package_name <> ''),
total AS (SELECT count(DISTINCT device_id) AS n FROM owned),
holders (device_id, items) AS (
    SELECT device_id, [package_name] FROM owned
    UNION ALL
    SELECT device_id, list_append(items, package_name) AS larger
    FROM holders JOIN owned USING (device_id) WHERE package_name > items[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= greatest(5, (FROM total) / 100))
SELECT array_to_string(items, ',') AS packages, len(items)::INT AS set_size, count(*) AS devices,
       count(*) / (FROM total) AS support
FROM holders WHERE len(items) > 1 GROUP BY items"""


def frequent_package_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of packages installed together on at least 5 devices and 1% of all devices."""
    return installs.frequent_package_sets(read_table(spark, data_dir, "app_installs"))
