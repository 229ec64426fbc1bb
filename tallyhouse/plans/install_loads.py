"""Plans that load install data into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import installs
from tallyhouse.operators.cells import flatten_families
from tallyhouse.plans import sql
from tallyhouse.plans.workspace import Workspace
from tallyhouse.sinks import catalog
from tallyhouse.sources.dataset import stream_table
from tallyhouse.streaming.installs import live_install_table, start_install_load

INSTALL_LOAD_SQL = f"""
WITH {sql.LATEST_INSTALLS_CTE} SELECT row_key AS unique_id, first_install_time FROM latest"""


def install_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load install times into a wide-column serving table keyed by hashed identity."""
    workspace = Workspace(spark, data_dir)
    target = installs.install_table(workspace.table("served"))
    installs.load_installs(spark, workspace.source("app_installs"), target)
    return flatten_families(target.read(spark))


INSTALL_LOAD_WIDE_SQL = f"WITH {sql.LATEST_INSTALLS_WITH_IDS_CTE} SELECT * FROM latest"


def install_load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load installs and their upstream identifiers as three columns in one column family."""
    workspace = Workspace(spark, data_dir)
    target = installs.wide_install_table(workspace.table("served"))
    installs.load_installs_with_ids(spark, workspace.source("install_ids"), target)
    return flatten_families(target.read(spark))


INSTALL_INCREMENTAL_LOAD_SQL = f"""
SELECT {sql.ROW_KEY} AS row_key, first_install_time, source_table
FROM (SELECT *, 'app_installs' AS source_table, 1 AS turn FROM app_installs
      UNION ALL BY NAME SELECT *, 'install_ids' AS source_table, 2 AS turn FROM install_ids)
QUALIFY row_number() OVER (
    PARTITION BY row_key ORDER BY turn DESC, seq DESC, first_install_time DESC NULLS LAST) = 1"""


def install_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, upsert ``install_ids`` in three batches, then compact the table."""
    workspace = Workspace(spark, data_dir)
    target = installs.install_lineage_table(workspace.table("served"))
    installs.load_installs_with_lineage(spark, workspace.source("app_installs"), target)
    installs.load_installs_with_lineage(
        spark, workspace.source("install_ids"), target, loads=3
    )
    target.merge(spark)
    return flatten_families(target.read(spark))


TRIAL_LOAD_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (
        ORDER BY seq, unique_id_md5, first_install_time NULLS FIRST, unique_id NULLS FIRST) AS n
    FROM install_ids WHERE unique_id_md5 <> '')
SELECT unique_id_md5, first_install_time, unique_id FROM numbered WHERE n <= 100
QUALIFY n = max(n) OVER (PARTITION BY unique_id_md5)"""


def trial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test a wide-column target with the first 100 installs, using their upstream keys."""
    workspace = Workspace(spark, data_dir)
    target = installs.sample_install_table(workspace.table("trial"))
    installs.load_sample_installs(spark, workspace.source("install_ids"), target)
    return flatten_families(target.read(spark))


STREAM_KEYED_LOAD_SQL = f"""
WITH {sql.LATEST_INSTALLS_CTE}
SELECT row_key AS unique_id, first_install_time, seq AS last_seq FROM latest"""


def stream_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of install rows into the keyed install table."""
    workspace = Workspace(spark, data_dir)
    install_stream = stream_table(spark, data_dir, "app_installs")
    start_install_load(
        install_stream, workspace.table("served"), workspace.drain()
    ).wait()
    return live_install_table(workspace.table("served")).read(spark)


EARLIEST_INSTALL_LOAD_SQL = f"""
SELECT {sql.ROW_KEY} AS row_key, min(first_install_time) AS first_install_time
FROM (FROM app_installs UNION ALL BY NAME FROM install_ids)
WHERE {sql.PLAUSIBLE_TIME} GROUP BY row_key"""


def earliest_install_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both install extracts sequentially, keeping the earliest install time per key."""
    workspace = Workspace(spark, data_dir)
    target = installs.earliest_install_table(workspace.table("served"))
    for source in ("app_installs", "install_ids"):
        installs.load_earliest_installs(spark, workspace.source(source), target)
    return target.read(spark)


ROWKEY_MIGRATION_SQL = f"""
WITH pairs AS (
    SELECT {sql.ROW_KEY} AS old_key,
           md5(concat(user_id, '|', device_id, '|', package_name)) AS new_key, first_install_time
    FROM app_installs
    QUALIFY row_number() OVER (
        PARTITION BY old_key, new_key ORDER BY seq DESC, first_install_time DESC NULLS LAST) = 1)
SELECT *, count(*) OVER (PARTITION BY old_key) > 1 AS was_split FROM pairs"""


def rowkey_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the install table with delimited row keys and return the old-to-new key mapping."""
    workspace = Workspace(spark, data_dir)
    target = installs.install_table(workspace.table("rekeyed"))
    installs.migrate_row_keys(
        spark, workspace.source("app_installs"), target, workspace.table("key_map")
    )
    return catalog.read_current_table(spark, workspace.table("key_map")).drop("seq")


INSTALL_VALIDATION_SQL = f"""
SELECT *, CASE
    WHEN coalesce(user_id, '') = '' THEN 'no_user'
    WHEN coalesce(device_id, '') = '' THEN 'no_device'
    WHEN coalesce(package_name, '') = '' THEN 'no_package'
    WHEN first_install_time IS NULL THEN 'no_time'
    WHEN NOT ({sql.PLAUSIBLE_TIME}) THEN 'bad_time' END AS reason
FROM app_installs WHERE reason IS NOT NULL"""


def install_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate installs before loading and return the quarantined rows with rejection reasons."""
    workspace = Workspace(spark, data_dir)
    accepted_table = workspace.table("accepted")
    quarantine_table = workspace.table("quarantine")
    installs.validate_installs(
        spark, workspace.source("app_installs"), accepted_table, quarantine_table
    )
    return catalog.read_current_table(spark, quarantine_table)
