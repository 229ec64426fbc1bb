"""Read, merge and export plans for the wide-column install store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from tallyhouse import schemas
from tallyhouse.jobs import cell_store
from tallyhouse.operators.cells import hex_encode_cells, profile_cells, get_latest_cells
from tallyhouse.operators.sketches import probe_bloom_filter, write_bloom_filter
from tallyhouse.plans import sql
from tallyhouse.plans.workspace import Workspace
from tallyhouse.reports import row_keys
from tallyhouse.scratch import materialize, scratch_folder
from tallyhouse.sources.dataset import read_table

STORE_RANGES = 16


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "install_cells")


WIDE_SCAN_SQL = f"""
WITH {sql.STORE_CTE},
texts AS (
    SELECT row_key, qualifier, nullif(try(decode(cell_value)), 'null') AS text FROM cells
    WHERE col_family = 'family1'
      AND qualifier IN ('first_install_time', 'unique_id_md5', 'unique_id'))
SELECT row_key, first_install_time, max(text) FILTER (qualifier = 'unique_id_md5') AS unique_id_md5,
       max(text) FILTER (qualifier = 'unique_id') AS unique_id
FROM texts JOIN store USING (row_key) GROUP BY row_key, first_install_time"""


def wide_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the store's cells into typed rows."""
    return row_keys.decode_stored_installs(_read_cells(spark, data_dir))


WIDE_PREVIEW_SQL = f"""
WITH {sql.STORE_CTE}
SELECT row_key, first_install_time, count(*) AS cell_count,
       make_timestamp(epoch_us(max(written_at))) AS last_written_at
FROM cells JOIN store USING (row_key) GROUP BY ALL ORDER BY row_key LIMIT 10"""


def wide_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's first ten rows, ordered by row key."""
    return row_keys.preview_store(_read_cells(spark, data_dir))


STORE_CELL_AUDIT_SQL = f"""
WITH {sql.STORE_CTE},
latest AS (
    SELECT col_family, qualifier, count(*) AS cells,
           sum(octet_length(cell_value))::BIGINT AS live_bytes,
           sum(CASE WHEN col_family <> 'family1' THEN NULL
                    WHEN qualifier = 'first_install_time'
                    THEN octet_length(cell_value) NOT IN (0, 8)
                    WHEN qualifier IN ('unique_id_md5', 'unique_id')
                    THEN try(decode(cell_value)) IS NULL END::INT)::BIGINT AS unreadable
    FROM cells GROUP BY ALL)
SELECT col_family, qualifier, cells, count(*) AS versions,
       sum(octet_length(cell_value))::BIGINT AS bytes, live_bytes, unreadable
FROM install_cells JOIN latest USING (col_family, qualifier) GROUP BY ALL"""


def store_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the store, counting cells, versions and undecodable values."""
    return profile_cells(
        _read_cells(spark, data_dir), row_keys.FAMILY, row_keys.WIDE_FIELDS
    )


ROWKEY_LOOKUP_SQL = f"""
WITH {sql.STORE_CTE},
wanted AS (
    SELECT DISTINCT user_id, device_id, package_name, {sql.ROW_KEY} AS row_key FROM install_ids)
SELECT wanted.*, store.row_key IS NOT NULL AS found, first_install_time
FROM wanted LEFT JOIN store ON store.row_key = wanted.row_key"""


def rowkey_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored install time of every identity in the ``install_ids`` extract."""
    identities = read_table(spark, data_dir, "install_ids")
    return row_keys.look_up_installs(identities, _read_cells(spark, data_dir))


WIDE_CELL_EXPORT_SQL = f"""
WITH {sql.LATEST_INSTALLS_WITH_IDS_CTE}
SELECT row_key, 'family1' AS col_family,
       unnest(['first_install_time', 'unique_id_md5', 'unique_id']) AS qualifier,
       unnest([{sql.TIME_HEX}, hex(coalesce(unique_id_md5, 'null')),
               hex(coalesce(unique_id, 'null'))]) AS value_hex
FROM latest"""


def wide_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the installs as sorted binary cells and return the exported cells, hex-encoded."""
    path = f"{scratch_folder(spark, 'export')}/cells"
    cell_store.export_cells(read_table(spark, data_dir, "install_ids"), path)
    return hex_encode_cells(spark.read.schema(schemas.CELL).parquet(path))


def region_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the installs as cells partitioned by store key range and summarize each partition."""
    path = f"{scratch_folder(spark, 'export')}/cells"
    stored_keys = _read_cells(spark, data_dir).select("row_key").distinct()
    split_points = cell_store.choose_split_points(stored_keys, STORE_RANGES)
    cell_store.export_cells(
        read_table(spark, data_dir, "install_ids"), path, split_points=split_points
    )
    exported = spark.read.schema(f"{schemas.CELL}, region INT").parquet(path)
    return exported.groupBy("region").agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        count("*").alias("cells"),
        F.sum(length("cell_value")).alias("value_bytes"),
    )


INSTALL_STORE_MERGE_SQL = f"""
WITH {sql.STORE_CTE}, {sql.LATEST_INSTALLS_CTE},
loaded AS (
    SELECT row_key, 'family1' AS col_family, 'first_install_time' AS qualifier,
           {sql.TIME_HEX} AS value_hex
    FROM latest)
SELECT * FROM loaded
UNION ALL
SELECT row_key, col_family, qualifier, hex(cell_value)
FROM cells ANTI JOIN loaded USING (row_key, col_family, qualifier)"""


def install_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert install times into the store, leaving all other existing cells unchanged."""
    store = cell_store.cell_table(Workspace(spark, data_dir).table("cells")).create(
        spark
    )
    store.load(get_latest_cells(_read_cells(spark, data_dir)))
    cell_store.merge_install_times(read_table(spark, data_dir, "app_installs"), store)
    return hex_encode_cells(store.read(spark))


INSTALL_STORE_DIFF_SQL = f"""
WITH {sql.STORE_CTE}, {sql.LATEST_INSTALLS_CTE}
SELECT row_key, latest.first_install_time AS source_time, store.first_install_time AS stored_time,
       CASE WHEN store.row_key IS NULL THEN 'insert' WHEN latest.row_key IS NULL THEN 'store_only'
            WHEN source_time IS NOT DISTINCT FROM stored_time THEN 'same'
            ELSE 'update' END AS status
FROM latest FULL JOIN store USING (row_key)"""


def install_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the installs with the store and write the differences as a change set."""
    table = Workspace(spark, data_dir).table("changes")
    installs = read_table(spark, data_dir, "app_installs")
    return cell_store.write_change_set(installs, _read_cells(spark, data_dir), table)


def store_membership_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the install keys against a persisted Bloom filter of the stored keys."""
    path = f"{scratch_folder(spark, 'filter')}/stored_keys"
    write_bloom_filter(_read_cells(spark, data_dir), "row_key", path)
    keys = row_keys.get_distinct_row_keys(read_table(spark, data_dir, "app_installs"))
    return probe_bloom_filter(keys, "row_key", path, "maybe_stored")


def store_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split points to pre-split a new store into 16 balanced ranges of install keys."""
    keys = materialize(
        row_keys.get_distinct_row_keys(read_table(spark, data_dir, "app_installs")),
        "keys",
    )
    return cell_store.count_keys_per_range(
        keys, cell_store.choose_split_points(keys, STORE_RANGES)
    )
