"""Plans that read, decode and audit the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, md5

from tallyhouse.operators.decode import (
    REJECT_SCHEMA,
    decode_events,
    get_rejected_messages,
)
from tallyhouse.operators.repair import repair_events
from tallyhouse.plans import sql
from tallyhouse.plans.workspace import Workspace, behavior_topic
from tallyhouse.reports import topic
from tallyhouse.sinks import catalog
from tallyhouse.streaming.landing import (
    COMMIT_DELAY,
    COMMIT_DELAY_AFTER_HOUR,
    archive_topic,
)

TOPIC_SCAN_SQL = """
SELECT partition_id, msg_offset, topic, hex(msg_key) AS key_hex, md5(payload) AS payload_md5,
       make_timestamp(epoch_us(ts)) AS ts, ts_type
FROM behavior_topic"""


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all messages from the earliest offsets and return them with MD5 payload digests."""
    workspace = Workspace(spark, data_dir)
    archive_topic(
        spark, behavior_topic(data_dir), workspace.table("archive"), workspace.drain()
    ).wait()
    return catalog.read_current_table(spark, workspace.table("archive")).select(
        "partition_id",
        "msg_offset",
        "topic",
        F.hex("msg_key").alias("key_hex"),
        md5("payload").alias("payload_md5"),
        "ts",
        "ts_type",
    )


MESSAGE_DECODE_SQL = f"WITH {sql.DECODED_CTE} SELECT * EXCLUDE (dt) FROM decoded"


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's events into typed rows with the record timestamp."""
    return decode_events(behavior_topic(data_dir).read(spark))


MESSAGE_REJECTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT partition_id, msg_offset, ts, reason, octet_length(payload) AS payload_bytes
FROM messages WHERE reason IS NOT NULL"""


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason and payload size."""
    payload_size = length("payload").cast("bigint").alias("payload_bytes")
    return _quarantine_messages(spark, data_dir).select(
        "partition_id", "msg_offset", "ts", "reason", payload_size
    )


def _quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    table = Workspace(spark, data_dir).table("quarantine")
    rejects = get_rejected_messages(behavior_topic(data_dir).read(spark))
    catalog.insert_rows(rejects.hint("rebalance"), table, REJECT_SCHEMA, overwrite=True)
    return catalog.read_current_table(spark, table)


MESSAGE_REPAIR_SQL = rf"""
WITH mended AS (
    WITH {sql.MESSAGES_CTE}
    SELECT partition_id, msg_offset, ts, encode(CASE
        WHEN regexp_full_match(body, '(?s)\s*\[.*\]\s*')
        THEN regexp_extract(body, '(?s)\[(.*)\]', 1)
        WHEN reason = 'not_object' AND regexp_matches(body, '^\s*"') THEN body ->> '$'
        WHEN regexp_matches(body, '[^\s{{]\s*,\s*}}\s*$')
        THEN regexp_replace(body, ',\s*}}\s*$', '}}')
        WHEN NOT regexp_matches(body, '["\\]') THEN replace(body, chr(39), '"') END) AS payload
    FROM messages WHERE reason IS NOT NULL)
FROM (WITH behavior_topic AS (FROM mended), {sql.DECODED_CTE} SELECT * EXCLUDE (dt) FROM decoded)"""


def message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from quarantined messages whose payloads can be repaired unambiguously."""
    return repair_events(_quarantine_messages(spark, data_dir))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT partition_id, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps,
       make_timestamp(epoch_us(min(ts))) AS first_ts, make_timestamp(epoch_us(max(ts))) AS last_ts,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT *, msg_offset - lag(msg_offset) OVER in_order AS step FROM behavior_topic
      WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset))
GROUP BY partition_id"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and offset gaps of each topic partition."""
    return topic.offset_audit(behavior_topic(data_dir).read(spark))


MESSAGE_LATENESS_SQL = """
SELECT dt, count(*) AS messages, count(*) FILTER (ms > 0) AS late,
       count(*) FILTER (ms > 60000) AS over_minute, count(*) FILTER (ms > 3600000) AS over_hour,
       max(ms) AS max_lateness_ms
FROM (SELECT strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:00') AS dt,
             (max(epoch_us(ts)) OVER in_order - epoch_us(ts)) // 1000 AS ms
      FROM behavior_topic WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset))
GROUP BY dt"""


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order message lateness per hour to help choose a delay or lateness threshold."""
    return topic.message_lateness(behavior_topic(data_dir).read(spark))


TOPIC_RETRIES_SQL = """
SELECT strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:00') AS dt, count(*) AS messages,
       count(*) FILTER (distance > 0) AS retries, max(distance) AS max_offset_distance
FROM (SELECT ts, msg_offset - min(msg_offset) OVER copies AS distance FROM behavior_topic
      WINDOW copies AS (PARTITION BY partition_id, ts, payload))
GROUP BY dt"""


def topic_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly producer retries and their maximum offset distance from the original message."""
    return topic.producer_retries(behavior_topic(data_dir).read(spark))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {sql.MESSAGES_CTE},
fields AS (
    SELECT unnest(list_distinct(json_keys(CASE WHEN reason IS NULL THEN body END))) AS field, ts
    FROM messages)
SELECT field, field IN ('user_id', 'item_id', 'category_id', 'behavior') AS declared,
       count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM fields GROUP BY field"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names to detect schema drift, such as new or renamed fields."""
    return topic.payload_field_profile(behavior_topic(data_dir).read(spark))


PARTITIONS_READY_SQL = f"""
WITH {sql.DECODED_CTE},
hours AS (
    SELECT date_trunc('hour', ts) AS partition_time, count(*) AS event_count,
           max(max(ts)) OVER () AS watermark
    FROM decoded GROUP BY 1)
SELECT strftime(partition_time, '%Y-%m-%d') AS dt, strftime(partition_time, '%H') AS hr,
       event_count, partition_time, watermark,
       watermark > partition_time + INTERVAL 1 MINUTE AS ready,
       watermark > partition_time + INTERVAL 61 MINUTE AS ready_after_hour
FROM hours"""


def partitions_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly partitions ready to commit, using one-minute delays from their start and end."""
    events = decode_events(behavior_topic(data_dir).read(spark))
    delays = {"ready": COMMIT_DELAY, "ready_after_hour": COMMIT_DELAY_AFTER_HOUR}
    return topic.partition_readiness(events, delays)
