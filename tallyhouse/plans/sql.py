"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries."""

# The event log with ``ts`` as a timezone-naive UTC timestamp, plus its hour label and date.
LOG_CTE = """log AS (
    SELECT *, strftime(ts, '%Y-%m-%d %H:00') AS dt, ts::DATE AS event_date
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM user_log))"""

# Every message with its decoded payload and rejection reason (null for valid events). DuckDB's JSON
# parser accepts trailing commas, NaN and Infinity, so check for those outside string literals.
MESSAGES_CTE = r"""messages AS (
    SELECT *, strftime(ts, '%Y-%m-%d %H:00') AS dt, CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN body IS NULL THEN 'bad_encoding'
        WHEN NOT json_valid(body) OR regexp_matches(
            regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN 'bad_json'
        WHEN NOT regexp_matches(body, '^\s*\{') THEN 'not_object' END AS reason
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts), try(decode(payload)) AS body
          FROM behavior_topic))"""

DECODED_CTE = f"""{MESSAGES_CTE},
decoded AS (
    SELECT partition_id, msg_offset,
           doc ->> 'user_id' AS user_id, doc ->> 'item_id' AS item_id,
           doc ->> 'category_id' AS category_id, doc ->> 'behavior' AS behavior,
           date_trunc('millisecond', ts) AS ts, dt
    FROM (SELECT *, CASE WHEN reason IS NULL THEN body END AS doc FROM messages)
    WHERE reason IS NULL)"""

# All 24 hours of each date in ``log``.
HOUR_SPINE_CTE = """hours AS (
    SELECT event_date, event_date + to_hours(n) AS hour,
           strftime(event_date + to_hours(n), '%Y-%m-%d %H:00') AS dt
    FROM (SELECT event_date, unnest(range(24)) AS n FROM (SELECT DISTINCT event_date FROM log)))"""

PV_UV = "count(*) AS pv, count(DISTINCT user_id) AS uv"

ROW_KEY = "md5(concat_ws('', user_id, device_id, package_name))"

PLAUSIBLE_TIME = (
    "first_install_time >= 1000000000000 AND first_install_time < 2000000000000"
)

HAS_DEVICE = "device_id NOT IN ('', '00000000-0000-0000-0000-000000000000')"

LATEST_INSTALLS_CTE = f"""latest AS (
    SELECT {ROW_KEY} AS row_key, first_install_time, seq FROM app_installs
    QUALIFY row_number() OVER (
        PARTITION BY row_key ORDER BY seq DESC, first_install_time DESC NULLS LAST) = 1)"""

LATEST_INSTALLS_WITH_IDS_CTE = f"""latest AS (
    SELECT {ROW_KEY} AS row_key, first_install_time, unique_id_md5, unique_id FROM install_ids
    QUALIFY row_number() OVER (
        PARTITION BY row_key ORDER BY seq DESC, first_install_time DESC NULLS LAST,
        unique_id_md5 DESC NULLS LAST, unique_id DESC NULLS LAST) = 1)"""

TIME_HEX = "coalesce(lpad(hex(first_install_time), 16, '0'), '')"

# The latest version of each cell, and the decoded install time for each row key.
STORE_CTE = """cells AS (
    SELECT * FROM install_cells
    QUALIFY written_at = max(written_at) OVER (PARTITION BY row_key, col_family, qualifier)),
store AS (
    SELECT row_key, max(CASE
        WHEN col_family = 'family1' AND qualifier = 'first_install_time'
         AND octet_length(cell_value) = 8 THEN cell_value::BIT::BIGINT END) AS first_install_time
    FROM cells GROUP BY row_key)"""
