"""Decode topic messages into events and assign rejection reasons to invalid messages.

A valid event payload is exactly one standard JSON object in valid UTF-8.

Most payloads take a *fast path*: they contain only the declared fields, in order, as simple ASCII
strings or null. One regex detects them, and substring extraction is faster than JSON parsing.

Other payloads fall back to ``from_json``. That alone is too lenient, as it ignores any content
after the first value. The payload is therefore wrapped in an array and followed by a random
sentinel, which is parsed as the second element only if the payload is exactly one complete value.

Spark's parser has limits. A payload with a number of more than 1,000 digits, or nested about 1,000
levels deep, is rejected as ``bad_json``. An escaped lone surrogate is decoded as ``?``.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    format_string,
    from_json,
    get,
    is_valid_utf8,
    json_object_keys,
    length,
    lit,
    raise_error,
    regexp_replace,
    size,
    struct,
    substring_index,
    timestamp_millis,
    transform,
    unix_millis,
    when,
)

EVENT_FIELDS = ("user_id", "item_id", "category_id", "behavior")

REJECT_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, ts TIMESTAMP, reason STRING, topic STRING, "
    "msg_key BINARY, payload BINARY"
)

_SENTINEL = f"t{secrets.token_hex(6)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Printable ASCII without quote and backslash; a list of characters matches faster than ranges.
_PLAIN_CHARACTERS = "".join(
    re.escape(chr(code)) for code in range(32, 127) if code not in b'"\\'
)
# Group 1 is the text up to the next number outside a string; group 2 is that number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def decode_events(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    strict: bool = False,
    beside: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per event with its partition, offset, top-level ``fields`` and timestamp.

    Strings decode to their text, null or missing fields to null, and other values to compact JSON.
    Invalid messages are dropped; with ``strict`` they fail the job unless the payload is null or
    empty. ``beside`` lists additional message columns to pass through. Supports batch and
    streaming DataFrames.
    """
    parsed = _parse_event(fields)
    records = transform(
        parsed, lambda result: _preserve_number_literals(result[_SENTINEL][0], fields)
    )
    # Emit a null placeholder on the fast path, the record for other events, and nothing otherwise.
    record_array = when(_matches_fast_path(fields), array(lit(None)))
    if strict:
        error_message = format_string(
            "malformed message (%s) at offset %d of partition %d",
            _rejection_reason(),
            "msg_offset",
            "partition_id",
        )
        is_malformed = (length("payload") > 0) & (size(parsed) == 0)
        record_array = record_array.when(is_malformed, raise_error(error_message))
    record = col("record")
    field_exprs = (
        when(record.isNull(), _extract_fast_path_value(name))
        .otherwise(record[name])
        .alias(name)
        for name in fields
    )
    ts = timestamp_millis(unix_millis("ts")).alias("ts")
    # Drop invalid messages with explode; a filter would be pushed down and repeat the parsing.
    return messages.withColumn(
        "record", explode(record_array.otherwise(records))
    ).select("partition_id", "msg_offset", *beside, *field_exprs, ts)


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their raw bytes and a rejection ``reason``.

    The reason is ``no_payload``, ``bad_encoding``, ``bad_json`` or ``not_object``.
    """
    reason = when(size(_parse_event(EVENT_FIELDS)) == 0, array(_rejection_reason()))
    return (
        messages.filter(~_matches_fast_path(EVENT_FIELDS))
        .withColumn("reason", explode(reason))
        .select(
            "partition_id", "msg_offset", "ts", "reason", "topic", "msg_key", "payload"
        )
    )


def extract_event_field_names(messages: DataFrame) -> DataFrame:
    """Return one row per event and distinct top-level ``field`` name, with the record timestamp."""
    json_keys = array_distinct(json_object_keys(_payload_text()))
    is_valid_event = size(_parse_event(EVENT_FIELDS)) > 0
    fields = when(_matches_fast_path(EVENT_FIELDS), lit(list(EVENT_FIELDS))).when(
        is_valid_event, json_keys
    )
    return messages.select(explode(fields).alias("field"), "ts")


def _payload_text() -> Column:
    return expr("CAST(payload AS STRING)")


def _matches_fast_path(fields: Sequence[str]) -> Column:
    field_patterns = (
        f'"{re.escape(name)}":(?: ?"[{_PLAIN_CHARACTERS}]*+"|null)' for name in fields
    )
    return (
        _payload_text()
        .rlike(r"\A\{" + ", ?".join(field_patterns) + r"\}\n?\z")
        .eqNullSafe(True)
    )


def _extract_fast_path_value(field_name: str) -> Column:
    remainder = substring_index(_payload_text(), f'"{field_name}":', -1)
    first_string = substring_index(substring_index(remainder, '"', 2), '"', -1)
    return when(~remainder.startswith("null"), first_string)


def _record_type(fields: Sequence[str]) -> str:
    return "STRUCT<" + ", ".join(f"`{name}`: STRING" for name in fields) + ">"


def _parse_with_sentinel(sentinel_json: str, element_type: str) -> Column:
    """Parse ``[payload, sentinel_json]`` into a struct of the array and a corrupt-record field."""
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), _payload_text(), lit(f",{sentinel_json}]}}")
    )
    return from_json(
        wrapped_json,
        f"{_SENTINEL} ARRAY<{element_type}>, damage STRING",
        _STRICT_JSON_OPTIONS,
    )


def _parse_event(fields: Sequence[str]) -> Column:
    """Return an array containing the parse result for a valid event, or an empty array."""

    def is_valid_event(parsed: Column) -> Column:
        return (
            parsed["damage"].isNull()
            & get(parsed[_SENTINEL], 0).isNotNull()
            & get(parsed[_SENTINEL], 1)[fields[0]].eqNullSafe(_SENTINEL)
            & is_valid_utf8(_payload_text())
        )

    sentinel_json = f'{{"{fields[0]}":"{_SENTINEL}"}}'
    return F.filter(
        array(_parse_with_sentinel(sentinel_json, _record_type(fields))), is_valid_event
    )


def _preserve_number_literals(record: Column, fields: Sequence[str]) -> Column:
    """Restore the payload's original numeric literals in a parsed record.

    The parser normalizes decimals, exponents and -0, which can lose precision. The few messages
    that may be affected are reparsed with their numbers wrapped in sentinel-delimited strings.
    """
    values = concat_ws("", *(record[name] for name in fields))
    needs_reparse = (
        values.contains(".")
        | values.contains("Infinity")
        | _payload_text().rlike(r"-0(?!\d)")
    )
    quoted_json = regexp_replace(
        _payload_text(), _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    reparsed = from_json(quoted_json, _record_type(fields))
    sentinel_pattern = f'"{_SENTINEL}|{_SENTINEL}"?'
    restored = struct(
        *(
            regexp_replace(reparsed[name], sentinel_pattern, "").alias(name)
            for name in fields
        )
    )
    return when(needs_reparse, restored).otherwise(record)


def _rejection_reason() -> Column:
    """Return the rejection reason for a message already known to be invalid."""
    parsed = _parse_with_sentinel(f'"{_SENTINEL}"', "STRING")
    is_valid_json = parsed["damage"].isNull() & get(parsed[_SENTINEL], 1).eqNullSafe(
        _SENTINEL
    )
    return (
        when(coalesce(length("payload"), lit(0)) == 0, "no_payload")
        .when(~is_valid_utf8(_payload_text()), "bad_encoding")
        .when(is_valid_json, "not_object")
        .otherwise("bad_json")
    )
