"""Recover events from quarantined messages that can be repaired losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    regexp_extract,
    regexp_replace,
    translate,
    try_parse_json,
    try_validate_utf8,
    when,
)

from tallyhouse.operators.decode import decode_events

_ARRAY_WRAPPER_PATTERN = r"(?s)\A\s*\[(.*)\]\s*\z"
_JSON_STRING_PATTERN = r'\A\s*"(?:[^"\\]++|\\.)*+"\s*\z'
_TRAILING_COMMA_PATTERN = r"(?<=[^\s{])\s*+,\s*\}\s*\z"


def repair_events(rejects: DataFrame) -> DataFrame:
    """Repair and decode messages that have one known formatting error and are otherwise valid.

    Handles an array-wrapped object, double-encoded JSON, a trailing comma before the closing brace,
    and single quotes throughout. Repaired payloads must pass normal decoding. Truncated payloads
    and invalid UTF-8 stay in quarantine because they cannot be reconstructed reliably.
    """
    text = try_validate_utf8(col("payload").cast("string"))
    repaired = (
        when(
            text.rlike(_ARRAY_WRAPPER_PATTERN),
            regexp_extract(text, _ARRAY_WRAPPER_PATTERN, 1),
        )
        .when(text.rlike(_JSON_STRING_PATTERN), try_parse_json(text).cast("string"))
        .when(
            text.rlike(_TRAILING_COMMA_PATTERN),
            regexp_replace(text, _TRAILING_COMMA_PATTERN, "}"),
        )
        .when(~text.rlike(r'["\\]'), translate(text, "'", '"'))
    )
    # Use explode so the repair is evaluated once instead of inlined at every payload reference.
    return decode_events(
        rejects.withColumn("payload", explode(array(repaired.cast("binary"))))
    )
