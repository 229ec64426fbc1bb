"""Resolve "server not modified" revisit records to their original responses.

A crawler that receives a 304 stores only the response headers. The content comes from the latest
earlier full response for the same URL, provided that the validators of the two records match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tallyhouse.llm.spans import let
from tallyhouse.llm.warc.urls import canonical_url
from tallyhouse.operators.ordered import with_running_aggregate, build_hot_key_slices
from tallyhouse.operators.skew import salted_join
from tallyhouse.scratch import ScratchSpace, materialize

# Headers that a 304 may not update (RFC 9111, section 3.2): those that describe the stored payload,
# and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the parsed ``records``.

    Each row has the revisit's ``record_id``, ``target_uri``, canonical ``url`` and ``captured_at``,
    the ``original_id`` and ``original_at`` of the latest strictly earlier full 200 response for
    that URL, and an ``outcome``:

    - ``resolved``: the validators match. ``payload`` and ``headers`` come from the original, with
      the headers updated from the revisit. Both are null for every other outcome.
    - ``validator_mismatch``: payload digests, ETags or Last-Modified (the ETag fallback) differ.
    - ``no_validator``: the two records have no validator type in common.
    - ``no_original``: there is no such response, or the revisit has no valid URL or timestamp.

    Duplicate records count once, and timestamp ties between responses go to the greatest id. Other
    columns are ignored. The as-of join sorts headers only and splits hot URLs into time slices to
    limit skew. Payloads are joined last.
    """
    with ScratchSpace(records.sparkSession, "revisits") as scratch:
        captures = scratch.save(_select_captures(records))
        matched = materialize(_with_originals(captures), "revisits")

    responses = _select_without_pushdown(
        records, _is_full_response(), _record_key().alias("source"), "payload"
    )
    payloads = responses.groupBy("source").agg(F.max("payload").alias("payload"))
    # Unresolved revisits use their own record key as the join key to avoid skewing one partition.
    return salted_join(matched, payloads, ["source"], "left").drop("source")


def _is_full_response() -> Column:
    is_complete = ~coalesce("partial", lit(False))
    return (col("record_type") == "response") & (col("status") == 200) & is_complete


def _is_revisit() -> Column:
    is_not_modified = coalesce(
        col("profile").endswith("/server-not-modified"), col("status") == 304
    )
    return (col("record_type") == "revisit") & is_not_modified


def _record_key() -> Column:
    """Build a composite key that identifies a record even if its id is missing or reused."""
    return concat_ws(
        " ", "record_id", unix_micros("captured_at"), "target_uri", "record_type"
    )


def _select_without_pushdown(
    records: DataFrame, condition: Column, *columns: Column | str
) -> DataFrame:
    """Filter and select without predicate pushdown, which would repeat the parsing in the filter."""
    return records.select(inline(when(condition, array(struct(*columns)))))


def _select_captures(records: DataFrame) -> DataFrame:
    """Select the distinct revisits and full responses, without their payloads."""
    return _select_without_pushdown(
        records,
        _is_revisit() | _is_full_response(),
        "record_id",
        "target_uri",
        canonical_url(col("target_uri")).alias("url"),
        unix_micros("captured_at").alias("time"),
        (col("record_type") == "response").alias("is_response"),
        _record_key().alias("identity"),
        "payload_digest",
        coalesce("headers", array()).alias("headers"),
    ).distinct()


def _with_originals(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to its URL's latest response; revisits sort first on timestamp ties."""
    has_url_and_time = col("url").isNotNull() & col("time").isNotNull()
    valid_captures = captures.filter(has_url_and_time)
    response = struct("time", "record_id", "identity", "payload_digest", "headers")
    slices = build_hot_key_slices(valid_captures, ["url"], "time")
    candidate = when(col("is_response"), response)
    revisits = (
        with_running_aggregate(
            valid_captures,
            ["url"],
            ["time", "is_response"],
            slices,
            "original",
            candidate,
        )
        .unionByName(captures.filter(~has_url_and_time), allowMissingColumns=True)
        .filter(~col("is_response"))
        .withColumn("outcome", _resolution_status())
    )
    is_resolved = col("outcome") == "resolved"
    return revisits.select(
        "record_id",
        "target_uri",
        "url",
        timestamp_micros("time").alias("captured_at"),
        col("original.record_id").alias("original_id"),
        timestamp_micros("original.time").alias("original_at"),
        "outcome",
        when(
            is_resolved, _merge_headers(col("original.headers"), col("headers"))
        ).alias("headers"),
        when(is_resolved, col("original.identity"))
        .otherwise(col("identity"))
        .alias("source"),
    )


def _resolution_status() -> Column:
    original = col("original.headers")
    revisit = col("headers")

    def get_etag(headers: Column) -> Column:
        """Return the ETag without its ``W/`` prefix, as conditional requests use weak comparison."""
        return regexp_replace(get(_get_header_values(headers, "etag"), 0), "^W/", "")

    def get_last_modified(headers: Column) -> Column:
        return get(_get_header_values(headers, "last-modified"), 0)

    same_digest = lower("payload_digest") == lower("original.payload_digest")
    same_version = coalesce(
        get_etag(original) == get_etag(revisit),
        get_last_modified(original) == get_last_modified(revisit),
    )
    return (
        when(col("original").isNull(), "no_original")
        .when(~same_digest | ~same_version, "validator_mismatch")
        .when(same_digest | same_version, "resolved")
        .otherwise("no_validator")
    )


def _merge_headers(original: Column, revisit: Column) -> Column:
    """Append the revisit's allowed headers to the original's, dropping those they replace."""
    hop_by_hop = split(
        lower(array_join(_get_header_values(revisit, "connection"), ",")), r"\s*,\s*"
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        def filter_headers(excluded_names: Column) -> Column:
            return F.filter(
                headers,
                lambda header: ~array_contains(excluded_names, lower(header["name"])),
            )

        return let(names, filter_headers)

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates, lambda header: lower(header["name"]))
        return concat(drop_headers(original, updated_names), updates)

    return let(
        drop_headers(revisit, concat(lit([*PROTECTED_HEADERS]), hop_by_hop)),
        apply_updates,
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]
