"""Expressions on arrays of *spans*: structs with a 0-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    substr,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

_SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0.

    Works in blocks, because appending to an array element by element takes quadratic time.
    """

    def reduce_block(block: Column) -> Column:
        return aggregate(block, lit(0), lambda acc, x: combine(acc, x))

    def scan_block(block: Column) -> Column:
        return transform(block, lambda _, i: reduce_block(F.slice(block, 1, i)))

    def split_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    def scan_with_carry(block: Column, carry: Column) -> Column:
        return transform(scan_block(block), lambda prefix: combine(carry, prefix))

    def scan_all_blocks(blocks: Column) -> Column:
        return flatten(
            zip_with(
                blocks,
                let(transform(blocks, reduce_block), scan_block),
                scan_with_carry,
            )
        )

    return let(let(values, split_blocks), scan_all_blocks)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, which must be sorted by start.

    Each merged span takes its other fields from the first span in its group.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        start_markers = transform(
            sorted_spans, lambda s, i: when((i == 0) | (s["start"] > max_ends[i]), i)
        )

        def merge_groups(group_starts: Column) -> Column:
            def extend_span(start_idx: Column, group_idx: Column) -> Column:
                end_idx = coalesce(get(group_starts, group_idx + 1), size(sorted_spans))
                return sorted_spans[start_idx].withField("end", max_ends[end_idx])

            return transform(group_starts, extend_span)

        return let(array_compact(start_markers), merge_groups)

    def scan_and_merge(sorted_spans: Column) -> Column:
        max_ends = exclusive_scan(array_append(sorted_spans["end"], 0), greatest)
        return let(max_ends, lambda ends: merge(sorted_spans, ends))

    return let(spans, scan_and_merge)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its ``kind``, such as ``[EMAIL]``.

    Spans must use code point offsets and be sorted by start.
    """

    def replace_spans(merged: Column) -> Column:
        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(merged, i - 1)["end"])
            prefix = substring(text, prev_end + 1, span["start"] - prev_end)
            return concat(prefix, lit("["), upper(span["kind"]), lit("]"))

        suffix = substr(text, zeroifnull(array_max(merged["end"])) + 1)
        return concat(array_join(transform(merged, redact_segment), ""), suffix)

    return let(merge_spans(spans), replace_spans)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, for logging without the matched text."""
    labels = transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"]))
    return array_join(labels, ",")
