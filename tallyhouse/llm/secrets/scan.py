"""Scan texts for secrets, using a trigram index to prefilter the candidates for each rule."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.secrets.rules import RULES, Rule
from tallyhouse.llm.secrets.trigrams import Query, TrigramIndex, build_trigram_query
from tallyhouse.llm.shards import Columns, with_text_udf_columns


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start`` and ``end`` (in code points).

    Spans are sorted by start, then by rule order, and spans from different rules may overlap.
    Use :func:`tallyhouse.llm.spans.redact` to redact them.

    The trigram index is built locally for each shard, so there is no shuffle and posting lists are
    bounded by the shard size, even for frequent trigrams. A rule runs on the texts that satisfy its
    trigram query, or on all texts if it has no required trigram. Every row gets its own result, and
    null and empty texts have no secrets.
    """
    scan = partial(
        _scan_shard, [(rule, build_trigram_query(rule.pattern)) for rule in rules]
    )
    return with_text_udf_columns(
        docs, "text", scan, "secrets array<struct<kind: string, start: int, end: int>>"
    )


def _scan_shard(searches: Sequence[tuple[Rule, Query]], shard: pa.Array) -> Columns:
    index = TrigramIndex(shard)
    texts = shard.to_pylist()
    spans_by_row = [[] for _ in texts]
    for rule, query in searches:
        for row_idx in index.candidates(query).tolist():
            spans_by_row[row_idx] += [
                (rule.kind, *span) for span in rule.spans(texts[row_idx])
            ]
    return {
        "secrets": [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]
    }
