"""Classify candidate PII spans using gradient-boosted trees and calibrated thresholds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    exists,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.pii.boosting import (
    Tree,
    fit_trees,
    build_margin_sql,
    predict_margins,
)
from tallyhouse.llm.pii.candidates import FEATURES, KINDS, find_candidates
from tallyhouse.llm.shards import whole_text
from tallyhouse.llm.spans import let, exclusive_scan

# Texts are hashed into this many folds, one of which is held out from training for calibration.
_CALIBRATION_FOLDS = 4

# A threshold that no probability reaches.
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: boosted trees, their calibration, and a probability threshold per kind."""

    trees: Sequence[Tree]
    calibration: Calibration
    thresholds: Mapping[str, float]


def fit_span_model(
    examples: DataFrame,
    min_precision: float = 0.98,
    num_trees: int = 30,
    max_depth: int = 5,
    max_candidates: int = 50_000,
) -> SpanModel:
    """Train a model on ``text`` labeled with PII ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a labeled span. Training uses the
    ``max_candidates`` candidates with the lowest text hashes. Candidates from a quarter of the
    texts are held out to calibrate the trees and select each kind's lowest threshold that meets
    ``min_precision``. Null texts and spans are treated as empty, and a model trained without
    examples detects only base spans.
    """
    labeled = examples.select(whole_text().alias("text"), "spans")
    candidates = labeled.select(
        "spans", xxhash64("text").alias("lot"), inline(find_candidates(col("text")))
    )

    def matches_candidate(span: Column) -> Column:
        conditions = [span[name] == col(name) for name in ("kind", "start", "end")]
        return conditions[0] & conditions[1] & conditions[2]

    label = coalesce(exists("spans", matches_candidate), lit(False)).alias("right")
    sample = candidates.select("lot", "start", "features", "kind", "base", label)
    rows = sample.orderBy(*sample.columns).limit(max_candidates).collect()

    text_hashes, _, features, kinds, is_base, labels = (
        zip(*rows) if rows else [()] * len(sample.columns)
    )
    features = np.array(features, np.int64).reshape(-1, len(FEATURES))
    kinds = np.array(kinds, str)
    is_base = np.array(is_base, bool)
    labels = np.array(labels, bool)
    held_out = np.array(text_hashes, np.int64) % _CALIBRATION_FOLDS == 0

    ensemble = fit_trees(features[~held_out], labels[~held_out], num_trees, max_depth)
    margins = predict_margins(ensemble, features)
    calibration = Calibration.fit(margins[held_out], labels[held_out])
    probabilities = calibration.probability(margins)
    thresholds = {}
    for kind in KINDS:
        eval_mask = held_out & ~is_base & (kinds == kind)
        thresholds[kind] = _select_threshold(
            probabilities[eval_mask], labels[eval_mask], min_precision
        )
    return SpanModel(ensemble, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``personal_data`` column of spans to redact, sorted by start and then by kind.

    Each span has a ``kind`` from ``KINDS``, ``start`` and ``end`` offsets in code points, a
    calibrated ``probability``, and a ``base`` flag marking a well-formed match of a strict pattern.
    Base spans are always kept. Any other span must meet its kind's threshold and not be contained
    in an earlier or wider span. Use :func:`tallyhouse.llm.spans.redact` to mask the spans.

    This is a single projection of built-in functions, with no shuffle or Python UDFs. Rows are
    processed independently, and null and empty texts have no spans.
    """
    output_col = "personal_data"
    calibration = model.calibration
    logit = f"{calibration.slope!r}D * {build_margin_sql(model.trees, 'c.features')} + {calibration.intercept!r}D"
    scored = expr(
        f"transform({output_col}, c -> named_struct('kind', c.kind, 'start', c.start, 'end', c.end, "
        f"'base', c.base, 'probability', 1 / (1 + exp(-({logit})))))"
    )
    thresholds = create_map(
        *(lit(part) for pair in model.thresholds.items() for part in pair)
    )
    accepted = F.filter(
        scored, lambda s: s["base"] | (s["probability"] >= thresholds[s["kind"]])
    )
    widest_first = _sort_spans(
        accepted,
        lambda span: [span["start"], -span["end"], ~span["base"], -span["probability"]],
    )
    ordered = _sort_spans(
        let(widest_first, _remove_covered_spans),
        lambda span: [
            span["start"],
            array_position(lit([*KINDS]), span["kind"]),
            span["end"],
        ],
    )
    return docs.withColumn(output_col, find_candidates(whole_text())).withColumn(
        output_col, ordered
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets ``min_precision``, else an unreachable one."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        fields = (key.alias(f"key{index}") for index, key in enumerate(key_fn(span)))
        return struct(*fields, span.alias("span"))

    return sort_array(transform(spans, with_sort_keys))["span"]


def _remove_covered_spans(spans: Column) -> Column:
    def filter_spans(prev_max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["base"] | (span["end"] > prev_max_ends[i])
        )

    return let(exclusive_scan(spans["end"], greatest), filter_spans)
