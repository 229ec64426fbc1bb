"""Tests for word splitting, sharding, spans, prefix sums and calibration."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from tallyhouse.llm import shards, spans
from tallyhouse.llm.calibration import Calibration, sigmoid
from tallyhouse.llm.totals import with_prefix_sums
from tallyhouse.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, split_words
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import overridden
from tests.support import assert_rows

SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"


@settings(deadline=None)
@given(
    st.lists(st.text("aB9 _.\t\x0b\x00\x1cÉ 😀"), min_size=1),
    st.sampled_from([WHITE_SPACE, NON_ALPHANUMERIC]),
)
def test_split_words_matches_regex(texts, separators):
    words = split_words(pa.array(["left out", *texts])[1:], separators)
    actual = words.vocabulary.take(words.ids).to_pylist()
    for i, text in enumerate(texts):
        expected = re.findall(
            b"[^" + re.escape(separators) + b"]+", text.encode().lower()
        )
        assert actual[slice(*words.bounds[i : i + 2])] == [w.decode() for w in expected]


def test_shards_respect_byte_and_row_limits():
    max_rows = 1 << shards.ROW_INDEX_BITS
    texts = ["a", "b" * (shards.SHARD_BYTES + 1), *[""] * (max_rows + 1)]
    assert [len(s) for s in shards.iter_shards([pa.record_batch({"text": texts})])] == [
        1,
        1,
        max_rows,
        1,
    ]


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 700])
def test_exclusive_scan_across_block_boundaries(frame, length):
    values = [i % 7 for i in range(length)]
    prefix_sums = spans.exclusive_scan(col("v"), lambda acc, x: acc + x)
    (actual,) = frame([(values,)], "v ARRAY<INT>").select(prefix_sums).first()
    assert actual == [0, *accumulate(values)][:-1]


def test_redaction_merges_overlapping_and_nested_spans(frame):
    pii_spans = [("ip", 0, 3), ("card", 1, 2), ("card", 2, 5), ("email", 6, 8)]
    df = frame(
        [("0123😀5678é", pii_spans), ("plain", []), (None, [])],
        f"text STRING, {SPANS_SCHEMA}",
    )
    result = df.select(spans.redact(col("text"), col("spans")))
    assert_rows(result, [("[IP]5[EMAIL]8é",), ("plain",), (None,)])


def test_prefix_sums_across_range_partitions(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with overridden(spark, no_coalesce_conf), ScratchSpace(spark, "test") as scratch:
        values = {"rank": lit(1), "sum": col("id")}
        totals = with_prefix_sums(spark.range(50), [desc("id")], values, scratch)
        assert_rows(totals, [(n, 49 - n, sum(range(n + 1, 50))) for n in range(50)])


def test_calibration_recovers_true_parameters():
    rng = np.random.default_rng(1)
    raw_scores = rng.normal(size=20_000)
    calibration = Calibration.fit(
        raw_scores, rng.random(len(raw_scores)) < sigmoid(2 * raw_scores - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_calibration_avoids_overconfidence_on_separable_data():
    calibration = Calibration.fit(np.array([0.0, 0, 0, 1]), np.array([0, 0, 0, 1]))
    assert calibration.probability(np.array([0, 1])) == pytest.approx(
        [1 / 5, 2 / 3], abs=0.01
    )
