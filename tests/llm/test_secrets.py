"""Tests comparing trigram-indexed secret detection with a full scan. All credentials are fake."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import plans, secrets
from tallyhouse.llm.secrets.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.support import read_rows

atoms = st.sampled_from(
    ["a", "B", "ab", "abc", "é", "[ab]", "[^a]", "[a-c]", ".", r"\w", "(?=a)"]
)
patterns = st.recursive(
    atoms,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{4,5}", "+?"]),
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(
    patterns,
    st.lists(st.lists(st.sampled_from(["a", "B", "Ab", "abc", "é"]), max_size=6)),
)
def test_trigram_prefilter_has_no_false_negatives(pattern, fragments):
    texts = ["", *map("".join, fragments)]
    candidates = TrigramIndex(pa.array(texts)).candidates(build_trigram_query(pattern))
    matching = {n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)}
    assert matching <= set(candidates.tolist())


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ("(?i)api_?key=", [0, 1]),
        (r"(token|secret)\s+x", [3]),
        ("api.*zzz", []),
        ("a.i", range(5)),
    ],
)
def test_candidates_contain_required_trigrams(pattern, expected):
    index = TrigramIndex(
        pa.array(["APIKEY=1", "an api_key=", "api key=", "a token", "none"])
    )
    assert index.candidates(build_trigram_query(pattern)).tolist() == list(expected)


def test_only_hex_rule_requires_full_scan():
    assert [
        r.kind for r in secrets.RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]


def test_finds_spans_in_edge_case_rows(docs, clashing, small_shards):
    long_text = "word " * 1_000_000
    cases = {
        '😀 Api_Key\' :  "abcdefghijkl"': [("assign", 2, 27)],
        "token=abcdefghijk secret": [],
        "token=secret: abcdefghijklmnop": [],
        "paſſword=abcdefghijklmnop": [],
        f"passwd={'0f' * 8}": [("assign", 0, 23), ("hex", 7, 23)],
        f"{'f' * 15} AKIA{'Z' * 13} AKIA{'Z' * 14}": [("access", 34, 52)],
        f"ghp_{'x' * 36} at db://me:not-real@host": [
            ("github", 0, 40),
            ("url_password", 46, 61),
        ],
        f"{long_text}AKIA{'Z' * 16}": [("access", len(long_text), len(long_text) + 20)],
        "": [],
        None: [],
    }
    rows = secrets.find_secrets(clashing(docs([*cases, *cases]))).collect()
    assert len(rows) == 2 * len(cases)
    assert all([tuple(span) for span in row.secrets] == cases[row.text] for row in rows)
    assert secrets.find_secrets(docs([])).isEmpty()


def test_plan_matches_full_scan(spark, sample):
    texts = dict(read_rows(sample, "documents", "doc_id", "text"))
    for row in plans.secret_spans(spark, sample).collect():
        text = texts.pop(row.doc_id)
        spans_by_rule = [
            [(rule.kind, *span) for span in rule.spans(text)]
            for rule in secrets.BASE_RULES
        ]
        sorted_spans = sorted(sum(spans_by_rule, []), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in sorted_spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:] == (*map(len, spans_by_rule), digest, serialized)
    assert not texts
