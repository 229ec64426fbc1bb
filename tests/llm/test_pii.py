"""Tests for PII span detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import pii, plans
from tallyhouse.llm.pii import boosting
from tallyhouse.llm.spans import redact
from tests.llm.support import read_rows
from tests.support import physical_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(pii.planted_examples(spark))


def test_base_spans_match_reference_patterns(docs, clashing, model):
    rng = random.Random(2)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+1",
        "(",
        "25",
        "6",
        "0",
        "😀",
        "\n",
        "1.2.3.",
        "x",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111 ",
        "555-0100",
        "00000000000255",
        "+44 20 7946 0958",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.256.1.2.3.4",
        "99999999999999999999.1.1.1",
    ]
    result_df = pii.find_personal_data(clashing(docs([*texts, (0, texts[0])])), model)
    assert "Python" not in physical_plan(result_df)
    rows = result_df.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert [
            span[:3] for span in row.personal_data if span.base
        ] == find_reference_spans(row.text)


def test_long_runs_and_many_matches_are_not_truncated(docs, model):
    runs = ["7" * 200_000, "a" * 200_000 + "@", "x@y" + ".z" * 50_000, "1 " * 100_000]
    texts = [f"{run}; a@b.co" for run in runs] + ["see 10.0.0.1, " * 5_000]
    result_df = (
        pii.find_personal_data(docs(texts), model)
        .orderBy("doc_id")
        .select("personal_data")
    )
    spans_by_doc = [row[0] for row in result_df.collect()]
    assert [len(spans) for spans in spans_by_doc] == [1, 1, 2, 1, 5_000]
    assert [spans[-1].end for spans in spans_by_doc] == [
        len(text.rstrip(", ")) for text in texts
    ]


def test_non_base_spans_are_classified_by_context_and_format(docs, model):
    cases = {
        "Call me at 2025550143 today.": "Call me at [PHONE] today.",
        "Your order number 2025550143 is late.": None,
        "The desk has (202) 555-0143, I think.": "The desk has [PHONE], I think.",
        "Ask jo.doe [at] example [dot] org about it.": "Ask [EMAIL] about it.",
        "It came from 2001:db8:85a3::7334 again.": "It came from [IP] again.",
        "so +1 (202) 555-0143 4111111111111111 ok": "so [PHONE] [CARD] ok",
        "Released 2021-03-14 12:30:45 to 1 250 000 people.": None,
        "See ISBN 978-3-161-48410-0, version 2.0.": None,
    }
    result_df = pii.find_personal_data(docs(list(cases)), model)
    redacted = dict(
        result_df.select("text", redact(col("text"), col("personal_data"))).collect()
    )
    assert redacted == {text: expected or text for text, expected in cases.items()}


def test_precision_and_recall_on_held_out_examples(spark, model):
    rows = pii.find_personal_data(
        pii.planted_examples(spark, 1500, seed=1), model
    ).collect()
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted = {
        (i, *span[:3]) for i, row in enumerate(rows) for span in row.personal_data
    }
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))


def test_margin_sql_matches_fitted_trees(frame):
    features = np.random.default_rng(4).integers(0, 9, (400, 3))
    labels = (features[:, 0] > 4) ^ (features[:, 2] > 2)
    trees = boosting.fit_trees(features, labels, 8, 3)
    df = frame([(row,) for row in features.tolist()], "f ARRAY<INT>")
    sql_margins = [
        row[0] for row in df.selectExpr(boosting.build_margin_sql(trees, "f")).collect()
    ]
    assert sql_margins == pytest.approx(boosting.predict_margins(trees, features))
    assert ((np.array(sql_margins) > 0) == labels).all()


def test_empty_tables(spark, docs):
    untrained = pii.fit_span_model(pii.planted_examples(spark, 0))
    (spans,) = pii.find_personal_data(
        docs(["a@b.co, call 202-555-0143"]), untrained
    ).first()[2:]
    assert [span[:3] for span in spans] == [("email", 0, 6)]
    assert pii.find_personal_data(docs([]), untrained).isEmpty()


def test_plan_reports_base_spans_without_flagging_plain_prose(spark, sample):
    texts = dict(read_rows(sample, "documents", "doc_id", "text"))
    for row in plans.personal_data_spans(spark, sample).collect():
        text = texts.pop(row.doc_id)
        labels = [":".join(map(str, span)) for span in find_reference_spans(text)]
        assert row[1:5] == tuple(
            sum(kind in label for label in labels) for kind in pii.KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        assert not row.spans or labels or re.search(r"\d{4}\b", text)
    assert not texts
