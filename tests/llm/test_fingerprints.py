"""Tests for Lempel-Ziv fingerprints against the exact Jaccard similarity of phrase sets."""

import random

import pytest

from tallyhouse.llm.fingerprints import (
    estimate_jaccard,
    extract_lz_phrases,
    with_fingerprints,
)


def test_extracts_shortest_unseen_phrases():
    assert extract_lz_phrases("aababcabcdaé😀a") == {
        "a",
        "ab",
        "abc",
        "abcd",
        "aé",
        "😀",
    }
    assert extract_lz_phrases("") == set()


def test_jaccard_estimate_approximates_exact_similarity(frame):
    rng = random.Random(7)
    text, other_text = ("".join(rng.choices("abcdefgh é", k=20_000)) for _ in range(2))
    pairs = [
        (text, text[:prefix_len] + other_text[prefix_len:])
        for prefix_len in (0, 10_000, 18_000, 20_000)
    ]
    pairs += [("aababc", "aabx"), (text, "XYZ"), ("a", "")]
    df = with_fingerprints(
        frame(pairs, "a STRING, b STRING"), {"of_a": "a", "of_b": "b"}
    )
    for a, b, estimate in df.select(
        "a", "b", estimate_jaccard("of_a", "of_b")
    ).collect():
        exact = len(extract_lz_phrases(a) & extract_lz_phrases(b)) / len(
            extract_lz_phrases(a) | extract_lz_phrases(b)
        )
        assert estimate == pytest.approx(
            exact, abs=0.09 if 0 < exact < 1 and a == text else 0
        )


def test_handles_edge_case_rows(docs, clashing, small_shards):
    long_text = "a" * 3_000_000
    suffix = "".join(map(chr, range(0x4E00, 0x5E00)))
    df = with_fingerprints(
        clashing(docs([None, "", "same", "same", long_text, long_text + suffix]))
    )
    df = df.select(
        "doc_id", "fingerprint", estimate_jaccard("fingerprint", "fingerprint")
    )
    _, fingerprints, self_similarities = zip(*sorted(df.collect()))
    assert (
        fingerprints[0] == fingerprints[1] == []
        and fingerprints[2] == fingerprints[3]
        and fingerprints[4] != fingerprints[5]
    )
    assert [len(fingerprint) for fingerprint in fingerprints[2:]] == [4, 4, 256, 256]
    assert set(self_similarities) == {1.0}
    assert with_fingerprints(docs([])).isEmpty()
