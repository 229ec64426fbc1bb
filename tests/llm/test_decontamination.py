"""Tests for the FM-index and benchmark passage search against brute-force references."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import decontamination, plans
from tallyhouse.llm.decontamination.fm_index import FMIndex, build_suffix_array
from tallyhouse.scratch import materialize
from tests.llm.support import assert_matches_corpus_sql
from tests.support import assert_rows, collect_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
TEN_WORDS = "one two three four five six seven eight nine ten"

symbol_lists = st.lists(st.integers(1, 5), max_size=150)


@settings(deadline=None)
@given(symbol_lists)
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert list(build_suffix_array(np.array(text))) == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(symbol_lists, st.data())
def test_fm_index_locates_all_occurrences(text, data):
    phrase = data.draw(st.lists(st.sampled_from([0, *text]), min_size=1, max_size=4))
    index = FMIndex(**FMIndex.build(np.array(text, int)))
    (start,), (end,) = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, end))) == expected


def brute_force_contamination(text, items, ngram_size):
    def tokenize(value):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(ngram_size, len(item))
        ngrams = [item[i : i + width] for i in range(len(item) - width + 1) if item]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item) for item in matched_item_ids - {None}),
    )


def test_search_matches_brute_force_across_shards_and_blocks(
    docs, frame, clashing, small_shards
):
    rng = random.Random(3)

    def generate_text(max_words):
        words = rng.choices(["a", "A", "b", "é", "É", "9"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n, generate_text(7)) for n in range(12)] + [
        (20, None),
        (21, "?!"),
        (None, "9 9 9"),
    ]
    texts = [(n, generate_text(40)) for n in range(60)] + [
        (70, None),
        (71, ""),
        (None, items[0][1]),
    ]
    texts += [texts[0], (1, generate_text(40))]
    indexes = materialize(decontamination.index_shards(clashing(docs(texts))), "test")
    matches_df = decontamination.search_shards(
        indexes, frame(items * 2, ITEMS_SCHEMA), 4, block_bytes=200
    )
    results = []
    for row in matches_df.collect():
        matched_positions = [
            position for span in row.spans for position in range(*span)
        ]
        assert row.n_hit == len(matched_positions)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        results.append((row.doc_id, row.n_words, matched_positions, row.item_ids))
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in texts
    ]
    assert sorted(results, key=repr) == sorted(expected, key=repr)


def test_removes_contaminated_passages_or_documents(docs, frame, clashing):
    long_text = "filler " * 700_000
    texts = [
        f"«Hi» {TEN_WORDS.upper()}! End.",
        "one two three four five",
        TEN_WORDS[24:],
        None,
        long_text + TEN_WORDS,
    ]
    df = clashing(docs(texts).coalesce(1).sortWithinPartitions("doc_id"))
    passages = decontamination.find_passages(
        df, frame([(1, f"zero {TEN_WORDS}")], ITEMS_SCHEMA)
    )
    cleaned_df = decontamination.cut_passages(df, passages)
    uncontaminated_df = decontamination.drop_contaminated(df, passages)
    assert cleaned_df.columns == uncontaminated_df.columns == df.columns
    expected = ["«Hi» End.", *texts[1:4], long_text]
    assert_rows(
        cleaned_df.select("doc_id", "text", "spans"),
        [(*row, "kept") for row in enumerate(expected)],
    )
    assert_rows(uncontaminated_df.select("doc_id"), [(1,), (2,), (3,)])


def test_empty_tables(docs, frame):
    assert decontamination.find_passages(
        docs([]), frame([(1, TEN_WORDS)], ITEMS_SCHEMA)
    ).isEmpty()
    empty_benchmark_result = decontamination.find_passages(
        docs([TEN_WORDS]), frame([], ITEMS_SCHEMA)
    )
    assert collect_rows(empty_benchmark_result.drop("checksum")) == [(0, 10, [], 0, [])]


def test_benchmark_overlap_matches_reference_sql(spark, sample):
    result = plans.benchmark_overlap(spark, sample)
    assert_matches_corpus_sql(result, sample, plans.BENCHMARK_OVERLAP_SQL)
    assert not result.filter("contaminated").isEmpty()
