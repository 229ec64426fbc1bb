"""Tests for the shingle similarity join, using a brute-force all-pairs reference."""

import random
from itertools import combinations
from unittest import mock

import pytest

from tallyhouse.llm import jaccard, plans
from tallyhouse.llm.jaccard import groups, join, prefixes
from tests.llm.support import assert_matches_corpus_sql
from tests.support import assert_rows, collect_rows


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, similarity):
    sets = [shingle_set(text, similarity.words) for text in texts]
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(texts)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    }


def brute_force_clusters(texts, similarity):
    roots = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(texts, similarity):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return [
        (n, len(shingle_set(t, similarity.words)), roots[n])
        for n, t in enumerate(texts)
    ]


def generate_near_duplicates(seed, count=220):
    """Generate texts as small edits of earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30)]
    texts = [rng.choices(vocabulary, k=length) for length in (2, 6, 25, 45, 45, 70)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.fixture
def many_parts(small_shards):
    """Lower the size limits so a small input spans many shards, buckets and edge partitions."""
    with mock.patch.object(prefixes, "TEXT_BYTES_PER_BUCKET", 4000):
        with mock.patch.object(groups, "LINKS_PER_TASK", 150):
            yield


@pytest.mark.parametrize("words, percent", [(5, 80), (2, 70)])
def test_clusters_match_brute_force(docs, many_parts, words, percent):
    texts = generate_near_duplicates(words)
    similarity = jaccard.Similarity(words, percent)
    clusters_df = jaccard.near_duplicate_groups(docs(texts), similarity).drop(
        "representative"
    )
    assert_rows(clusters_df, brute_force_clusters(texts, similarity))


def test_similar_pairs_match_brute_force_on_distinct_texts(docs, many_parts):
    texts = generate_near_duplicates(9)
    similarity = jaccard.Similarity(3, 60)
    edges_df, members_df = jaccard.similar_pairs(docs(texts), similarity)
    first_ids = [
        texts.index(text) if text else doc_id for doc_id, text in enumerate(texts)
    ]
    assert_rows(members_df, enumerate(first_ids))
    expected = brute_force_similar_pairs(texts, similarity).items()
    assert_rows(
        edges_df,
        [(*pair, sim) for pair, sim in expected if set(pair) <= set(first_ids)],
    )


def test_clusters_edge_case_rows(docs, clashing):
    long_text = " ".join(map(str, range(700_000)))
    texts = [
        None,
        "",
        " \n",
        "",
        "a b",
        "A\tb ",
        "a b c",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += [
        "1 2 3 4 5 6 7 x",
        "1 2 3 4 5 6 7 x y",
        "p q r s t u v",
        "p q r s t u v w",
    ]
    docs_df = clashing(docs([*texts, (6, "a b c"), (None, "a b")]))
    clusters_df = jaccard.near_duplicate_groups(docs_df).drop("representative")
    shingle_counts = [0, 0, 0, 0, 1, 1, 1, 1, 1, 699_996, 699_997, 4, 5, 3, 4]
    roots = [0, 1, 2, 3, 4, 4, 6, 7, 8, 9, 9, 11, 11, 13, 14]
    assert_rows(clusters_df, zip(range(15), shingle_counts, roots))


def test_deduplication_keeps_one_unmodified_row_per_cluster(docs, clashing):
    docs_df = clashing(
        docs([(7, "a b"), (3, "A B"), (5, None), (6, None), (8, "c"), (8, "d")])
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert_rows(deduplicated_df, [row for row in collect_rows(docs_df) if row[0] != 7])


def test_verified_pair_count_is_linear_in_cluster_size(docs):
    base = [f"w{i}" for i in range(200)]
    texts = [
        " ".join([*base[: n % 200], f"x{n}", *base[n % 200 + 1 :]]) for n in range(600)
    ]
    original_verify = join._Corpus.verify
    pair_counts = []

    def verify_spy(corpus, pairs):
        pair_counts.append(pairs.count())
        return original_verify(corpus, pairs)

    with mock.patch.object(join._Corpus, "verify", verify_spy):
        clusters_df = jaccard.near_duplicate_groups(docs(texts + texts[:1] * 300))
    assert_rows(clusters_df.groupBy("component_id").count(), [(0, 900)])
    assert sum(pair_counts) < 10 * len(texts)


def test_empty_input(docs):
    assert jaccard.near_duplicate_groups(docs([])).isEmpty()


def test_plan_matches_reference_sql(spark, sample):
    result_df = plans.near_duplicates(spark, sample)
    assert_matches_corpus_sql(result_df, sample, plans.NEAR_DUPLICATES_SQL)
