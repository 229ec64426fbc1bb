"""Tests comparing block-max search with a full scan, and toxicity scores with held-out labels."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length

from tallyhouse.llm import plans, toxicity
from tallyhouse.llm.toxicity.block_max import BlockMaxIndex, SparseVector
from tests.llm.support import read_rows
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Synthetic toxic terms.
INSULTS = ["grobble", "grobbling", "snarkwit"]


def to_sparse_vector(dense):
    return SparseVector(dense.nonzero()[0], dense[dense > 0])


@pytest.mark.parametrize("count", [1, 7, 5000])
def test_block_max_search_matches_full_scan_including_ties(count):
    rng = np.random.default_rng(count)
    matrix = rng.integers(1, 4, (1500, 30)) * (rng.random((1500, 30)) < 0.1) * 1.0
    index = BlockMaxIndex([to_sparse_vector(row) for row in matrix], 30)
    for query in matrix[:40]:
        exact = matrix @ query
        expected = [
            row for row in np.argsort(-exact, kind="stable")[:count] if exact[row]
        ]
        rows, scores = index.nearest(to_sparse_vector(query), count)
        assert (rows.tolist(), scores.tolist()) == (expected, exact[expected].tolist())


def test_prunes_blocks_that_cannot_reach_top_k():
    index = BlockMaxIndex(
        [to_sparse_vector(np.array([weight + 1.0])) for weight in range(5000)], 1
    )
    with mock.patch.object(index, "_score", wraps=index._score) as score_spy:
        assert index.nearest(to_sparse_vector(np.ones(1)), 2)[0].tolist() == [
            4999,
            4998,
        ]
    assert sum(len(call.args[0]) for call in score_spy.call_args_list) <= 4


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = []
    for doc_id in range(300):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(20, 200))]
        if doc_id % 6 == 0:
            words += rng.choices(INSULTS, k=2 + len(words) // 50)
        texts.append(" ".join(words))
    return texts, [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]


def test_scores_and_evidence_for_edge_case_rows(
    docs, frame, clashing, corpus, small_shards
):
    texts, labels = corpus
    dirty_labels = [labels[0], (None, 1), (1, None), (999, 1)]
    model = toxicity.fit_toxicity(
        clashing(docs(texts)), frame(labels + dirty_labels, LABELS_SCHEMA)
    )
    long_text = "w1 " * 1_500_000
    queries = ["w1 GROBBLED, snarkwit w2", None, "", "w1 w2"]
    queries += [long_text + "grobble", long_text + "grobble " * 9000]
    scored_df = toxicity.score_toxicity(
        clashing(docs([*queries, (0, queries[0])])), model
    )
    toxic, duplicate, null, empty, clean, one_hit, many_hits = (
        scored_df.drop("text").orderBy("doc_id").collect()
    )
    assert (
        toxic == duplicate
        and min(toxic.score, many_hits.score) > 0.9
        and len(toxic.toxic_terms) == 2
    )
    assert null.score == empty.score == clean.score == one_hit.score < 0.05
    assert null.neighbours == [] and toxic.size == "kept"

    dense = np.zeros((len(texts) + 1, len(model.terms) + 1))
    for row, vector in zip(dense, model.vectors(pa.array([*texts, queries[0]]))):
        row[vector.terms] = vector.weights
    cosines = dense[:-1] @ dense[-1]
    neighbours = [n for n in toxic.neighbours for _ in range(n.votes)]
    assert [n.similarity for n in neighbours] == pytest.approx(sorted(cosines)[:-8:-1])
    assert all(n.similarity == pytest.approx(cosines[n.doc_id]) for n in neighbours)

    filtered_df = toxicity.drop_toxic(clashing(docs(queries[:4])), model)
    assert_rows(
        filtered_df.select("text", "score"), [(text, "kept") for text in queries[1:4]]
    )


def test_vocabulary_retains_rare_toxic_term_among_thousands_of_stronger_terms(
    docs, frame
):
    rng = random.Random(7)
    # Synthetic toxic terms, each with six unique stems.
    common_terms = [f"{i:03}grobble" for i in range(400)]
    injected = [common_terms] * 20 + [["snarkwit"] * 3] * 10 + [[]] * 1000
    texts = [
        " ".join([f"w{rng.randrange(400)}" for _ in range(100)] + terms)
        for terms in injected
    ]
    labels = [(doc_id, int(bool(terms))) for doc_id, terms in enumerate(injected)]
    model = toxicity.fit_toxicity(docs(texts), frame(labels, LABELS_SCHEMA))
    filtered_df = toxicity.drop_toxic(docs(["w1 snarkwit w2", "w1 w2"]), model)
    assert_rows(filtered_df.select("text"), [("w1 w2",)])
    # The rare term is shorter and has five stems.
    assert len(model.terms) == 7 * len(common_terms) + 6


def test_duplicate_texts_count_as_one_example_with_one_vote(docs, frame):
    docs_df = docs(["a"] * 200 + ["b", "c", "d", (0, "a")])
    labels_df = frame(
        [(doc_id, int(doc_id < 200)) for doc_id in range(203)], LABELS_SCHEMA
    )
    model = toxicity.fit_toxicity(docs_df, labels_df, max_examples=4)
    (neighbour,) = toxicity.score_toxicity(docs(["e"]), model).first().neighbours
    assert (neighbour.doc_id, neighbour.votes, neighbour.toxic_share) == (0, 4, 1 / 4)


@pytest.mark.parametrize("marks, share", [([1, 0, 0], 0), ([0, 1], 1), ([0, 1, 1], 1)])
def test_text_is_toxic_if_at_least_half_of_duplicates_are_toxic(
    docs, frame, marks, share
):
    docs_df = docs(["a"] * len(marks) + [(0, "a")] * 2)
    model = toxicity.fit_toxicity(docs_df, frame([*enumerate(marks)], LABELS_SCHEMA))
    (neighbour,) = toxicity.score_toxicity(docs_df, model).first().neighbours
    assert (neighbour.doc_id, neighbour.votes, neighbour.toxic_share) == (0, 1, share)


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4), ([(0, 1), (1, 1)], 3 / 4)]
)
def test_empty_or_single_class_labels(docs, frame, labels, score):
    docs_df = docs(["a b", "c"])
    model = toxicity.fit_toxicity(docs_df, frame(labels, LABELS_SCHEMA))
    scores = [row.score for row in toxicity.score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([score] * 2, abs=0.01)


def test_empty_input(docs, frame):
    model = toxicity.fit_toxicity(docs([]), frame([(0, 1)], LABELS_SCHEMA))
    assert toxicity.score_toxicity(docs([]), model).isEmpty()


def test_held_out_precision_recall_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = plans.toxicity_scores(spark, data_dir).filter(col("held_out")).collect()
    results = [
        (labels[r.doc_id], r.predicted, r.score) for r in rows if r.doc_id in labels
    ]
    y_true, y_pred, scores = map(np.array, zip(*results))
    assert y_true[y_pred == 1].mean() >= 0.97 and y_pred[y_true == 1].mean() >= 0.9
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.015)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_held_out_recall_is_robust_to_duplicated_toxic_text(
    spark, docs, frame, data_root, ending
):
    data_dir = str(data_root / "sf0.1")
    docs_df = plans.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    labels_df = plans.read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", "toxic"
    )
    train_labels_df = labels_df.filter(~plans.is_held_out())
    toxic_df = docs_df.join(train_labels_df.filter("toxic = 1"), "doc_id")
    longest_text = toxic_df.orderBy(length("text").desc(), "doc_id").first().text

    # The duplicates make up a third of the labelled training rows.
    ids = range(10**9, 10**9 + train_labels_df.count() // 2)
    model = toxicity.fit_toxicity(
        docs_df.union(
            docs([(doc_id, longest_text + ending.format(doc_id)) for doc_id in ids])
        ),
        train_labels_df.union(frame([(doc_id, 1) for doc_id in ids], LABELS_SCHEMA)),
    )
    scored_df = toxicity.score_toxicity(
        docs_df.join(labels_df.filter(plans.is_held_out()), "doc_id"), model
    )
    y_true, scores = map(np.array, zip(*scored_df.select("toxic", "score").collect()))
    y_pred = scores >= toxicity.THRESHOLD
    assert y_pred[y_true == 1].mean() >= 0.9 and y_true[y_pred].mean() >= 0.97
