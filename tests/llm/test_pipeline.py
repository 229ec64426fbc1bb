"""End-to-end tests for the corpus pipeline on a small corpus with one test case per stage."""

import random
from collections import Counter
from itertools import accumulate
from unittest import mock

import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.tokens import read_tokens
from tallyhouse.sources.dataset import table_path
from tests.support import to_arrow_table, collect_rows

TABLES = {
    "documents": "doc_id BIGINT, text STRING, source STRING, score STRING, size STRING",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


def write_corpus(data_dir, **tables):
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(150)]
    toxic_ids = set(range(0, 150, 5))
    # "snarkwit" is a synthetic toxic term.
    texts = [
        text + " snarkwit" * 3 * (doc_id in toxic_ids)
        for doc_id, text in enumerate(texts)
    ]
    texts += [texts[1], f"{texts[2]} more", None, "", "long " * 3000]
    documents = [
        (n, text, [*"abbb", None][n % 7 % 5], "x", None) for n, text in enumerate(texts)
    ]
    documents.append(documents[4])
    data_dir = write_corpus(
        tmp_path,
        documents=documents,
        labels=[(doc_id, int(doc_id in toxic_ids)) for doc_id in range(120)],
        benchmark=[(1, " ".join(texts[3].split()[30:45])), (2, None)],
    )

    stage_inputs = []

    def with_input_capture(stage):
        def wrapper(session, docs_df, *dirs):
            stage_inputs.append(collect_rows(docs_df))
            return stage(session, docs_df, *dirs)

        return wrapper

    stages = [
        (name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    with mock.patch.object(corpus_pipeline, "STAGES", stages):
        written = sorted(
            corpus_pipeline.run(spark, data_dir, f"{tmp_path}/ids").collect()
        )
    assert read_tokens(spark, f"{tmp_path}/ids").count() == len(written)

    ids = [Counter(row[0] for row in rows) for rows in stage_inputs]
    assert [set(before - after) for before, after in zip(ids, ids[1:4])] == [
        toxic_ids,
        {150, 151},
        {3},
    ]
    assert set(stage_inputs[4]) < set(stage_inputs[3]) < set(documents)
    assert {ids[4][row[0]] for row in stage_inputs[3] if row[2] == "a" and row[1]} <= {
        1,
        2,
        3,
    }
    assert Counter(row.doc_id for row in written) == ids[4] and max(ids[4].values()) > 1
    assert [row.start for row in written] == [
        0,
        *accumulate(r.n_tokens for r in written[:-1]),
    ]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
