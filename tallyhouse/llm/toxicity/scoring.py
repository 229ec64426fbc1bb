"""Fit the k-nearest-neighbour toxicity model and score documents with it."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, sha2, unhex

from tallyhouse.llm.shards import (
    Columns,
    with_text_udf_columns,
    select_id_and_text,
    map_shards,
    apply_text_udf,
)
from tallyhouse.llm.toxicity.near_copies import drop_near_duplicates
from tallyhouse.llm.toxicity.neighbours import PREDICTION_SCHEMA, ToxicityModel
from tallyhouse.llm.toxicity.terms import count_terms, select_terms
from tallyhouse.scratch import ScratchSpace

THRESHOLD = 0.7


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 7,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The training set is the ``max_examples`` distinct labelled texts with the smallest digests.
    Every task holds a copy of the model, which includes all terms associated with the toxic label.
    Document frequencies are computed over all of ``docs``. The ``k`` nearest examples vote on a text.

    Null ids and labels are ignored, and an id is toxic if any of its labels is. Exact duplicates
    are merged into one example, which takes the smallest labelled id and is toxic if at least half
    of its labelled ids are. Near-duplicates with the same label all vote, but count only once in
    feature selection. With no examples, every score is 0.5.
    """
    texts = select_id_and_text(docs)
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.save(_sample_examples(texts, labels, max_examples))
        deduplicated = drop_near_duplicates(examples, scratch)
        terms = pa.array(select_terms(deduplicated, scratch), pa.string())
        schema = "numbers array<long>, counts array<long>"
        term_counts = with_text_udf_columns(
            examples, "text", partial(_compute_term_frequencies, terms), schema
        )
        term_counts = term_counts.drop("digest", "text").toArrow()
    return ToxicityModel(terms, _compute_idf(texts, terms), term_counts, k)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a calibrated toxicity ``score`` and its supporting evidence to each row, without a shuffle.

    The evidence is the ``toxic_terms`` in the text and the voting ``neighbours``, nearest first,
    with their exact cosine ``similarity``. A text without words has neither, and scores like one
    whose neighbours are all clean.
    """
    return with_text_udf_columns(docs, "text", model.judge, PREDICTION_SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    return docs.filter(
        apply_text_udf("text", model.judge, PREDICTION_SCHEMA)["score"] < threshold
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts, deduplicating by digest so only sampled texts are shuffled."""
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    is_majority_toxic = 2 * count_if("toxic") >= F.count("toxic")
    sampled = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id", "digest").distinct(), "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), is_majority_toxic.alias("toxic"))
        .orderBy("digest")
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled), ["doc_id", "digest"])
    return examples.dropDuplicates(["digest"])


def _compute_idf(texts: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term, including the background term."""
    counts = map_shards(
        texts.select("text"),
        partial(_count_document_frequencies, terms),
        "term long, holders long",
    )
    doc_freqs = np.zeros(len(terms) + 1)
    for term_id, count in counts.groupBy("term").sum("holders").collect():
        doc_freqs[term_id] = count
    return 1 + np.log((1 + texts.count()) / (1 + doc_freqs))


def _count_document_frequencies(terms: pa.Array, shard: pa.RecordBatch) -> Columns:
    term_ids, doc_freqs = np.unique(
        count_terms(terms, shard["text"])[0], return_counts=True
    )
    return {"term": term_ids, "holders": doc_freqs}


def _compute_term_frequencies(terms: pa.Array, texts: pa.Array) -> Columns:
    term_ids, counts, offsets = count_terms(terms, texts)
    return {
        "numbers": pa.ListArray.from_arrays(offsets, term_ids),
        "counts": pa.ListArray.from_arrays(offsets, counts),
    }
