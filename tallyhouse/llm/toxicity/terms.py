"""Feature selection and term counting for the toxicity model.

Abuse is usually a few words in a text about something else, so over the full vocabulary nearest
neighbours match on topic rather than tone. Terms are therefore limited to the words and stems
associated with the toxic label, as in Yang and Pedersen, "A Comparative Study on Feature Selection
in Text Categorization" (1997). All other words map to a single *background* term, so an isolated
toxic word has less weight in a long text than in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from tallyhouse.llm import ragged
from tallyhouse.llm.shards import Columns, map_shards
from tallyhouse.llm.words import NON_ALPHANUMERIC, split_words
from tallyhouse.scratch import ScratchSpace

# ``stem*`` matches any longer word with that prefix, which covers forms not seen in training.
STEM_LENGTHS = range(3, 9)

# Minimum G statistic for a term; about one term in 30,000 reaches it by chance.
MIN_SIGNIFICANCE = 16.0

# Minimum factor by which a term must increase the odds of the toxic label.
MIN_ODDS_RATIO = 10.0


def select_terms(examples: DataFrame, scratch: ScratchSpace) -> list[str]:
    """Return all terms associated with the ``toxic`` label in ``examples``, most significant first."""
    counts = map_shards(
        examples, _count_word_forms, "term string, toxic long, clean long"
    )
    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    counts = scratch.save(counts.groupBy("term").agg(*sum_exprs))
    total_toxic, total_clean = counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return []

    toxic, clean = col("toxic"), col("clean")

    def g_contribution(observed: Column, class_total: int) -> Column:
        expected = (toxic + clean) * (class_total / (total_toxic + total_clean))
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = g_contribution(toxic, total_toxic) + g_contribution(
        clean, total_clean
    )
    meets_odds_ratio = toxic / total_toxic >= MIN_ODDS_RATIO * clean / total_clean
    ranked = (
        counts.filter(meets_odds_ratio & (g_statistic >= MIN_SIGNIFICANCE))
        .orderBy(
            g_statistic.desc(), col("term").endswith("*"), -F.length("term"), "term"
        )
        .select("term")
    )
    return [row.term for row in ranked.collect()]


def count_terms(
    terms: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text term frequencies in CSR form: distinct term ids, counts and row offsets.

    Each word counts towards the most significant term it matches. Id ``len(terms)`` is the
    background term.
    """
    words = split_words(texts, NON_ALPHANUMERIC)
    matches = (
        pc.index_in(form, terms).fill_null(len(terms))
        for form in _iter_word_forms(words.vocabulary)
    )
    term_ids = reduce(np.minimum, (indices.to_numpy() for indices in matches))
    num_features = len(terms) + 1
    flat_indices = (
        ragged.offsets_to_row_ids(words.bounds) * num_features + term_ids[words.ids]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        flat_indices % num_features,
        counts,
        np.searchsorted(flat_indices, np.arange(len(texts) + 1) * num_features),
    )


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the lower-cased words, then their stems of each length (null unless the word is longer)."""
    words = pc.utf8_lower(words)
    lengths = pc.utf8_length(words)
    yield words
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _count_word_forms(shard: pa.RecordBatch) -> Columns:
    """Count the toxic and clean texts in a shard that contain each word and each stem."""
    words = split_words(shard["text"], NON_ALPHANUMERIC)
    word_row_ids = ragged.offsets_to_row_ids(words.bounds)
    is_toxic = shard["toxic"].to_numpy(zero_copy_only=False)
    batches = []
    for form in _iter_word_forms(words.vocabulary):
        form = form.dictionary_encode(null_encoding="encode")
        flat_indices = np.sort(
            form.indices.to_numpy()[words.ids] * np.int64(len(shard)) + word_row_ids
        )
        term_ids, row_ids = np.divmod(
            flat_indices[ragged.find_run_offsets(flat_indices)[:-1]], len(shard)
        )
        toxic_counts = np.bincount(
            term_ids[is_toxic[row_ids]], minlength=len(form.dictionary)
        )
        counts = {
            "term": form.dictionary,
            "toxic": toxic_counts,
            "clean": np.bincount(term_ids) - toxic_counts,
        }
        batches.append(pa.record_batch(counts).drop_null())
    combined = pa.concat_batches(batches)
    return dict(zip(combined.column_names, combined.columns))
