"""Benchmark decontamination by searching an FM-index of each training shard for benchmark n-grams.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so
matching ignores ASCII punctuation, whitespace and case. Each benchmark item (``item_id``, ``text``)
is split into sliding n-grams of ``window`` words; a shorter item is a single n-gram.

Null and empty texts have no words, in both documents and benchmarks. Duplicate items count once.
An item with a null ID still produces spans but is omitted from ``item_ids``. Every document row
gets one output row, even if its ID is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm import ragged
from tallyhouse.llm.decontamination.fm_index import FMIndex
from tallyhouse.llm.shards import Columns, select_id_and_text, map_shards, whole_text
from tallyhouse.llm.spans import let, merge_spans
from tallyhouse.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.scratch import ScratchSpace, materialize

WINDOW = 10

# Approximate size of the benchmark blocks, which are sent to the shards one at a time.
BENCHMARK_BLOCK_BYTES = 4 << 20

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# End-of-document sentinel that prevents matches across documents. Word symbols are numbered above it.
_DOCUMENT_END = 1

_INDEX_SCHEMA = (
    "documents array<struct<doc_id: long, checksum: long, n_words: long>>, vocabulary string, "
    "fm_index struct<length: long, levels: array<binary>, sampled: binary, samples: binary>"
)
_HITS_SCHEMA = "doc_id long, checksum long, item_id string, start int, end int"


def index_shards(docs: DataFrame) -> DataFrame:
    """Build an FM-index for each document shard, one row per shard, without a shuffle.

    Persist the result to check future benchmarks without rescanning the texts.
    """
    texts = select_id_and_text(docs).withColumn("checksum", xxhash64("text"))
    return map_shards(texts, _index, _INDEX_SCHEMA)


def search_shards(
    indexes: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the benchmark overlap of each document in a persisted :func:`index_shards` table.

    Returns ``doc_id``, the text's ``checksum``, ``n_words``, the merged ``spans`` of word offsets
    covered by matching n-grams, their total length ``n_hit``, and the sorted ``item_ids`` of the
    matching items, as strings.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with ScratchSpace(indexes.sparkSession, "passages") as scratch:
        hits = [
            scratch.save(
                indexes.mapInArrow(
                    partial(_search_indexes, block, window), _HITS_SCHEMA
                )
            )
            for block in _iter_benchmark_blocks(benchmark, block_bytes)
        ]
        spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        matches = (
            reduce(DataFrame.union, hits)
            .groupBy("doc_id", "checksum")
            .agg(spans, item_ids)
        )
        matches = materialize(
            matches.withColumn("spans", merge_spans(col("spans"))), "passages"
        )

    documents = indexes.select(inline("documents"))
    spans = coalesce("spans", array())
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    join_condition = documents["doc_id"].eqNullSafe(matches["doc_id"])
    join_condition &= documents["checksum"] == matches["checksum"]
    return documents.join(matches, join_condition, "left").select(
        documents["*"],
        spans.alias("spans"),
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Index the documents, run :func:`search_shards` and discard the indexes."""
    with ScratchSpace(docs.sparkSession, "indexes") as scratch:
        indexes = scratch.save(index_shards(docs))
        return materialize(search_shards(indexes, benchmark, window), "passages")


def drop_contaminated(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no :func:`find_passages` matches, unchanged."""
    contaminated = passages.filter(col("n_hit") > 0).select("doc_id", "checksum")
    return docs.join(
        broadcast_if_small(contaminated),
        _matches_document(contaminated, docs),
        "left_anti",
    )


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the :func:`find_passages` spans and their trailing separators from ``text``.

    Texts without spans and all other columns are unchanged.
    """
    matches = (
        passages.filter(col("n_hit") > 0)
        .select("doc_id", "checksum", "spans")
        .distinct()
    )
    spans = matches["spans"]

    def remove_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        clean_segments = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(clean_segments), "")

    leading_separators = regexp_extract(whole_text(), f"^[{SEPARATORS}]*", 0)
    words = regexp_extract_all(whole_text(), lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    text = when(spans.isNull(), docs["text"]).otherwise(
        concat(leading_separators, let(words, remove_spans))
    )
    joined = docs.join(matches, _matches_document(matches, docs), "left").withColumn(
        "text", text
    )
    return joined.drop(*(matches[name] for name in matches.columns))


def _matches_document(matches: DataFrame, docs: DataFrame) -> Column:
    same_checksum = matches["checksum"] == xxhash64(whole_text())
    return matches["doc_id"].eqNullSafe(docs["doc_id"]) & same_checksum


def _index(shard: pa.RecordBatch) -> Columns:
    words = split_words(shard["text"], NON_ALPHANUMERIC)
    symbols = np.insert(words.ids + _DOCUMENT_END + 1, words.bounds[1:], _DOCUMENT_END)
    documents = shard.select(["doc_id", "checksum"]).append_column(
        "n_words", [*words.counts]
    )
    vocabulary = pa.ListArray.from_arrays([0, len(words.vocabulary)], words.vocabulary)
    return {
        "documents": pa.ListArray.from_arrays(
            [0, len(shard)], documents.to_struct_array()
        ),
        "vocabulary": pc.binary_join(vocabulary, " "),
        "fm_index": [FMIndex.build(symbols)],
    }


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the items into blocks of about ``block_bytes`` and collect one at a time."""
    items = benchmark.select(col("item_id").cast("string"), whole_text()).toDF(
        "item_id", "text"
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    block = pmod(xxhash64("item_id", "text"), num_blocks)
    for block_id in range(num_blocks):
        yield items.filter(block == block_id).distinct().toArrow()


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The n-grams of a benchmark block, as ranges into ``words``, each with its item index."""

    words: TokenizedTexts
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> _BenchmarkNgrams:
        words = split_words(texts, NON_ALPHANUMERIC)
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        items = ragged.offsets_to_row_ids(ragged.lengths_to_offsets(ngram_counts))
        starts = ragged.expand_ranges(words.bounds[:-1], ngram_counts)
        return cls(words, starts, np.minimum(words.counts, window)[items], items)

    def occurrences(self, index: FMIndex, vocabulary: pa.Array) -> np.ndarray:
        """Return the item index, start and end of each matching span, merged per item."""
        shard_word_ids = pc.index_in(self.words.vocabulary, vocabulary)
        symbols = (
            pc.add(shard_word_ids, _DOCUMENT_END + 1)
            .fill_null(0)
            .to_numpy()[self.words.ids]
        )
        lo, hi = index.search(symbols, self.starts, self.lengths)
        # Deduplicate n-grams within each item so that repeats are located only once.
        matches = np.stack([self.items, self.lengths, lo, hi - lo])[:, lo < hi]
        items, lengths, lo, counts = np.unique(matches, axis=1)

        starts = index.locate(ragged.expand_ranges(lo, counts))
        spans = np.stack(
            [np.repeat(items, counts), starts, starts + np.repeat(lengths, counts)]
        )
        items, starts, ends = spans[:, np.lexsort((spans[1], spans[0]))]
        is_boundary = np.ones(len(items) + 1, bool)
        is_boundary[1:-1] = (items[1:] != items[:-1]) | (starts[1:] > ends[:-1])
        return np.stack(
            [items[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]]
        )


def _search_indexes(
    block: pa.Table, window: int, indexes: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngrams = _BenchmarkNgrams.of(block["text"], window)
    item_ids = block["item_id"].combine_chunks()
    for batch in indexes:
        for shard in batch.to_struct_array():
            vocabulary = pc.split_pattern(shard["vocabulary"], " ").values
            index = FMIndex(**shard["fm_index"].as_py())
            item_indices, starts, ends = ngrams.occurrences(index, vocabulary)

            doc_ids, checksums, n_words = shard["documents"].values.flatten()
            doc_offsets = ragged.lengths_to_offsets(n_words.to_numpy() + 1)
            doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "checksum": checksums.take(doc_indices),
                    "item_id": item_ids.take(item_indices),
                    "start": (starts - doc_offsets[doc_indices]).astype(np.int32),
                    "end": (ends - doc_offsets[doc_indices]).astype(np.int32),
                }
            )
