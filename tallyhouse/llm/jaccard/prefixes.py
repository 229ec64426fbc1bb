"""Build a prefix-filter index of each document's rarest shingles, ranked by document frequency.

There are about as many shingles as words, so they are counted in packed arrays instead of rows:

1. Each shard counts its distinct shingles by *token*, the leading bits of the shingle hash.
2. The partial counts are grouped by token bucket and summed, keeping only shared tokens.
3. The totals are cogrouped with their shard, which sorts each document's shingles rarest first.

Even a shingle found in a third of all documents therefore takes only one entry per shard. Token
collisions only inflate frequencies, which can add a candidate pair but never drop one.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, monotonically_increasing_id

from tallyhouse.llm import planes, ragged
from tallyhouse.llm.jaccard.shingles import Similarity
from tallyhouse.llm.shards import Columns, map_shards
from tallyhouse.scratch import ScratchSpace

# Approximate amount of text whose shingles are counted in one bucket, regardless of corpus size.
TEXT_BYTES_PER_BUCKET = 8 << 20

# Number of hash partitions in which the suffix filter compares the shingle counts of two suffixes.
SUFFIX_PARTS = 8

_KEY_BITS = 32

_TALLIES = (
    "doc_ids array<long>, sizes array<long>, holders array<binary>, "
    "tallies array<struct<bucket: long, first_holder: long, keys: binary, counts: binary>>"
)
_TOTALS = "shard long, bucket long, keys binary, totals binary, first_holders binary, counts binary"
_POSTINGS = "token long, doc_id long, size long, position long, suffix array<int>"


def build_prefix_postings(
    texts: DataFrame, text_bytes: int, similarity: Similarity, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle set ``size`` per ``doc_id`` and the postings for shared prefix shingles.

    A posting contains the shingle's ``token``, the ``doc_id`` and ``size``, the shingle's zero-based
    ``position`` in rarest-first order, and ``suffix``, the count of later shingles per hash
    partition. Shingles unique to one document sort first and need no posting.
    """
    bucket_bits = (text_bytes // TEXT_BYTES_PER_BUCKET).bit_length()
    shard_counts = map_shards(
        texts, partial(_count_shard_tokens, similarity, bucket_bits), _TALLIES
    )
    shard_counts = scratch.save(
        shard_counts.withColumn("shard", monotonically_increasing_id())
    )

    partial_counts = shard_counts.select("shard", inline("tallies"))
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_shared_token_counts, _TOTALS
    )
    shard_docs = shard_counts.select(
        col("shard").alias("roster"), "doc_ids", "sizes", "holders"
    )
    postings = (
        shard_docs.groupBy("roster")
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(
            lambda docs, shared_tokens: _postings(similarity, docs, shared_tokens),
            _POSTINGS,
        )
    )
    sizes = shard_counts.select(inline(arrays_zip("doc_ids", "sizes"))).toDF(
        "doc_id", "size"
    )
    materialized = scratch.save(sizes), scratch.save(postings)
    scratch.free(shard_counts)
    return materialized


def _count_shard_tokens(
    similarity: Similarity, bucket_bits: int, shard: pa.RecordBatch
) -> Columns:
    """Count a shard's tokens by bucket and pack the result into a single row.

    The ``holders`` column stores the document index of each shingle, in token order.
    """
    hashes, doc_indices = similarity.hashed_shingles(shard["text"])
    tokens = hashes >> (64 - _KEY_BITS - bucket_bits)
    token_offsets = ragged.find_run_offsets(tokens)
    tokens = tokens[token_offsets[:-1]]
    buckets = (tokens >> _KEY_BITS).astype(np.int64)
    bucket_offsets = ragged.find_run_offsets(buckets)
    partial_counts = {
        "bucket": buckets[bucket_offsets[:-1]],
        "first_holder": token_offsets[bucket_offsets[:-1]],
        "keys": ragged.to_binary(tokens.astype(np.uint32), bucket_offsets),
        "counts": ragged.to_binary(
            np.diff(token_offsets).astype(np.uint16), bucket_offsets
        ),
    }
    entries = pa.record_batch(partial_counts).to_struct_array()
    return {
        "doc_ids": [shard["doc_id"].to_numpy()],
        "sizes": [np.bincount(doc_indices, minlength=len(shard))],
        "holders": [planes.compress(doc_indices)],
        "tallies": pa.ListArray.from_arrays([0, len(entries)], entries),
    }


def _sum_shared_token_counts(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per shard, the tokens whose total exceeds one."""
    keys, offsets = ragged.from_binary(tallies["keys"], np.uint32)
    counts, _ = ragged.from_binary(tallies["counts"], np.uint16)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]

    shared_indices = np.flatnonzero(totals > 1)
    row_ids = ragged.offsets_to_row_ids(offsets)[shared_indices]
    cumulative_counts = ragged.lengths_to_offsets(counts)
    doc_list_starts = (
        tallies["first_holder"].to_numpy() - cumulative_counts[offsets[:-1]]
    )
    doc_list_starts = doc_list_starts[row_ids] + cumulative_counts[shared_indices]
    row_offsets = ragged.find_run_offsets(row_ids)
    return pa.table(
        {
            "shard": tallies["shard"].take(row_ids[row_offsets[:-1]]),
            "bucket": tallies["bucket"].take(row_ids[row_offsets[:-1]]),
            "keys": ragged.to_binary(keys[shared_indices], row_offsets),
            "totals": ragged.to_binary(
                totals[shared_indices].astype(np.float32), row_offsets
            ),
            "first_holders": ragged.to_binary(
                doc_list_starts.astype(np.int32), row_offsets
            ),
            "counts": ragged.to_binary(counts[shared_indices], row_offsets),
        }
    )


def _postings(
    similarity: Similarity, shard_docs: pa.Table, shared_tokens: pa.Table
) -> pa.Table:
    """Build the prefix postings for one shard's documents."""
    doc_ids, sizes = (
        shard_docs[name][0].values.to_numpy() for name in ("doc_ids", "sizes")
    )
    min_overlap = -(-similarity.percent * sizes // 100)
    doc_indices, tokens = _sort_tokens_by_frequency(
        shard_docs, shared_tokens, min_overlap
    )

    doc_ends = np.searchsorted(doc_indices, np.arange(len(sizes)), "right")[doc_indices]
    remaining = doc_ends - np.arange(len(doc_indices))
    prefix_indices = np.flatnonzero(remaining >= min_overlap[doc_indices])
    suffix_counts = np.empty((len(prefix_indices), SUFFIX_PARTS), np.int32)
    for part in range(SUFFIX_PARTS):
        cumulative = ragged.lengths_to_offsets(tokens % SUFFIX_PARTS == part)
        suffix_counts[:, part] = (
            cumulative[doc_ends[prefix_indices]] - cumulative[prefix_indices + 1]
        )
    suffix_counts = pa.FixedSizeListArray.from_arrays(
        suffix_counts.ravel(), SUFFIX_PARTS
    )
    return pa.table(
        {
            "token": tokens[prefix_indices],
            "doc_id": doc_ids[doc_indices[prefix_indices]],
            "size": sizes[doc_indices[prefix_indices]],
            "position": sizes[doc_indices[prefix_indices]] - remaining[prefix_indices],
            "suffix": suffix_counts.cast(pa.list_(pa.int32())),
        }
    )


def _sort_tokens_by_frequency(
    shard_docs: pa.Table, shared_tokens: pa.Table, min_overlap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return document indices and shared tokens, sorted by document and ascending frequency.

    Documents with fewer than ``min_overlap`` shared tokens cannot match and are dropped.
    """
    keys, offsets = ragged.from_binary(shared_tokens["keys"], np.uint32)
    counts = ragged.from_binary(shared_tokens["counts"], np.uint16)[0].astype(np.int64)
    doc_list_starts = ragged.from_binary(shared_tokens["first_holders"], np.int32)[0]
    totals = np.repeat(
        ragged.from_binary(shared_tokens["totals"], np.float32)[0], counts
    )
    buckets = np.repeat(shared_tokens["bucket"].to_numpy(), np.diff(offsets))
    tokens = np.repeat(buckets << _KEY_BITS | keys, counts)

    num_shingles = shard_docs["sizes"][0].values.to_numpy().sum()
    doc_indices = planes.decompress(shard_docs["holders"][0].as_py(), num_shingles)
    doc_indices = doc_indices[ragged.expand_ranges(doc_list_starts, counts)]
    can_match = (np.bincount(doc_indices, minlength=len(min_overlap)) >= min_overlap)[
        doc_indices
    ]
    doc_indices = doc_indices[can_match]
    totals = totals[can_match]
    tokens = tokens[can_match]
    order = np.lexsort((tokens, totals, doc_indices))
    return doc_indices[order], tokens[order]
