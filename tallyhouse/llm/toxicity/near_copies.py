"""Single-pass near-duplicate detection for training examples, using MinHash LSH banding.

If counted separately, near-duplicates of a toxic text would make all its ordinary words
significant. See Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, equal_null, posexplode, size, zip_with

from tallyhouse.llm import ragged
from tallyhouse.llm.jaccard.shingles import Similarity
from tallyhouse.llm.shards import Columns, map_shards
from tallyhouse.scratch import ScratchSpace

# Two texts collide in at least one band with probability 95% at a Jaccard similarity of 0.8, and
# 0.1% at a similarity of 0.3.
_NUM_BANDS = 16
_HASHES_PER_BAND = 8

# Each odd multiplier defines a different permutation of the 64-bit shingle hashes.
_MINHASH_MULTIPLIERS = np.random.PCG64(0).random_raw(
    (_NUM_BANDS, _HASHES_PER_BAND)
) | np.uint64(1)


def drop_near_duplicates(examples: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Drop examples that are near-duplicates of one with the same label and a smaller ``digest``.

    When many texts share a passage, most collide with another in some band. The smallest digest in
    a bucket is therefore only a candidate original, verified against the full MinHash signatures.
    """
    schema = "digest binary, toxic boolean, keys array<long>, minima array<int>"
    signatures = scratch.save(map_shards(examples, _compute_minhash_signatures, schema))
    bands = signatures.select(
        "digest", "toxic", posexplode("keys").alias("band", "key")
    )
    candidate_originals = bands.groupBy("toxic", "band", "key").agg(
        F.min("digest").alias("original")
    )
    num_matches = size(
        F.filter(zip_with("minima", "others", equal_null), lambda is_equal: is_equal)
    )
    duplicates = (
        bands.join(candidate_originals, ["toxic", "band", "key"])
        .filter(col("digest") != col("original"))
        .select("digest", "original")
        .distinct()
        .join(signatures.select("digest", "minima"), "digest")
        .join(
            signatures.select("digest", "minima").toDF("original", "others"), "original"
        )
        .filter(100 * num_matches >= Similarity().percent * _MINHASH_MULTIPLIERS.size)
    )
    return examples.join(
        broadcast(duplicates.select("digest").distinct()), "digest", "left_anti"
    )


def _compute_minhash_signatures(shard: pa.RecordBatch) -> Columns:
    """Compute each text's LSH band keys and the low 32 bits of each of its MinHash values."""
    hashes, row_ids = Similarity().hashed_shingles(shard["text"])
    row_order = np.argsort(row_ids)
    hashes = hashes[row_order]
    row_ids = row_ids[row_order]
    starts = ragged.find_run_offsets(row_ids)[:-1]
    signatures = np.zeros((len(shard), *_MINHASH_MULTIPLIERS.shape), np.uint64)
    for (band, hash_index), multiplier in np.ndenumerate(_MINHASH_MULTIPLIERS):
        signatures[row_ids[starts], band, hash_index] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    return {
        "digest": shard["digest"],
        "toxic": shard["toxic"],
        "keys": list(signatures.sum(axis=2).view(np.int64)),
        "minima": list(
            signatures.reshape(len(shard), _MINHASH_MULTIPLIERS.size).astype(np.int32)
        ),
    }
