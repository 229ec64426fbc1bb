"""Lempel-Ziv Jaccard Distance (LZJD) fingerprints for compression-based text similarity.

Each text is split into Lempel-Ziv phrases: each phrase is the shortest run of characters that is
not yet in the dictionary. The fingerprint is a bottom-k sketch of the phrase hashes, used to
estimate the Jaccard similarity of two dictionaries. See Raff and Nicholas, "An Alternative
to NCD for Large Sequences, Lempel-Ziv Jaccard Distance" (2017). No word tokenization is needed, so
all writing systems and source code are handled the same way.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
    try_divide,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tallyhouse.llm import ragged
from tallyhouse.llm.shards import whole_text, with_struct_fields
from tallyhouse.llm.spans import let

# Gives similarity estimates with a standard error of about 0.03.
FINGERPRINT_SIZE = 256


def extract_lz_phrases(text: str) -> set[str]:
    """Return the phrase dictionary from a Lempel-Ziv parse of the full text."""
    dictionary = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def with_fingerprints(
    df: DataFrame,
    text_columns: Mapping[str, str] | None = None,
    size: int = FINGERPRINT_SIZE,
) -> DataFrame:
    """Add fingerprint columns, as ascending arrays of at most ``size`` integers, without a shuffle.

    ``text_columns`` maps each output column to its source text column, by default ``fingerprint``
    to ``text``. Identical texts have identical fingerprints and are parsed once per batch. A null
    or empty text has an empty fingerprint.
    """
    text_columns = text_columns or {"fingerprint": "text"}
    output_names = list(text_columns)
    schema = StructType(
        [StructField(name, ArrayType(IntegerType())) for name in output_names]
    )

    def compute_fingerprints(*columns: pa.Array) -> pa.Array:
        cache = {}

        def get_fingerprint(text: pa.Scalar) -> np.ndarray:
            digest = xxhash.xxh3_128_digest(text.as_buffer())
            if digest not in cache:
                cache[digest] = _bottom_k_hashes(extract_lz_phrases(text.as_py()), size)
            return cache[digest]

        arrays = [
            pa.array(map(get_fingerprint, column), pa.list_(pa.int32()))
            for column in columns
        ]
        return pa.StructArray.from_arrays(arrays, output_names)

    # Mark the UDF nondeterministic so the optimizer does not repeat the call for each reference.
    fingerprint_udf = arrow_udf(compute_fingerprints, schema).asNondeterministic()
    return with_struct_fields(
        df, fingerprint_udf(*map(whole_text, text_columns.values())), output_names
    )


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets; 1 if both are empty.

    The ``size`` smallest hashes across both fingerprints are a random sample of the sets' union.
    """

    def compute_overlap_ratio(sample: Column) -> Column:
        intersection = array_intersect(array_intersect(sample, left), right)
        return coalesce(try_divide(F.size(intersection), F.size(sample)), lit(1.0))

    return let(
        F.slice(sort_array(array_union(left, right)), 1, size), compute_overlap_ratio
    )


def _bottom_k_hashes(phrases: set[str], size: int) -> np.ndarray:
    hashes = map(xxhash.xxh32_intdigest, phrases)
    sorted_hashes = np.sort(np.fromiter(hashes, np.uint32, len(phrases)).view(np.int32))
    return sorted_hashes[ragged.find_run_offsets(sorted_hashes)[:-1][:size]]
