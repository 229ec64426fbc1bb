"""Word shingling and the Jaccard similarity threshold for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm import ragged
from tallyhouse.llm.words import WHITE_SPACE, split_words

# 2**64 divided by the golden ratio, the usual odd multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is ``words`` consecutive words, split on ASCII whitespace, with A-Z lowercased.
    A shorter text yields a single shingle. A text without words has no shingles and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingles, used to verify a match without risk of hash collisions."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (64-bit shingle hash, document index) pairs as two arrays."""
        words = split_words(texts, WHITE_SPACE)
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)

        # Zero-pad each text so shingles never cross documents and short texts fill a whole shingle.
        doc_offsets = ragged.lengths_to_offsets(words.counts + self.words)
        padded = np.zeros(doc_offsets[-1], np.uint64)
        padded[ragged.expand_ranges(doc_offsets[:-1], words.counts)] = word_hashes[
            words.ids
        ]
        shingle_counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        shingle_starts = ragged.expand_ranges(doc_offsets[:-1], shingle_counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(self.words):
            hashes = (
                hashes ^ hashes >> 29 ^ padded[offset:][shingle_starts]
            ) * _HASH_MULTIPLIER

        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        doc_indices = ragged.offsets_to_row_ids(
            ragged.lengths_to_offsets(shingle_counts)
        )[order]
        distinct = ragged.find_run_offsets(hashes, doc_indices)[:-1]
        return hashes[distinct], doc_indices[distinct]
