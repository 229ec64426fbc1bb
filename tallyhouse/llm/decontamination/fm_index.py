"""FM-index over one shard's word IDs, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree over the Burrows-Wheeler transform is laid out level by level, as in Claude and Navarro, "The
Wavelet Matrix" (2012). Levels split on the least significant bit first, so the leaves are in symbol
order and rank queries along a symbol's path directly give the preceding suffix's row (LF mapping).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Only every Nth text position is stored; the others are recovered by stepping back to a sample.
SUFFIX_SAMPLE_INTERVAL = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, packed: bytes) -> None:
        self._words = np.frombuffer(packed, "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.ones = int(popcounts.sum())

    @staticmethod
    def pack(bits: np.ndarray) -> bytes:
        """Pack bits into 64-bit words, padded so the position one past the end can be queried."""
        return (
            np.packbits(bits, bitorder="little")
            .tobytes()
            .ljust(len(bits) // 64 * 8 + 8, b"\0")
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class FMIndex:
    """An FM-index over a text of positive integer symbols. Its *rows* are the sorted suffixes."""

    def __init__(
        self, length: int, levels: Sequence[bytes], sampled: bytes, samples: bytes
    ):
        self._length = length
        self._levels = [RankBitVector(level) for level in levels]
        self._sampled = RankBitVector(sampled)
        self._samples = np.frombuffer(samples, "<i4")

    @staticmethod
    def build(symbols: np.ndarray) -> dict:
        """Index ``symbols`` and return the constructor arguments, serialized for table storage."""
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        levels = []
        for bit in range(int(text.max()).bit_length()):
            is_set = (bwt & (1 << bit)) != 0
            levels.append(RankBitVector.pack(is_set))
            bwt = np.concatenate([bwt.compress(~is_set), bwt.compress(is_set)])
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        return {
            "length": len(text),
            "levels": levels,
            "sampled": RankBitVector.pack(is_sampled),
            "samples": suffix_array[is_sampled].astype("<i4").tobytes(),
        }

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range of the suffixes that start with each phrase.

        Phrase ``i`` is ``symbols[starts[i] : starts[i] + lengths[i]]``, and 0 denotes a symbol
        absent from the text. Uses backward search, stopping early once a phrase's range is empty.
        """
        ranges = np.repeat([[0], [self._length]], len(starts), axis=1)
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[lengths[active] > num_matched]
            symbol = symbols[starts[active] + lengths[active] - 1 - num_matched]
            rows = ranges[:, active]
            for bit, level in enumerate(self._levels):
                rows = self._descend(level, rows, (symbol >> bit & 1) == 1)
            rows[:, symbol == 0] = 0
            ranges[:, active] = rows
            active = active[rows[0] < rows[1]]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position at which each row's suffix starts."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for level in self._levels:
                rows = self._descend(level, rows, level.at(rows))
            steps += 1
        return positions

    def _descend(
        self, level: RankBitVector, rows: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ranks = level.rank(rows)
        return np.where(go_right, self._length - level.ones + ranks, rows - ranks)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling. Only the last symbol may be 0.

    Each round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    last_index = len(text) - 1
    radix = max(last_index, int(text.max())) + 1
    suffix_array = np.arange(len(text))
    tied = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = (
            ranks[starts] * radix
            + ranks[np.minimum(starts + prefix_length, last_index)]
        )
        sort_order = np.argsort(keys)
        starts = starts[sort_order]
        keys = keys[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_length *= 2
    return suffix_array
