"""Exact top-k search by dot product in an inverted index with a maximum weight per block.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All posting
lists share block boundaries, so the block maxima sum to an upper bound on every score in a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import ragged

BLOCK_ROWS = 32

# Number of blocks scored in the first round, and the growth factor for each later round.
_BLOCKS_PER_ROUND = 4


class SparseVector(NamedTuple):
    """A sparse vector of distinct term ids and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray

    def key(self) -> bytes:
        """Return a hashable key that is identical for equal vectors."""
        return self.terms.tobytes() + self.weights.tobytes()


class BlockMaxIndex:
    """An inverted index of sparse vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(self, vectors: Sequence[SparseVector], n_terms: int) -> None:
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        rows = ragged.offsets_to_row_ids(
            ragged.lengths_to_offsets([len(vector.terms) for vector in vectors])
        )
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        self._rows = rows[term_order]
        self._weights = weights[term_order]

        # A run is the slice of one term's posting list that falls within one block.
        run_offsets = ragged.find_run_offsets(terms, self._rows // BLOCK_ROWS)
        self._run_starts = run_offsets[:-1]
        self._run_lengths = np.diff(run_offsets)
        self._run_blocks = self._rows[self._run_starts] // BLOCK_ROWS
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._term_runs = np.searchsorted(
            terms[self._run_starts], np.arange(n_terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, along with their scores.

        Ties go to the lower row index. Blocks are scored in descending order of upper bound,
        stopping once no remaining block can reach the k-th best score.
        """
        first_runs = self._term_runs[query.terms]
        run_counts = self._term_runs[query.terms + 1] - first_runs
        runs = ragged.expand_ranges(first_runs, run_counts)
        query_weights = query.weights.repeat(run_counts)
        blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])

        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows, scores = np.empty(0, np.int64), np.empty(0)
        batch_size = _BLOCKS_PER_ROUND
        while len(pending_blocks):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending_blocks[:batch_size]] = True
            run_mask = block_mask[blocks]
            new_rows, new_scores = self._score(runs[run_mask], query_weights[run_mask])
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size *= _BLOCKS_PER_ROUND
        return rows, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._run_lengths[runs]
        postings = ragged.expand_ranges(self._run_starts[runs], lengths)
        products = query_weights.repeat(lengths) * self._weights[postings]
        scores = np.bincount(self._rows[postings], products)
        rows = scores.nonzero()[0]
        return rows, scores[rows]
