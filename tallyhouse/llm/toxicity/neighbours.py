"""A k-nearest-neighbour toxicity classifier over TF-IDF vectors of labelled examples."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm import ragged
from tallyhouse.llm.calibration import Calibration
from tallyhouse.llm.shards import Columns
from tallyhouse.llm.toxicity.block_max import BlockMaxIndex, SparseVector
from tallyhouse.llm.toxicity.terms import count_terms

PREDICTION_SCHEMA = (
    "score double, toxic_terms array<string>, "
    "neighbours array<struct<doc_id: long, similarity: double, votes: int, toxic_share: double>>"
)

# Added to the cosine distance before inverting it, so that an exact match has a finite weight.
_DISTANCE_SMOOTHING = 0.05

# Background term weight, as a fraction of the L2 norm its words would have as separate dimensions.
_BACKGROUND_WEIGHT = 0.5


class ToxicityModel:
    """A calibrated, distance-weighted k-NN classifier backed by a block-max index.

    Examples with identical vectors are merged into one index *point*, which has one vote per
    example and is identified by their smallest id. This avoids having to break ties among them.
    """

    def __init__(
        self, terms: pa.Array, idf: np.ndarray, examples: pa.Table, k: int
    ) -> None:
        """``examples`` has ``doc_id``, ``toxic`` and the lists ``numbers`` (term ids) and ``counts``."""
        self.terms = terms
        self._names = terms.to_pylist()
        self._idf = idf
        self._votes = k

        term_ids, counts = (
            examples[name].combine_chunks() for name in ("numbers", "counts")
        )
        offsets = ragged.lengths_to_offsets(term_ids.value_lengths().to_numpy())
        vectors = [
            *self._weigh(
                term_ids.flatten().to_numpy(), counts.flatten().to_numpy(), offsets
            )
        ]
        rows_by_vector = defaultdict(list)
        for row_id, vector in enumerate(vectors):
            rows_by_vector[vector.key()].append(row_id)
        points = sorted(
            rows_by_vector.values(),
            key=lambda members: _similarity_sort_key(vectors[members[0]]),
        )

        doc_ids = examples["doc_id"].to_numpy()
        is_toxic = examples["toxic"].to_numpy()
        self._doc_ids = np.array(
            [doc_ids[members].min() for members in points], np.int64
        )
        self._sizes = np.array([len(members) for members in points], np.int64)
        self._toxic = np.array(
            [is_toxic[members].sum() for members in points], np.int64
        )
        vectors = [vectors[members[0]] for members in points]
        self._index = BlockMaxIndex(vectors, len(idf))
        self._calibration = self._calibrate(vectors)

    def vectors(self, texts: pa.Array) -> Iterator[SparseVector]:
        """Return each text's L2-normalised TF-IDF vector, which is empty if the text has no words."""
        return self._weigh(*count_terms(self.terms, texts))

    def judge(self, texts: pa.Array) -> Columns:
        """Return the ``PREDICTION_SCHEMA`` columns for a shard, searching each distinct vector once."""
        cache, predictions = {}, []
        for vector in self.vectors(texts):
            key = vector.key()
            if key not in cache:
                cache[key] = self._verdict(vector)
            predictions.append(cache[key])
        return dict(zip(("score", "toxic_terms", "neighbours"), zip(*predictions)))

    def _weigh(
        self, term_ids: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[SparseVector]:
        background_tf = _BACKGROUND_WEIGHT * np.sqrt(counts)
        weights = (
            np.where(term_ids == len(self.terms), background_tf, counts)
            * self._idf[term_ids]
        )
        row_ids = ragged.offsets_to_row_ids(offsets)
        weights /= np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
        return (
            SparseVector(term_ids[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        )

    def _verdict(self, vector: SparseVector) -> tuple[float, list, list]:
        points, similarities = self._index.nearest(vector, self._votes)
        sizes = self._sizes[points]
        votes = self._deal_votes(sizes)
        toxic_shares = self._toxic[points] / sizes
        score = self._calibration.probability(
            _weighted_toxic_vote(similarities, votes, toxic_shares)
        )
        columns = (
            self._doc_ids[points],
            np.minimum(similarities, 1.0),
            votes,
            toxic_shares,
        )
        neighbours = list(zip(*(column[votes > 0].tolist() for column in columns)))
        toxic_terms = [
            self._names[term_id]
            for term_id in vector.terms
            if term_id < len(self._names)
        ]
        return float(score), toxic_terms, neighbours

    def _deal_votes(self, sizes: np.ndarray) -> np.ndarray:
        """Allocate up to k votes to the points, nearest first, with one vote per example."""
        return np.clip(self._votes - (np.cumsum(sizes) - sizes), 0, sizes)

    def _calibrate(self, vectors: Sequence[SparseVector]) -> Calibration:
        """Fit the calibration on the examples' leave-one-out scores."""
        raw_scores, labels = [], []
        for point, vector in enumerate(vectors):
            points, similarities = self._index.nearest(vector, self._votes + 1)
            is_self = points == point
            sizes = self._sizes[points] - is_self
            toxic_count = self._toxic[point]
            for label, count in (1, toxic_count), (0, self._sizes[point] - toxic_count):
                toxic_shares = (self._toxic[points] - is_self * label) / np.maximum(
                    sizes, 1
                )
                raw_scores += [
                    _weighted_toxic_vote(
                        similarities, self._deal_votes(sizes), toxic_shares
                    )
                ] * count
                labels += [label] * count
        return Calibration.fit(np.array(raw_scores), np.array(labels))


def _weighted_toxic_vote(
    similarities: np.ndarray, votes: np.ndarray, toxic_shares: np.ndarray
) -> float:
    """Return the inverse-distance-weighted share of toxic votes, or 0 if there are no votes."""
    weights = votes / (1 - similarities + _DISTANCE_SMOOTHING)
    return float(weights @ toxic_shares / weights.sum()) if weights.any() else 0.0


def _similarity_sort_key(vector: SparseVector) -> tuple[list, list]:
    """Return a sort key that groups vectors by top-weighted terms to keep block maxima tight."""
    weight_order = np.argsort(-vector.weights, kind="stable")
    return vector.terms[weight_order].tolist(), vector.weights[weight_order].tolist()
