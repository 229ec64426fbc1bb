"""Exact Jaccard similarity self-join of documents on their word shingles."""

from tallyhouse.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tallyhouse.llm.jaccard.shingles import Similarity

__all__ = [
    "Similarity",
    "drop_near_duplicates",
    "near_duplicate_groups",
    "similar_pairs",
]
