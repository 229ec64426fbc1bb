"""Find and remove benchmark passages in training documents."""

from tallyhouse.llm.decontamination.passages import (
    WINDOW,
    cut_passages,
    drop_contaminated,
    find_passages,
    index_shards,
    search_shards,
)

__all__ = [
    "WINDOW",
    "cut_passages",
    "drop_contaminated",
    "find_passages",
    "index_shards",
    "search_shards",
]
