"""Document toxicity scoring using nearest neighbours among labelled examples."""

from tallyhouse.llm.toxicity.neighbours import ToxicityModel
from tallyhouse.llm.toxicity.scoring import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

__all__ = ["THRESHOLD", "ToxicityModel", "drop_toxic", "fit_toxicity", "score_toxicity"]
