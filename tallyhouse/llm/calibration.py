"""Calibrate raw model scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 50
_L2_PENALTY = 1e-3


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logit)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: the probability of label 1 is ``sigmoid(slope * score + intercept)``."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit the calibration to the model's raw scores on held-out examples.

        As in Platt, "Probabilistic Outputs for Support Vector Machines" (1999), labels are
        smoothed using the class counts to avoid overconfidence on small or separable datasets.
        """
        num_positives = labels.sum()
        num_negatives = len(labels) - num_positives
        targets = np.where(
            labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
        )
        features = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(features @ weights)
            hessian = (
                features.T * probs * (1 - probs)
            ) @ features + _L2_PENALTY * np.eye(2)
            weights -= np.linalg.solve(
                hessian, features.T @ (probs - targets) + _L2_PENALTY * weights
            )
        return cls(*weights.tolist())

    def probability(self, scores: np.ndarray | float) -> np.ndarray:
        """Return the calibrated probability of label 1 for each raw score."""
        return sigmoid(self.slope * scores + self.intercept)
