"""Aggregate noisy labelling functions without ground truth (after Dawid and Skene, 1979; Ratner et al., 2016)."""

from dataclasses import dataclass

import numpy as np

from orderflow.llm.kernels.logistic import sigmoid

# Pseudo-count and mean of the prior on each labelling function's accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 20, 0.9
_NUM_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Weak supervision model with one accuracy per labelling function. Votes are +1, -1 or 0 (abstain)."""

    accuracies: np.ndarray
    positive_share: float

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation over the distinct rows of ``votes``, weighted by ``counts``.

        Accuracy is estimated from agreement between overlapping labelling functions and is floored at chance level.
        """
        model = cls(np.full(votes.shape[1], _PRIOR_ACCURACY), 0.5)
        for _ in range(_NUM_ITERATIONS):
            expected_positives = counts * model.posteriors(votes)
            expected_correct = expected_positives @ (votes > 0) + (
                counts - expected_positives
            ) @ (votes < 0)
            accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            model = cls(
                np.maximum(accuracies, 0.5),
                (expected_positives.sum() + 1) / (counts.sum() + 2),
            )
        return model

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label +1 for each row of votes."""
        return sigmoid(
            votes @ _log_odds(self.accuracies) + _log_odds(self.positive_share)
        )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
