"""Estimate the accuracy of labelling functions from their agreement alone, without ground truth.

A labeller votes positive (1), negative (-1) or abstains (0). Each is assumed to have its own accuracy when it votes and
to be conditionally independent of the others given the true label (the one-coin model of Dawid and Skene, 1979).
"""

from dataclasses import dataclass

import numpy as np

# Pseudo-count and accuracy of the prior on each labeller, which stabilises estimates for those that rarely vote.
PRIOR_VOTES, PRIOR_ACCURACY = 10, 0.9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probability: np.ndarray | float) -> np.ndarray | float:
    """Convert probabilities to log odds."""
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The positive rate among rows with at least one vote, and each labeller's accuracy."""

    base_rate: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, vote_patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> "LabelModel":
        """Fit by expectation-maximisation on vote patterns, in any order, and their counts.

        Accuracies are clipped to at least 0.5, which also prevents label switching.
        """
        vote_patterns, inverse = np.unique(vote_patterns, axis=0, return_inverse=True)
        counts = np.bincount(inverse, counts) * vote_patterns.any(axis=1)
        model = cls(0.5, np.full(vote_patterns.shape[1], PRIOR_ACCURACY))
        for _ in range(max_iterations):
            n_positive = counts * model.posterior(vote_patterns)
            n_correct = n_positive @ (vote_patterns > 0) + (counts - n_positive) @ (
                vote_patterns < 0
            )
            accuracies = (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
                counts @ (vote_patterns != 0) + PRIOR_VOTES
            )
            previous = model
            model = cls(
                (n_positive.sum() + 1) / (counts.sum() + 2), np.maximum(accuracies, 0.5)
            )
            if np.allclose(
                [previous.base_rate, *previous.accuracies],
                [model.base_rate, *model.accuracies],
                0,
                1e-9,
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of votes."""
        return sigmoid(logit(self.base_rate) + votes @ logit(self.accuracies))
