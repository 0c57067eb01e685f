"""Logistic regression over hashed word features.

A word's features are the word itself, its prefixes, its shape, and whether it repeats the previous word. A feature's
value is the square root of the fraction of the text's words that have it, which makes long and short texts comparable.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.arrays import batch_slices
from shelfrank.llm.label_model import logit, sigmoid
from shelfrank.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    hash_spans,
    get_bytes_and_offsets,
)

FEATURE_BITS = 22

# Lengths, in bytes, of the prefixes used to approximate a word's stem.
STEM_BYTES = (5, 6, 7, 8)

# Pseudo-count added to every text's word count, so that a single word cannot dominate a very short text.
LENGTH_SMOOTHING_WORDS = 3

# Minimum correlation with the labels, in standard errors, for a feature to be selected.
MIN_EVIDENCE = 5.0

# A word shape uses "a" for a run of lowercase or non-ASCII letters, "A" for uppercase letters and "0" for digits.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_REPETITION_FEATURE = 0


class Features(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(self.columns, self.values * weights[self.rows], n_columns)


def extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> Features:
    """Extract the features of full texts, optionally restricted by a boolean mask over all feature indices."""
    words = TokenizedTexts(texts, WHITESPACE_TABLE)
    vocabulary, token_ids = words.dictionary
    keys = [words.owner[words.echoes()] << FEATURE_BITS | _REPETITION_FEATURE]
    for feature_ids in _hash_word_features(vocabulary):
        positions = np.flatnonzero(
            (
                (feature_ids >= 0)
                if feature_mask is None
                else (feature_ids >= 0) & feature_mask[feature_ids]
            )[token_ids]
        )
        keys.append(
            words.owner[positions] << FEATURE_BITS | feature_ids[token_ids[positions]]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    values = np.sqrt(counts / (words.counts[rows] + LENGTH_SMOOTHING_WORDS)).astype(
        np.float32
    )
    return Features(
        len(texts),
        rows.astype(np.int32),
        (keys % 2**FEATURE_BITS).astype(np.int32),
        values,
    )


@dataclass(frozen=True)
class HashedScorer:
    """A logistic model with a bias and ``weights`` for the feature indices in ``columns``; all other weights are zero."""

    bias: float
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        l2_penalty: float = 0.01,
        n_steps: int = 100,
    ) -> "HashedScorer":
        """Minimise the cross entropy against the probabilities in ``targets``, weighted by ``sample_weights``.

        Each feature is scaled by its correlation with the targets in excess of chance. The single ``l2_penalty``
        therefore regularises weak features the most, which prevents overfitting to the many rare words.
        """
        total_weight = sample_weights.sum()
        mean_target = (sample_weights @ targets + 0.5) / (total_weight + 1)
        columns, scales = _select_features(
            features, targets - mean_target, sample_weights
        )
        column_lookup = np.full(2**FEATURE_BITS, -1, np.int32)
        column_lookup[columns] = np.arange(len(columns))
        selected = np.flatnonzero(column_lookup[features.columns] >= 0)
        column_indices = column_lookup[features.columns[selected]]
        scaled = Features(
            features.n_rows,
            features.rows[selected],
            column_indices,
            features.values[selected] * scales[column_indices],
        )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = logit(mean_target) + parameters[0] + scaled.times(parameters[1:])
            errors = sample_weights * (sigmoid(log_odds) - targets)
            loss = (
                sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
                + l2_penalty / 2 * parameters @ parameters
            )
            return (
                loss,
                np.append(errors.sum(), scaled.transposed_times(errors, len(columns)))
                + l2_penalty * parameters,
            )

        solution = _minimise_lbfgs(
            loss_and_gradient, np.zeros(1 + len(columns)), n_steps
        )
        return cls(
            float(logit(mean_target) + solution[0]), columns, solution[1:] * scales
        )

    def probabilities(self, features: Features) -> np.ndarray:
        """Return the predicted probability for each text."""
        weights = np.zeros(2**FEATURE_BITS)
        weights[self.columns] = self.weights
        return sigmoid(self.bias + features.times(weights))


# Predicts probability 0 for every text.
ALWAYS_NEGATIVE_SCORER = HashedScorer(-np.inf, np.empty(0, np.int64), np.empty(0))


def _hash_word_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return one array per feature type with each word's feature index, or -1 where the word has none."""

    def hash_to_indices(
        data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, kind: int
    ) -> np.ndarray:
        return (
            hash_spans(data.tobytes(), starts, sizes).view(np.int64) + 7919 * kind
        ) % 2**FEATURE_BITS

    data, offsets = get_bytes_and_offsets(vocabulary)
    char_classes = np.frombuffer(_WORD_SHAPE_TABLE, np.uint8)[data]
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[offsets[:-1]] = True
    shape_offsets = np.append(0, np.cumsum(is_run_start))[offsets]
    features = [
        hash_to_indices(
            char_classes[is_run_start],
            shape_offsets[:-1],
            np.diff(shape_offsets),
            kind=0,
        )
    ]

    data, offsets = get_bytes_and_offsets(
        pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    )
    starts, sizes = offsets[:-1], np.diff(offsets)
    features.append(hash_to_indices(data, starts, sizes, kind=1))
    for size in STEM_BYTES:
        stems = np.full(len(sizes), -1)
        is_long_enough = sizes >= size
        stems[is_long_enough] = hash_to_indices(
            data, starts[is_long_enough], np.full(is_long_enough.sum(), size), kind=size
        )
        features.append(stems)
    return features


def _select_features(
    features: Features, residuals: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices and scale factors of the features that correlate significantly with the residuals."""
    total_weight = max(sample_weights.sum(), 1)
    sums = np.zeros((3, 2**FEATURE_BITS), np.float32)
    for batch in batch_slices(len(features.rows), 2**18):
        rows = features.rows[batch]
        values = features.values[batch]
        for total, factor in zip(sums, (1, values, residuals[rows])):
            np.add.at(
                total,
                features.columns[batch],
                (sample_weights[rows] * values * factor).astype(np.float32),
            )
    observed = np.flatnonzero(sums[0])
    means, mean_squares, mean_products = (
        sums[:, observed].astype(np.float64) / total_weight
    )
    covariances = mean_products - means * (sample_weights @ residuals) / total_weight
    std_devs = np.sqrt(np.maximum(mean_squares - means**2, 1e-4 * mean_squares))
    correlations = np.abs(covariances) / (
        std_devs * np.sqrt(max(sample_weights @ residuals**2 / total_weight, 1e-3))
    )
    excess = correlations - min(MIN_EVIDENCE / np.sqrt(total_weight), 0.5)
    return observed[excess > 0], (excess / std_devs)[excess > 0]


def _minimise_lbfgs(
    loss_and_gradient, parameters: np.ndarray, n_steps: int, history_size: int = 10
) -> np.ndarray:
    """Minimise a smooth, strictly convex loss using L-BFGS with backtracking line search."""
    loss, gradient = loss_and_gradient(parameters)
    history = []
    for _ in range(n_steps):
        if np.linalg.norm(gradient) < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := loss_and_gradient(parameters + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] < 1e-7 * loss:
            break
        history = [*history[1 - history_size :], (direction, trial[1] - gradient)]
        parameters, (loss, gradient) = parameters + direction, trial
    return parameters
