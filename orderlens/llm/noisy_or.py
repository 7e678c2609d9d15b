"""A noisy-OR model for multiple-instance learning, trained on bag-level labels only.

Instance probabilities follow a logistic model, and a bag is positive if any of its instances is.
See Viola, Platt and Zhang, "Multiple Instance Boosting for Object Detection" (2005).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 22

_NUM_STEPS = 300
_LEARNING_RATE = 0.15
_MIN_POSITIVE_BAGS = 2
_MIN_LIFT = 2.0
_DROPOUT = 0.5

# Dropped instances still contribute up to this much hazard per bag, so that a positive label is
# not attributed to the remaining benign instances.
_HIDDEN_HAZARD = 0.3


class Bag(NamedTuple):
    """The concatenated hashed features of all instances, and the feature count per instance."""

    features: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The instance index of each feature."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


class NoisyOr(NamedTuple):
    """A fitted sparse model: feature indices, their positive log-odds weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def weight_table(self) -> np.ndarray:
        """Return a dense weight vector indexed by feature hash."""
        table = np.zeros(2**FEATURE_BITS, np.float32)
        table[self.features] = self.weights
        return table


def hazard(log_odds: np.ndarray) -> np.ndarray:
    """Return ``-log P(negative)`` for each instance. A bag's hazard is the sum of these values."""
    return np.logaddexp(0, log_odds)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to positive-class probabilities."""
    return -np.expm1(-hazards)


def _select_features(bags: Sequence[Bag], labels: np.ndarray) -> np.ndarray:
    """Select features with enough support in positive bags and enough lift over negative bags."""
    negative, positive = counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for bag, label in zip(bags, labels):
        counts[int(label), bag.features] += 1
    common = np.flatnonzero(positive >= _MIN_POSITIVE_BAGS)
    lift = (positive[common] / labels.sum()) / (
        (negative[common] + 0.5) / ((~labels).sum() + 1)
    )
    return common[lift >= _MIN_LIFT]


def fit_noisy_or(
    bags: Sequence[Bag],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l1: float,
    l2: float,
) -> NoisyOr:
    """Maximise the weighted likelihood of the boolean ``labels`` with projected Adam.

    Weights are non-negative, so benign words cannot offset toxic ones, and the ``l1`` and ``l2``
    penalties favour features that explain many bags. Each step applies instance dropout to the
    positive bags; otherwise one toxic instance would explain away those that co-occur with it.
    Every bag must have at least one instance.
    """
    if labels.all() or not labels.any():
        return NoisyOr(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    vocabulary = _select_features(bags, labels)
    feature_to_column = np.full(2**FEATURE_BITS, -1, np.int32)
    feature_to_column[vocabulary] = np.arange(len(vocabulary))

    # Instances without a selected feature are equivalent, so they share the last row of their bag.
    rows, columns, row_counts, n_rows = [], [], [], 0
    for bag in bags:
        bag_columns = feature_to_column[bag.features]
        instances, local_rows = np.unique(
            bag.owners[bag_columns >= 0], return_inverse=True
        )
        rows.append(n_rows + local_rows)
        columns.append(bag_columns[bag_columns >= 0])
        row_counts.append(
            np.append(np.ones(len(instances)), len(bag.sizes) - len(instances))
        )
        n_rows += len(instances) + 1
    row_to_bag = np.repeat(np.arange(len(bags)), list(map(len, row_counts)))
    rows, columns, row_counts = map(np.concatenate, (rows, columns, row_counts))
    is_droppable = labels[row_to_bag] & (np.bincount(rows, minlength=n_rows) > 0)
    rng = np.random.default_rng(0)

    def compute_row_grads(hazards: np.ndarray, dropout: float) -> np.ndarray:
        is_dropped = is_droppable & (rng.random(n_rows) < dropout)
        active_counts = row_counts * ~is_dropped
        dropped_hazard = np.minimum(
            np.bincount(row_to_bag, is_dropped * hazards), _HIDDEN_HAZARD
        )
        totals = (
            np.bincount(row_to_bag, active_counts * hazards) + dropped_hazard
        ).clip(1e-12, 50)
        bag_grads = sample_weights * np.where(labels, -1 / np.expm1(totals), 1)
        return bag_grads[row_to_bag] * active_counts * hazard_to_probability(hazards)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazards = hazard(bias + np.bincount(rows, weights[columns], n_rows))
        weight_grad = np.bincount(
            columns, compute_row_grads(hazards, _DROPOUT)[rows], len(weights)
        )
        # Compute the bias gradient without dropout, so the bias does not rise to compensate for it.
        return np.append(
            weight_grad + l1 + l2 * weights, compute_row_grads(hazards, 0).sum()
        )

    params = np.append(
        np.zeros(len(vocabulary)), np.log(labels.sum() / row_counts.sum()) - 2
    )
    exp_avg = np.zeros_like(params)
    exp_avg_sq = np.zeros_like(params)
    for step in range(1, _NUM_STEPS + 1):
        grad = compute_gradient(params[:-1], params[-1])
        exp_avg = 0.8 * exp_avg + 0.2 * grad
        exp_avg_sq = 0.95 * exp_avg_sq + 0.05 * grad**2
        direction = (
            exp_avg / (1 - 0.8**step) / (np.sqrt(exp_avg_sq / (1 - 0.95**step)) + 1e-9)
        )
        params -= _LEARNING_RATE * min(1, 3 * (1 - step / _NUM_STEPS)) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    nonzero = np.flatnonzero(params[:-1])
    return NoisyOr(vocabulary[nonzero], params[nonzero], float(params[-1]))
