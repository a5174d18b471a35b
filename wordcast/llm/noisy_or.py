"""A sparse noisy-OR classifier. Each example is a list of feature ids, which may repeat."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, log

# Probability that an example with no features is positive, before calibration.
_LEAK_PROBABILITY = 0.02
_CANDIDATE_STRENGTHS = np.array([0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.99])
# Minimum log-likelihood gain per feature: more than the loss from two unexplained positives.
_MIN_GAIN = 8.0
_EXTRA_COVER_PASSES = 5
_NEWTON_STEPS = 40
_IDENTITY_CALIBRATION = np.array([0.0, 1.0, 0.0, 0.0])


def is_candidate_feature(
    n_positives: Column,
    positive_count: Column,
    negative_count: Column,
    base_rate: float,
) -> Column:
    """Check from its counts whether a feature alone could gain enough for `select_features`.

    The feature occurs `positive_count` times across `n_positives` examples. Its gain is concave in
    the per-example count, so assuming an even distribution gives an upper bound and never prunes a
    viable feature.
    """
    leak = min(_LEAK_PROBABILITY, base_rate)
    mean_count = positive_count / n_positives
    gains = (
        n_positives * log((1 - (1 - leak) * F.pow(1 - strength, mean_count)) / leak)
        + negative_count * math.log1p(-strength)
        for strength in _CANDIDATE_STRENGTHS.tolist()
    )
    return greatest(*gains) >= _MIN_GAIN - 1e-6


def select_features(
    positives: pa.ListArray,
    words: np.ndarray,
    negative_counts: np.ndarray,
    base_rate: float,
) -> np.ndarray:
    """Return the selected feature ids. `words` gives the source word of each feature occurrence.

    Runs a greedy set cover of the positives by likelihood gain, so a shared stem is selected before
    the words that contain it. Insults tend to co-occur, so the first pass needs only some of them.
    Later passes therefore use the remaining words, but must improve on the positive `base_rate`.
    """
    selector = _FeatureSelector(positives, words, negative_counts)
    leaks = [min(_LEAK_PROBABILITY, base_rate), *[base_rate] * _EXTRA_COVER_PASSES]
    return np.array(
        sorted(feature_id for leak in leaks for feature_id in selector.cover(leak)),
        np.int64,
    )


class _FeatureSelector:
    """Index each feature's occurrences and track the words covered by selected features."""

    def __init__(
        self, positives: pa.ListArray, words: np.ndarray, negative_counts: np.ndarray
    ) -> None:
        example_ids, feature_ids = _flatten_features(positives)
        order = np.argsort(feature_ids, kind="stable")
        self._examples = example_ids[order]
        self._words = np.unique(words, return_inverse=True)[1][order]
        self._bounds = np.searchsorted(
            feature_ids[order], np.arange(len(negative_counts) + 1)
        )
        self._in_negatives = negative_counts
        self._n_examples = len(positives)
        self._taken = np.zeros(len(words), bool)
        self._candidates = list(range(len(negative_counts)))

    def cover(self, leak: float) -> Iterator[int]:
        """Yield feature ids in descending order of gain, using lazy greedy selection.

        Gains never increase, so only the top of the heap needs to be re-evaluated.
        """
        negative_probs = np.full(self._n_examples, 1 - leak)
        initial_gains = (
            (self._try(feature_id, negative_probs)[0], feature_id)
            for feature_id in self._candidates
        )
        heap = sorted(
            (-gain, feature_id)
            for gain, feature_id in initial_gains
            if gain >= _MIN_GAIN
        )
        self._candidates = [feature_id for _, feature_id in heap]
        while heap:
            _, feature_id = heapq.heappop(heap)
            gain, example_ids, updated_probs = self._try(feature_id, negative_probs)
            words = self._words[self._bounds[feature_id] : self._bounds[feature_id + 1]]
            if gain < _MIN_GAIN or self._taken[words].mean() > 0.5:
                continue
            if heap and gain < -heap[0][0]:
                heapq.heappush(heap, (-gain, feature_id))
            else:
                negative_probs[example_ids], self._taken[words] = updated_probs, True
                yield feature_id

    def _try(
        self, feature_id: int, negative_probs: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        occurrences = self._examples[
            self._bounds[feature_id] : self._bounds[feature_id + 1]
        ]
        example_ids, counts = np.unique(occurrences, return_counts=True)
        updated_probs = (
            negative_probs[example_ids] * (1 - _CANDIDATE_STRENGTHS[:, None]) ** counts
        )
        gains = np.log((1 - updated_probs) / (1 - negative_probs[example_ids])).sum(
            axis=1
        )
        gains += self._in_negatives[feature_id] * np.log1p(-_CANDIDATE_STRENGTHS)
        return gains.max(), example_ids, updated_probs[gains.argmax()]


@dataclass(frozen=True)
class NoisyOrClassifier:
    """Per-feature activation probabilities, with logistic calibration of the combined score."""

    strengths: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        features: pa.ListArray,
        sizes: np.ndarray,
        labels: np.ndarray,
        n_features: int,
    ) -> NoisyOrClassifier:
        """Estimate the feature strengths, then fit the calibration with Newton's method.

        A feature's strength is its precision, discounted by one example.
        """
        example_ids, feature_ids = _flatten_features(features)
        is_positive = labels[example_ids]
        distinct_pairs = np.unique(
            feature_ids[is_positive] << 32 | example_ids[is_positive]
        )
        true_positives = np.bincount(distinct_pairs >> 32, minlength=n_features)
        false_positives = np.bincount(feature_ids[~is_positive], minlength=n_features)
        model = cls(
            np.maximum(true_positives - 1, 0) / (true_positives + false_positives + 1),
            _IDENTITY_CALIBRATION,
        )

        inputs = model._inputs(features, sizes)
        weights = _IDENTITY_CALIBRATION
        for _ in range(_NEWTON_STEPS):
            predicted = _sigmoid(inputs @ weights)
            gradient = (predicted - labels) @ inputs + weights - _IDENTITY_CALIBRATION
            hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + np.eye(
                len(weights)
            )
            step = np.linalg.solve(hessian, gradient)
            weights = weights - step / max(1.0, np.abs(step).max())
        return replace(model, calibration=weights)

    def predict(self, features: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
        """Return the probability that each example is positive."""
        return _sigmoid(self._inputs(features, sizes) @ self.calibration)

    def _inputs(self, features: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
        """Build the design matrix for calibration.

        The columns are an intercept, the log odds, a has-feature indicator, and that indicator
        times the log of the text size in kB.
        """
        example_ids, feature_ids = _flatten_features(features)
        log_survival = np.bincount(
            example_ids, np.log1p(-self.strengths)[feature_ids], len(features)
        )
        hazard = -np.log1p(-_LEAK_PROBABILITY) - log_survival
        has_feature = log_survival < 0
        log_odds = hazard + np.log(-np.expm1(-hazard))
        log_size = np.log((sizes + 100) / 1000)
        return np.column_stack(
            [np.ones(len(features)), log_odds, has_feature, has_feature * log_size]
        )


def _flatten_features(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(
        features
    ).to_numpy(), features.flatten().to_numpy().astype(np.int64)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
