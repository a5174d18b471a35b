"""A linear-chain conditional random field with binary labels: bad (0) and good (1).

Sequences are concatenated into one array, and `position` is the 0-based index within each. The
forward and backward passes are prefix products of 2 x 2 matrices, computed with a parallel scan, so
a sequence of n items takes log n vectorized steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_LOG_ODDS = 60.0


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: feature weights for the good label and `transitions[prev_label, label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        position: np.ndarray,
        l2: float = 1.0,
    ) -> ChainCrf:
        """Maximize the L2-regularized conditional likelihood of the labeled sequences."""
        transition_idx = np.flatnonzero(position)
        transition_counts = np.bincount(
            2 * labels[transition_idx - 1] + labels[transition_idx], minlength=4
        )
        observed = np.append(labels @ features, transition_counts)

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            pair_probs, log_partition = model.forward_backward(features, position)
            expected = np.append(
                pair_probs[:, 1].sum(axis=0) @ features,
                pair_probs[..., transition_idx].sum(-1),
            )
            loss = log_partition - observed @ params + l2 / 2 * params @ params
            return loss, expected - observed + l2 * params

        best_params = _minimize_bfgs(loss_and_gradient, np.zeros(len(observed)))
        return cls(best_params[:-4], best_params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its whole sequence."""
        return self.forward_backward(features, position)[0][:, 1].sum(axis=0).clip(0, 1)

    def forward_backward(
        self, features: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return pairwise marginals P[prev_label, label, item] and the summed log partitions."""
        logits = features @ self.weights
        scores = self.transitions[:, :, None] * (position > 0) + [
            np.zeros_like(logits),
            logits,
        ]
        max_scores = scores.max(axis=(0, 1))
        factors = np.exp(np.maximum(scores - max_scores, -_MAX_LOG_ODDS))

        starts = np.flatnonzero(position == 0)
        lengths = np.diff(starts, append=len(position))
        remaining = np.repeat(lengths, lengths) - 1 - position
        forward = _prefix_products(factors, position)[0]
        backward = _prefix_products(factors.swapaxes(0, 1)[..., ::-1], remaining[::-1])[
            ..., ::-1
        ]
        prev_alpha = np.where(
            position > 0, np.roll(forward / forward.sum(axis=0), 1, axis=1), 0.5
        )
        beta = np.where(remaining > 0, np.roll(backward.sum(axis=0), -1, axis=1), 1)

        forward_scores = prev_alpha[:, None] * factors
        pair_scores = forward_scores * beta
        log_partition = max_scores.sum() + np.log(forward_scores.sum(axis=(0, 1))).sum()
        return pair_scores / pair_scores.sum(axis=(0, 1)), float(log_partition)


def _prefix_products(factors: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Return the inclusive prefix matrix products within each sequence, normalized to sum to 1."""
    products, stride = factors.copy(), 1
    while len(indices := np.flatnonzero(position >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[..., indices] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return products


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 150,
) -> np.ndarray:
    """Minimize a smooth convex function of a few dozen parameters using BFGS."""
    loss, gradient = objective(params)
    identity = np.eye(len(params))
    inverse_hessian = identity / max(1.0, np.linalg.norm(gradient)) ** 0.5
    for _ in range(max_steps):
        step = -inverse_hessian @ gradient
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-9:
            step /= 3
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-5 * max(1.0, abs(loss)) or step @ grad_delta <= 0:
            break
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T
        inverse_hessian += np.outer(step, step) / (step @ grad_delta)
    return params
