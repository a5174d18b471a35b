"""A hashed maximum-entropy model of the next word's class, computed in sparse NumPy batches.

Words map to 256 classes, arranged as 16 groups of 16. A two-level hierarchical softmax predicts the
group and then the class within it, so each token needs 32 outputs regardless of vocabulary size.
The inputs are context features, each hashed to a row of a fixed-size weight table (Mikolov et al.,
2011).

The log-likelihood gradient for a weight is the observed count of its outcome minus the expected
count. Both are sums over tokens, so they do not depend on how the texts are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordcast.llm.words import TokenizedTexts, mix64

BRANCHING_FACTOR = 16
N_CLASSES = BRANCHING_FACTOR**2
KEY_BYTES = 8
# Each template lists the distances back to its context words: two n-grams and two skip-grams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
_BATCH_TOKENS = 2048
# The templates overlap, so each applies only a fraction of the update it would make on its own.
_LEARNING_RATE = 0.45
# Pseudocount added to observed and expected counts to smooth rare features and hash collisions.
_PRIOR_COUNT = 3.0
# Fraction of the expected counts from earlier iterations that is added to the pseudocount.
_MEMORY = 0.1


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercase words and append an empty end-of-text token."""
    words = TokenizedTexts.of(texts)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    starts = np.insert(words.starts, words.offsets[1:], text_ends)
    ends = np.insert(words.ends, words.offsets[1:], text_ends)
    return TokenizedTexts(
        words.data, starts, ends, words.offsets + np.arange(len(words.offsets))
    )


def words_to_tokens(words: pa.Array) -> TokenizedTexts:
    """Convert an array of words, which may include the empty word, to a single tokenized text."""
    tokens = tokenize_texts(words)
    first_indices = tokens.offsets[:-1]
    return TokenizedTexts(
        tokens.data,
        tokens.starts[first_indices],
        tokens.ends[first_indices],
        np.array([0, len(words)]),
    )


@dataclass(frozen=True)
class WordClasses:
    """Word classes defined as lexicographic ranges of roughly equal frequency.

    A frequent word gets its own class, while rarer words share one with words of the same script
    and stem. The class depends only on a word's first eight bytes, so no vocabulary is needed.
    """

    boundaries: np.ndarray

    @classmethod
    def opening_with(cls, lower_bounds: Iterable[bytes]) -> WordClasses:
        """Create one class per sorted lower bound. The first also covers words below its bound."""
        return cls(
            np.array([int.from_bytes(bound) for bound in lower_bounds][1:], np.uint64)
        )

    def of(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each token's class id using a vectorized, branchless binary search."""
        keys = _compute_sort_keys(tokens)
        class_ids = np.zeros(len(tokens), np.uint8)
        upper_bounds = np.append(self.boundaries, np.iinfo(np.uint64).max)
        step = N_CLASSES
        while step := step // 2:
            in_upper_half = keys >= upper_bounds.take(
                class_ids + (step - 1), mode="clip"
            )
            class_ids += in_upper_half * np.uint8(step)
        return np.minimum(class_ids, len(self.boundaries), dtype=np.int64)


@dataclass(frozen=True)
class MaxEntModel:
    """Hashed feature weights plus fixed biases. With all-zero weights this is the unigram model."""

    classes: WordClasses
    biases: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, classes: WordClasses, class_frequencies: np.ndarray, hash_bits: int
    ) -> MaxEntModel:
        """Initialize from class frequencies. A class with zero frequency is never predicted."""
        by_group = class_frequencies.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        frequencies = np.vstack([by_group.sum(axis=1), by_group]) + 1e-30
        biases = np.log(frequencies / frequencies.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            classes, biases, np.zeros((2**hash_bits, BRANCHING_FACTOR), np.float32)
        )

    def log10_probabilities(
        self, tokens: TokenizedTexts, class_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's class given the preceding tokens."""
        batch_log_probs = [np.zeros(0)]
        for weight_rows, node, outcome in self._decisions(tokens, class_ids):
            exp_logits, normalizer = self._odds(weight_rows, node)
            outcome_probs = (
                exp_logits.take(
                    np.arange(0, exp_logits.size, BRANCHING_FACTOR) + outcome
                )
                / normalizer
            )
            batch_log_probs.append(
                np.log10(np.multiply(*outcome_probs.reshape(2, -1), dtype=np.float64))
            )
        return np.concatenate(batch_log_probs)

    def add_gradient(self, counts: np.ndarray, tokens: TokenizedTexts) -> None:
        """Add each weight's observed count to `counts[0]` and its expected count to `counts[1]`."""
        observed = counts[0].reshape(-1)
        # View as complex64 so that each scatter-add handles two weights at once.
        expected = counts[1].view(np.complex64).T
        for weight_rows, node, outcome in self._decisions(
            tokens, self.classes.of(tokens)
        ):
            np.add.at(
                observed,
                (weight_rows * BRANCHING_FACTOR + outcome).ravel(),
                np.float32(1),
            )
            exp_logits, normalizer = self._odds(weight_rows, node)
            probs = exp_logits.view(np.complex64).T.copy()
            probs *= (1 / normalizer).astype(np.complex64)
            # Process one template at a time so that its rows stay in CPU cache across all columns.
            for template_rows in weight_rows:
                for column, column_probs in zip(expected, probs, strict=True):
                    np.add.at(column, template_rows, column_probs)

    def stepped(self, counts: np.ndarray, previous_expected: np.ndarray) -> MaxEntModel:
        """Return the model after one damped step of iterative scaling.

        Each weight's gradient is scaled by its expected count, which bounds the curvature. The step
        size shrinks as evidence for the weight accumulates.
        """
        observed, expected = counts
        smoothing = _PRIOR_COUNT + _MEMORY * previous_expected
        step = _LEARNING_RATE * np.log((observed + smoothing) / (expected + smoothing))
        return replace(self, weights=self.weights + step)

    def _decisions(
        self, tokens: TokenizedTexts, class_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each batch's weight row indices, tree nodes and outcomes at both softmax levels."""
        features = _hash_context_features(tokens)
        group_ids = class_ids // BRANCHING_FACTOR
        index_in_group = class_ids - group_ids * BRANCHING_FACTOR
        for start in range(0, len(tokens), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            node = np.concatenate(
                [np.zeros_like(group_ids[batch]), group_ids[batch] + 1]
            )
            weight_rows = np.concatenate([features[:, batch]] * 2, axis=1)
            weight_rows += node
            weight_rows &= len(self.weights) - 1
            yield weight_rows, node, np.concatenate(
                [group_ids[batch], index_in_group[batch]]
            )

    def _odds(
        self, weight_rows: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exponentiated logits and the softmax normalizer for each decision."""
        logits = self.biases.take(node, axis=0)
        for template_rows in weight_rows:
            logits += self.weights.take(template_rows, axis=0)
        exp_logits = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
        return exp_logits, exp_logits @ np.ones(BRANCHING_FACTOR, np.float32)


def _compute_sort_keys(tokens: TokenizedTexts) -> np.ndarray:
    return tokens.leading_bytes(tokens.starts, tokens.ends - tokens.starts).byteswap()


def _hash_context_features(tokens: TokenizedTexts) -> np.ndarray:
    """Hash each token's context with every template, left-padding each text with a constant."""
    lagged_hashes = [tokens.hashes]
    for _ in range(max(map(max, FEATURE_TEMPLATES))):
        lagged_hashes.append(np.roll(lagged_hashes[-1], 1))
        lagged_hashes[-1][tokens.offsets[:-1]] = 1
    features = np.empty((len(FEATURE_TEMPLATES), len(tokens)), np.uint64)
    for template_id, template in enumerate(FEATURE_TEMPLATES):
        feature = np.uint64(template_id << 32)
        for distance in template:
            feature = mix64(feature + lagged_hashes[distance])
        features[template_id] = feature
    return (features >> 8).view(np.int64)
