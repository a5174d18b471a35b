"""Tests for the maximum-entropy language model."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, words
from wordcast.llm.language_model import score_texts, train_language_model
from wordcast.llm.maxent import (
    BRANCHING_FACTOR,
    N_CLASSES,
    FEATURE_TEMPLATES,
    WordClasses,
    words_to_tokens,
    tokenize_texts,
)
from wordcast.llm.words import mix64

VOCABULARY = sorted(set(words(0, 150)))


def make_markov_text(seed: int) -> str:
    """Generate text from a Markov chain with two successors per word and occasional rare words."""
    rng, state, tokens = Random(seed), seed, []
    for _ in range(150):
        state = (7 * state + rng.randint(1, 2)) % len(VOCABULARY)
        tokens.append(
            VOCABULARY[state] if rng.random() < 0.97 else f"Rare{rng.randrange(900)}"
        )
    return " ".join(tokens)


TRAINING_TEXTS = [make_markov_text(seed) for seed in range(600)] + EDGE_CASE_TEXTS[:9]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(
        [(text,) for text in TRAINING_TEXTS], "text string"
    ).coalesce(2)
    return train_language_model(docs, hash_bits=16, broadcast_words=300)


def test_counts_are_exact_for_broadcast_and_joined_words(model, table, as_on_a_cluster):
    assert len(model.frequent) <= 300 < model.n_words
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_markov_text(900)),
        (50, make_markov_text(901)),
    ]
    docs += [(50, "rare1 new")] * 2
    docs_df = table(
        "doc_id bigint, text string, n_tokens int", [(*doc, 0) for doc in docs]
    )
    scores = collect_rows(score_texts(docs_df, model))
    assert_same_rows(
        [row[:4] for row in scores], brute_force.unigram_scores(TRAINING_TEXTS, docs)
    )
    assert all(-np.inf < row[4] < 0 for row in scores)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(model, table):
    text = " ".join(make_markov_text(seed) for seed in range(700, 705))
    shuffled_text = " ".join(Random(0).sample(text.split(), 750))
    docs = table("doc_id bigint, text string", [(0, text), (1, shuffled_text)])
    original_row, shuffled_row = sorted(score_texts(docs, model).collect())
    assert original_row.unigram_log10 == pytest.approx(shuffled_row.unigram_log10)
    assert original_row.log10_probability > 0.6 * original_row.unigram_log10
    assert shuffled_row.log10_probability < shuffled_row.unigram_log10


@pytest.mark.parametrize("n_classes", [0, 1, 2, 100, 129, N_CLASSES])
def test_word_class_lookup_matches_binary_search_on_boundaries(n_classes):
    vocabulary = [
        "",
        "\U0010ffff" * 3,
        "汉字",
        "a" * 20,
        *(f"w{n}" for n in range(400)),
    ]
    keys = [word.encode()[:8].ljust(8, b"\0") for word in vocabulary]
    lower_bounds = sorted(Random(n_classes).sample(keys, n_classes))
    class_ids = WordClasses.opening_with(lower_bounds).of(
        words_to_tokens(pa.array(vocabulary))
    )
    assert list(class_ids) == [bisect_right(lower_bounds[1:], key) for key in keys]


def test_next_token_probabilities_sum_to_one(model):
    tokens = tokenize_texts(pa.array([make_markov_text(5)[:40]] * N_CLASSES))
    class_ids = model.maxent.classes.of(tokens)
    last_positions = tokens.offsets[1:] - 1
    class_ids[last_positions] = np.arange(N_CLASSES)
    class_probs = (
        10 ** model.maxent.log10_probabilities(tokens, class_ids)[last_positions]
    )
    prob_per_count = class_probs / np.maximum(model.class_mass, 1)
    vocabulary = model.vocabulary.toArrow()
    word_class_ids = model.maxent.classes.of(
        words_to_tokens(vocabulary["word"].combine_chunks())
    )
    total = (
        prob_per_count[word_class_ids] @ (vocabulary["n"].to_numpy() + 1)
        + prob_per_count.sum()
    )
    assert total == pytest.approx(1, abs=1e-5)


def test_score_equals_sum_of_token_log_probabilities(model, table):
    maxent = model.maxent
    counts = Counter(
        word for text in TRAINING_TEXTS for word in [*brute_force.split_words(text), ""]
    )
    boundaries = [int(boundary).to_bytes(8) for boundary in maxent.classes.boundaries]

    def get_class_id(word: str) -> int:
        return bisect_right(boundaries, word.encode()[:8].ljust(8, b"\0"))

    def compute_probability(context: list[str], node: int, outcome: int) -> float:
        logits = maxent.biases[node].astype(float)
        for template_id, template in enumerate(FEATURE_TEMPLATES):
            feature = np.array([template_id << 32], np.uint64)
            for lag in template:
                word_hash = (
                    words_to_tokens(pa.array([context[-lag]])).hashes
                    if lag <= len(context)
                    else 1
                )
                feature = mix64(feature + word_hash)
            logits += maxent.weights[
                ((int(feature[0]) >> 8) + node) % len(maxent.weights)
            ]
        return math.exp(logits[outcome]) / np.exp(logits).sum()

    def compute_score(text: str | None) -> float:
        tokens = [*brute_force.split_words(text), ""]
        total = 0.0
        for i, token in enumerate(tokens):
            group, member = divmod(get_class_id(token), BRANCHING_FACTOR)
            class_prob = compute_probability(
                tokens[:i], 0, group
            ) * compute_probability(tokens[:i], group + 1, member)
            total += math.log10(
                class_prob * (counts[token] + 1) / (class_mass[get_class_id(token)] + 1)
            )
        return total

    class_mass = Counter(map(get_class_id, [*counts.elements(), *counts]))
    docs = [
        *enumerate(
            [make_markov_text(800), "Rare7 unheard 汉字 ka", *EDGE_CASE_TEXTS[:8]]
        )
    ]
    scored_rows = sorted(
        score_texts(table("doc_id bigint, text string", docs), model).collect()
    )
    expected = [compute_score(text) for _, text in docs]
    assert [row.log10_probability for row in scored_rows] == pytest.approx(
        expected, rel=1e-5
    )


def test_gain_grows_with_data_and_is_independent_of_partitioning_and_broadcast_size(
    model, table, monkeypatch
):
    monkeypatch.setattr("wordcast.llm.language_model.tasks_for_round", lambda *_: 8)
    held_out_df = table(
        "doc_id bigint, text string",
        [(n, make_markov_text(n)) for n in range(700, 720)],
    )

    def train(texts: list[str], n_partitions: int, broadcast_words: int):
        docs = table("text string", [(text,) for text in texts]).repartition(
            n_partitions
        )
        return train_language_model(docs, hash_bits=16, broadcast_words=broadcast_words)

    def compute_gain(trained_model) -> float:
        rows = score_texts(held_out_df, trained_model).collect()
        return sum(row.log10_probability - row.unigram_log10 for row in rows)

    repartitioned_model = train(TRAINING_TEXTS, 32, broadcast_words=5)
    assert list(repartitioned_model.maxent.classes.boundaries) == list(
        model.maxent.classes.boundaries
    )
    assert compute_gain(repartitioned_model) == pytest.approx(
        full_gain := compute_gain(model), rel=0.005
    )
    assert (
        0
        < compute_gain(train(TRAINING_TEXTS[:40], 1, broadcast_words=300))
        < 0.95 * full_gain
    )
