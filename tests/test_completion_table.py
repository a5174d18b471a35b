"""Tests that completion table lookups match a full model scan while reading only a few rows."""

from __future__ import annotations

import random
from itertools import product

import pytest

from wordcast.streaming.completion_table import (
    MAX_INDEXED_PREFIX_LENGTH,
    CompletionTable,
)

MODEL_SCHEMA = "w1 string, w2 string, w3 string, probability double"
REQUESTS_SCHEMA = "w1 string, w2 string, typed_prefix string"


def generate_words(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(word)
        for n in range(1, max_length + 1)
        for word in product(alphabet, repeat=n)
    ]


def best_words(model: list[tuple], request: tuple, k: int) -> list[str]:
    *context, prefix = request
    matches = [
        (-probability, word)
        for *row_context, word, probability in model
        if row_context == context
        and word.startswith(prefix or "")
        and (probability or 0) > 0
    ]
    return [word for _, word in sorted(matches)[:k]]


@pytest.mark.parametrize(("k", "head_words"), [(3, 1), (2, 10), (3, 1000)])
def test_completions_match_full_model_scan(spark, table, tmp_path, k, head_words):
    rng = random.Random(3)
    long_prefix = "x" * (MAX_INDEXED_PREFIX_LENGTH + 2)
    words = generate_words("aב😀", 4) + [
        long_prefix + suffix for suffix in generate_words("ab", 4)
    ]
    probabilities = [None, -0.5, 0.0, 0.1, 0.1, 0.2, 0.3, 0.4, 0.5]
    model = [("p", "q", word, rng.choice(probabilities)) for word in words] + [
        ("q", "p", "ab", 0.5)
    ]
    prefixes = {word[:n] for word in words for n in range(len(word) + 1)} | {
        None,
        "z",
        "a" * 500,
    }
    contexts = [("p", "q"), ("q", "p"), ("not", "known"), (None, "q"), (None, None)]
    requests = [(*context, prefix) for context in contexts for prefix in prefixes]

    completion_table = CompletionTable(
        spark, str(tmp_path), lambda: table(MODEL_SCHEMA, model), k, head_words
    )
    results = completion_table.complete(table(REQUESTS_SCHEMA, requests)).collect()

    assert len(results) == len(requests)
    expected = {request: best_words(model, request, k) for request in requests}
    assert {row[:3]: row.suggestions for row in results} == expected


def test_lookup_reads_few_rows_for_high_cardinality_context(spark, table, tmp_path):
    rng = random.Random(4)
    model = [("p", "q", word, rng.random()) for word in generate_words("abcd", 6)]
    completion_table = CompletionTable(
        spark, str(tmp_path), lambda: table(MODEL_SCHEMA, model), 3, head_words=30
    )

    def count_candidates(prefix: str) -> int:
        return completion_table.candidates_for(
            table(REQUESTS_SCHEMA, [("p", "q", prefix)])
        ).count()

    assert len(model) > 5000
    assert count_candidates("") == 3
    assert count_candidates("a") <= 2 * 3
    assert count_candidates("abcda") <= 4 * 3 + 30


def test_empty_model_returns_no_suggestions(spark, table, tmp_path):
    completion_table = CompletionTable(
        spark, str(tmp_path), lambda: table(MODEL_SCHEMA, [])
    )
    assert (
        completion_table.complete(table(REQUESTS_SCHEMA, [("p", "q", "")]))
        .first()
        .suggestions
        == []
    )
    assert completion_table.complete(table(REQUESTS_SCHEMA, [])).isEmpty()
