"""Tests for weighted next-word sampling from low- and high-cardinality contexts."""

from __future__ import annotations

import math
import random
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql.functions import lit, xxhash64

from tests.compare import assert_same_rows, collect_rows
from wordcast.prediction.generation import (
    _build_sampling_tables,
    generate_sampled_phrases,
)

MODEL_SCHEMA = "w1 string, w2 string, w3 string, probability double"
REQUESTS_SCHEMA = "request_id bigint, w1 string, w2 string"
SIZES = (1, 2, 32, 33, 500)


def make_next_word_weights(size: int) -> dict[str, float]:
    rng = random.Random(size)
    return {f"w{i:03}": rng.random() ** 8 for i in range(size)}


TRANSITIONS = [
    ("a", str(size), *word_weight)
    for size in SIZES
    for word_weight in make_next_word_weights(size).items()
]


def test_sampling_table_has_far_fewer_rows_than_model(table):
    _, buckets_df = _build_sampling_tables(table(MODEL_SCHEMA, TRANSITIONS))
    assert buckets_df.count() < len(TRANSITIONS) / 20


def test_cumulative_weight_ranges_end_at_context_total(table):
    _, buckets_df = _build_sampling_tables(
        table(MODEL_SCHEMA, [("a", "b", "c", 0.5), ("a", "b", "d", 0.25)])
    )
    (bucket,) = buckets_df.collect()
    assert [weight_range.last_ticket for weight_range in bucket.runs] == [
        2**30 - 1,
        bucket.n_tickets - 1,
    ]
    assert bucket.n_tickets == 2**30 + 2**29


def test_sampled_words_match_inverse_cdf_reference(table, as_on_a_cluster):
    prompts = [(i, "a", str(SIZES[i % len(SIZES)])) for i in range(3000)]
    requests_df = table(
        REQUESTS_SCHEMA, [*prompts, (-1, "a", "unknown"), (-2, None, None)]
    )
    hash_col = xxhash64(lit(7), "request_id", lit(0))
    hash_by_request = dict(collect_rows(requests_df.select("request_id", hash_col)))
    expected = []
    for request_id, w1, w2 in prompts:
        words, weights = zip(*make_next_word_weights(int(w2)).items(), strict=True)
        max_weight = max(weights)
        cumulative_weights = list(
            accumulate(math.ceil(weight / max_weight * 2**30) for weight in weights)
        )
        sampled_index = bisect_right(
            cumulative_weights, hash_by_request[request_id] % cumulative_weights[-1]
        )
        expected.append(
            (request_id, w1, w2, words[sampled_index], 1, weights[sampled_index])
        )
    model_df = table(MODEL_SCHEMA, TRANSITIONS)
    assert_same_rows(
        collect_rows(
            generate_sampled_phrases(requests_df, model_df, max_words=2, seed=7)
        ),
        expected,
    )
    expected_empty_phrases = [(*prompt, None, 0, 1.0) for prompt in prompts]
    assert_same_rows(
        collect_rows(generate_sampled_phrases(requests_df, model_df, max_words=0)),
        expected_empty_phrases,
    )
