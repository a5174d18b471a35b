"""Tests for the more complex algorithms, on synthetic inputs the test datasets do not cover."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from fractions import Fraction
from itertools import combinations, product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests import made_up_data
from tests.compare import assert_same_rows, collect_rows
from tests.expectations import simulate_greedy_walk
from wordcast.evaluation.behaviour import classify_greedy_walks
from wordcast.learning.jobs import learn_suggestion_acceptance
from wordcast.learning.similarity import find_similar_pairs
from wordcast.learning.unseen_contexts import predict, train_predictor
from wordcast.learning.word_vectors import train_word_vectors
from wordcast.models.packing import quantize
from wordcast.prediction.correction import find_edit_candidates
from wordcast.prediction.generation import (
    generate_greedy_phrases,
    generate_viterbi_phrases,
    generate_sampled_phrases,
)
from wordcast.sketches import bloom, count_min
from wordcast.sketches.heavy_hitters import find_frequent_trigrams

MODEL_SCHEMA = "w1 string, w2 string, w3 string, probability double"
COUNTS_SCHEMA = "w1 string, w2 string, w3 string, n3 bigint"


def test_classifies_greedy_walks_with_long_paths_and_cycles(table):
    def make_words(prefix, n):
        return [f"{prefix}{i}" for i in random.Random(n).sample(range(n), n)]

    texts = [
        make_words("line", 150),
        [*make_words("tail", 37), *make_words("ring", 67) * 2],
        ["a"] * 3,
    ]
    texts += [make_words(f"loop{n}_", n) * 3 for n in (2, 3, 8, 64)]
    next_word = {
        (a, b): c
        for text in texts
        for a, b, c in zip(text, text[1:], text[2:], strict=False)
    }
    walks_df = classify_greedy_walks(
        table(
            MODEL_SCHEMA, [(*context, word, 0.5) for context, word in next_word.items()]
        )
    )
    assert_same_rows(
        collect_rows(walks_df),
        [(*start, *simulate_greedy_walk(next_word, start)) for start in next_word],
    )


def test_viterbi_finds_more_probable_phrase_than_greedy(table):
    transitions = {"abx": 0.6, "aby": 0.4, "bxz": 0.1, "byz": 0.9}
    model = table(MODEL_SCHEMA, [(*words, p) for words, p in transitions.items()])
    greedy_df = generate_greedy_phrases(
        table("w1 string, w2 string", [("a", "b")]), model, max_words=2
    )
    assert_same_rows(collect_rows(greedy_df), [("a", "b", "x z", 2, 0.06)])
    assert_same_rows(
        collect_rows(generate_viterbi_phrases(model, n_words=2)),
        [("a", "b", "y z", 0.36)],
    )


def test_sampling_matches_model_distribution_and_is_deterministic_per_seed(
    table, as_on_a_cluster
):
    probabilities = {"a": 0.3, "b": 0.15, "c": 0.04, "d": 0.01}
    rows = [
        (*trigram, probabilities[trigram[-1]])
        for trigram in product(probabilities, repeat=3)
    ]
    prompts = [(request_id, "a", "a") for request_id in range(8000)]
    requests = table("request_id bigint, w1 string, w2 string", prompts)

    def sample_phrases(model_rows, requests_df, seed):
        phrases = generate_sampled_phrases(
            requests_df, table(MODEL_SCHEMA, model_rows), max_words=2, seed=seed
        )
        return dict(collect_rows(phrases.select("request_id", "continuation")))

    samples = sample_phrases(rows, requests, seed=1)
    assert samples == sample_phrases(rows[::-1], requests.repartition(3), seed=1)
    assert samples != sample_phrases(rows, requests, seed=2)
    phrase_counts = Counter(samples.values())
    for first, second in product(probabilities, probabilities):
        expected = (
            8000
            * probabilities[first]
            * probabilities[second]
            / sum(probabilities.values()) ** 2
        )
        assert abs(phrase_counts[f"{first} {second}"] - expected) < 5 * expected**0.5


def test_edit_distance_one_candidates_match_brute_force(table):
    letters = "aב\U0001f600"
    all_words = [
        "".join(word) for n in range(1, 5) for word in product(letters, repeat=n)
    ]
    vocabulary = set(random.Random(2).sample(all_words, 50))

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        variants = {
            a + x + b[skip:]
            for a, b in splits
            for x in ("", *letters)
            for skip in (0, 1)
        }
        return variants - {word}

    pairs_df = find_edit_candidates(
        table("word string", zip(all_words)), table("word string", zip(vocabulary))
    )
    assert_same_rows(
        collect_rows(pairs_df),
        [(w, edit) for w in all_words for edit in generate_edits(w) & vocabulary],
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 10), Fraction(1, 2)])
def test_finds_all_similar_pairs_with_salted_neighbours(table, threshold):
    rng = random.Random(6)
    pool = [f"n{i}" for i in range(400)]
    trigrams = {
        (rng.choice(pool[:pool_size]), f"w{pool_size}_{i}", ",")
        for pool_size, n_words in ((9, 60), (30, 20), (400, 5))
        for i in range(n_words)
        for _ in range(rng.randrange(pool_size // 3, 2 * pool_size))
    }
    # Large sets with similarity near the threshold that share only their most frequent members.
    for i in range(12):
        members = pool[: 40 + 3 * i] + [f"own{i}_{j}" for j in range(60 - 3 * i)]
        trigrams |= {(member, f"edge{i}", ",") for member in members}
    neighbours = defaultdict(set)
    for a, b in {pair for a, b, c in trigrams for pair in ((a, b), (b, c))}:
        neighbours[a].add(("right", b))
        neighbours[b].add(("left", a))
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(neighbours.items()), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) >= threshold * len(x | y)
    ]
    pairs_df = find_similar_pairs(
        table(COUNTS_SCHEMA, [(*t, 1) for t in trigrams]), threshold, words_per_salt=4
    )
    assert len(expected) > 100
    assert_same_rows(collect_rows(pairs_df), expected)


def test_heavy_hitters_are_retained_after_repeated_summary_pruning(table, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(8)
    rows = [
        ("a", "b", str(int(rng.paretovariate(0.15))), rng.randint(1, 9))
        for _ in range(30_000)
    ]
    true_counts = Counter()
    for *trigram, n in rows:
        true_counts[tuple(trigram)] += n
    records = table(COUNTS_SCHEMA, [*rows, ("a", "b", "1", -99)]).withColumnRenamed(
        "n3", "match_count"
    )
    heavy_hitters = collect_rows(
        find_frequent_trigrams(records.repartition(3), one_in=50)
    )
    total = true_counts.total()
    assert (
        {row[:3] for row in heavy_hitters}
        >= {t for t, n in true_counts.items() if n >= total / 50}
        != set()
    )
    for *trigram, estimate, total_count in heavy_hitters:
        assert total_count == total
        assert (
            total / 100
            <= estimate
            < true_counts[tuple(trigram)]
            <= estimate + total / 200
        )


def test_count_min_sketch_meets_error_bound_with_many_collisions(spark, tmp_path):
    bigram_counts_df = spark.range(20_000).select(
        lit("a").alias("left_word"),
        col("id").cast("string").alias("right_word"),
        (col("id") % 7 + 1).alias("bigram_count"),
    )
    count_min.write_sketch(
        bigram_counts_df, str(tmp_path), count_min.SketchShape(width=1024)
    )
    estimates_df = count_min.estimate_counts(bigram_counts_df, str(tmp_path))
    overcounts = [n - (int(word) % 7 + 1) for _, word, n in collect_rows(estimates_df)]
    assert min(overcounts) >= 0
    assert sum(error > 5 * 80_000 / 1024 for error in overcounts) <= 0.01 * len(
        overcounts
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_trigrams(start, end):
        return spark.range(start, end).selectExpr(
            "'a' AS w1", "'b' AS w2", "string(id) AS w3"
        )

    bloom.write_bloom_filter(make_trigrams(0, 50_000), str(tmp_path))
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 3 * 50_000
    )
    assert (
        bloom.probe_bloom_filter(make_trigrams(0, 50_000), str(tmp_path))
        .where("NOT maybe_known")
        .isEmpty()
    )
    unseen_df = bloom.probe_bloom_filter(make_trigrams(50_000, 100_000), str(tmp_path))
    assert unseen_df.where("maybe_known").count() < 0.003 * 50_000


def test_quantization_is_lossless_for_single_distinct_probability(table):
    quantized_df, codebook_df = quantize(
        table(MODEL_SCHEMA, [("a", "b", "c", 0.25), ("a", "b", "d", 0.25)])
    )
    assert_same_rows(
        collect_rows(quantized_df.join(codebook_df, "code").select("decoded")),
        [(0.25,)] * 2,
    )


def test_training_handles_two_word_vocabulary(table):
    trigrams = table(COUNTS_SCHEMA, [("a", "a", "a", 9), ("b", "b", "b", 5)])
    squared_norms = [
        sum(x * x for x in vector)
        for _, _, vector in collect_rows(train_word_vectors(trigrams, 32))
    ]
    assert squared_norms == pytest.approx([1, 1])
    contexts = table("w1 string, w2 string", [("a", "b"), ("b", "?"), ("?", "?")])
    assert_same_rows(
        collect_rows(predict(contexts, train_predictor(trigrams))),
        [("a", "b", ["b", "a"]), ("b", "?", ["b", "a"]), ("?", "?", ["a", "b"])],
    )


def test_acceptance_scores_do_not_leak_future_labels(spark, data_dirs, tmp_path):
    tables = made_up_data.make_edge_case_tables()
    cutoff = datetime(2024, 3, 13, tzinfo=UTC)
    tables["typing_log"] = [
        (*row[:-1], None) if row[2] and row[2] >= cutoff else row
        for row in tables["typing_log"]
    ]
    masked_scores, baseline_scores = (
        collect_rows(learn_suggestion_acceptance(spark, data_dir).drop("accepted"))
        for data_dir in (made_up_data.write_tables(tmp_path, tables), data_dirs["odd"])
    )
    assert len({row[-1] for row in baseline_scores}) > 1
    assert_same_rows(masked_scores, baseline_scores)


def test_acceptance_training_handles_no_positive_labels(spark, tmp_path):
    tables = made_up_data.make_edge_case_tables()
    tables["typing_log"] = [(*row[:-1], None) for row in tables["typing_log"]]
    scores_df = learn_suggestion_acceptance(
        spark, made_up_data.write_tables(tmp_path, tables)
    )
    assert set(collect_rows(scores_df.select("score"))) == {(0.0,)}
