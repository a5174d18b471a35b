"""Tests for leave-one-out evaluation on many synthetic subcorpora that share most of their words."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

from tests.compare import assert_same_rows
from tests.shuffles import run_with_shuffle_bytes
from wordcast.evaluation.contribution import leave_one_out
from wordcast.runtime.scratch import materialize


def log_scores(train_rows, test_trigrams):
    counts = Counter()
    for _, w1, w2, w3, n in train_rows:
        for key in ((w1, w2, w3), (w1, w2), (w2, w3), w1, w2, w3):
            counts[key] += n
    total = 3 * sum(row[-1] for row in train_rows)
    scores = {}
    for w1, w2, w3 in (trigram for trigram in test_trigrams if counts[trigram[2]]):
        n3, n2 = counts[w1, w2, w3], counts[w2, w3]
        k3, k2 = ((math.log(n + 1) + 1) / (math.log(n + 1) + 2) for n in (n3, n2))
        lower_order_prob = k2 * n2 / (counts[w2] or 1) + (1 - k2) * counts[w3] / total
        scores[w1, w2, w3] = math.log(
            k3 * n3 / (counts[w1, w2] or 1) + (1 - k3) * lower_order_prob
        )
    return scores


def test_scores_unseen_trigrams_without_shuffling_all_subcorpus_counts(
    spark, table, as_on_a_cluster
):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)]
    trigrams = list(product(words, repeat=3))
    train_rows = [
        (p, *t, rng.randint(1, 999))
        for p in range(70)
        for t in rng.sample(trigrams, 20)
    ]
    train_rows.append((69, "w0", "w1", "rare", 2))
    first_words = [*words, *(f"new{i}" for i in range(300))]
    test_trigrams = list(product(first_words, words, [*words, "rare", "unknown"]))
    counts_df = materialize(
        table("book int, w1 string, w2 string, w3 string, n3 bigint", train_rows)
    )
    held_out_df = table(
        "w1 string, w2 string, w3 string, times bigint",
        [(*t, 2) for t in test_trigrams],
    )
    rows, shuffle_bytes = run_with_shuffle_bytes(
        spark, lambda: leave_one_out(counts_df, "book", held_out_df)
    )

    full_scores = log_scores(train_rows, test_trigrams)
    expected = []
    for book in (0, 32, 69):
        remaining_rows = [row for row in train_rows if row[0] != book]
        ablated_scores = log_scores(remaining_rows, test_trigrams)
        lost_trigrams = {row[1:4] for row in train_rows} - {
            row[1:4] for row in remaining_rows
        }
        n = len(ablated_scores)
        perplexities = (
            math.exp(-sum(map(scores.get, ablated_scores)) / n)
            for scores in (full_scores, ablated_scores)
        )
        expected.append(
            (book, len(lost_trigrams), 2 * (len(full_scores) - n), 2 * n, *perplexities)
        )
    assert len(rows) == 70
    assert_same_rows([row for row in rows if row[0] in (0, 32, 69)], expected)
    assert shuffle_bytes < 60 * len(test_trigrams)
