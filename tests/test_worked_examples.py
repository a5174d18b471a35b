"""Test jobs on a small synthetic dataset against hand-computed results.

Trigrams: abc 5, abd 1, abe 1, abf 1, bcd 4, cab 2.
Bigrams:  ab 10, bc 9, bd 1, be 1, bf 1, cd 4, ca 2; total 28.
Unigrams: a 10, b 14, c 11, d 5, e 1, f 1; total 42.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from math import log, log2

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.made_up_data import START_TIME, write_tables
from wordcast.catalog import discover_table_jobs
from wordcast.evaluation.size_tradeoff import evaluate_pruning_thresholds

ONE_HOUR_LATER = START_TIME + timedelta(hours=1)
TABLES = {
    "stop_words": [(".",)],
    "corpus_lines": [
        (1, "x", "a b c\t1983\t3\t1"),
        (2, "x", "a b c\t2008\t2\t1"),
        (3, None, "a b d\t1983\t1\t1"),
        (4, None, "a b f\t1983\t1\t1"),
        (5, None, "a b e\t2010\t1\t1"),
        (6, None, "b c d\t\t4\t1"),
        (7, "y", "c a b\t2008\t2\t1"),
        (8, "y", "a . c\t1990\t9\t1"),
        (9, "y", "a b\t1990\t9\t1"),
        (10, None, None),
    ],
    "passages": [
        (1, 1, 1990, "x", "a b c d"),
        (2, 1, 1990, "x", "a b\nf . a b z"),
        (3, None, None, None, "a b c"),
        (4, None, None, None, None),
        (5, None, None, None, "z b c"),
    ],
    "typing_log": [
        *[(1, 1, START_TIME, START_TIME, "a b", None, "f")] * 2,
        (2, 1, START_TIME, START_TIME, "c b", "e", "e"),
        (3, 1, ONE_HOUR_LATER, START_TIME, "b b", "", None),
        (4, None, ONE_HOUR_LATER, START_TIME, None, "", "d"),
        (5, 2, ONE_HOUR_LATER, START_TIME, "b c", "", "zz"),
    ],
    "stage_lines": [
        *[("context", "a b c\t14, 10, 5")] * 2,
        ("target", "a b c\t42, 11, 9, 5"),
        ("context", "a b d\t13, 10, 1"),
        ("context", "b c d\t11, 2, 3"),
        ("target", "b c d\t42, 5, 4, 4"),
        ("target", "b c d\t42, 5, 4, 3"),
        ("target", None),
    ],
    "model_lines": [
        *[("a b c\t0.5",)] * 2,
        *zip(["a b d\t0.5", "a b d\t0.25", "a b e\tNaN", "b c d\t1.5", None]),
    ],
}


def interpolate(
    n3: float, c2: float, n2: float, c1: float, n1: float, c0: float
) -> float:
    k3, k2 = (1 - 1 / (log(n + 1) + 2) for n in (n3, n2))
    return k3 * n3 / c2 + (1 - k3) * (k2 * n2 / c1 + (1 - k2) * n1 / c0)


ABC = interpolate(5, 10, 9, 14, 11, 42)
ABD = interpolate(1, 10, 1, 14, 5, 42)
ABF = interpolate(1, 10, 1, 14, 1, 42)
BCD = interpolate(4, 9, 4, 11, 5, 42)
CAB = interpolate(2, 2, 10, 10, 14, 42)
ONLY_ABC = interpolate(5, 5, 5, 5, 5, 15)
ONLY_CAB = interpolate(2, 2, 2, 2, 2, 6)

EXPECTED = {
    "kneser_ney_model": [
        (*"abc", 0.6015625),
        (*"abd", 0.1484375),
        (*"abe", 0.1015625),
        (*"abf", 0.1015625),
        (*"bcd", 0.90625),
        (*"cab", 0.765625),
    ],
    "five_gram_model": [
        (2, "a", "b", 4, 4, 1.0),
        (2, "b", "c", 3, 5, 0.6),
        (3, "a b", "c", 2, 4, 0.5),
    ],
    "recency_weighted_model": [
        (*"abc", 3.5, interpolate(3.5, 7.5, 3.5, 7.5, 5.5, 22.5)),
        (*"abd", 0.5, interpolate(0.5, 7.5, 0.5, 7.5, 0.5, 22.5)),
        (*"abe", 1.0, interpolate(1, 7.5, 1, 7.5, 1, 22.5)),
        (*"abf", 0.5, interpolate(0.5, 7.5, 0.5, 7.5, 0.5, 22.5)),
        (*"cab", 2.0, interpolate(2, 2, 7.5, 7.5, 7.5, 22.5)),
    ],
    "closed_vocabulary_model": [
        (*"abc", 5, ABC),
        (*"abd", 1, ABD),
        ("a", "b", "<unk>", 2, interpolate(2, 10, 2, 14, 2, 42)),
        (*"bcd", 4, BCD),
        (*"cab", 2, CAB),
    ],
    "adapt_model_to_subcorpus": [
        ("x", *"abc", ONLY_ABC, ABC, (ONLY_ABC + ABC) / 2),
        ("y", *"cab", ONLY_CAB, CAB, (ONLY_CAB + CAB) / 2),
    ],
    "build_model_for_period": [
        (*"abc", interpolate(3, 5, 3, 5, 3, 15), 0),
        (*"abd", interpolate(1, 5, 1, 5, 1, 15), 1),
        (*"abf", interpolate(1, 5, 1, 5, 1, 15), 2),
    ],
    "suggest_for_requests": [
        *[(1, 1, "c", 3), (1, 2, "d", 3), (1, 3, "e", 3), (2, 1, "e", 2)],
        *[(3, 1, "c", 2), (3, 2, "d", 2), (3, 3, "e", 2)],
        *[(4, 1, "b", 1), (4, 2, "c", 1), (4, 3, "a", 1)],
        *[(5, 1, "d", 3), (5, 2, "a", 2), (5, 3, "b", 1)],
    ],
    "suggest_from_saved_model": [(1, 1, "c", 0.5), (1, 2, "d", 0.5), (5, 1, "d", 1.5)],
    "personal_suggestions": [
        (1, "c", "corpus", 0),
        (2, None, "none", 0),
        (3, "e", "user", 1),
        (5, "d", "corpus", 0),
    ],
    "keystroke_savings": [(1, 1, 1, 0), (2, 1, 0, 1), (4, 1, 1, 0), (5, 2, 2, 0)],
    "passage_perplexity": [
        (1, 2, 0, (ABC * BCD) ** -0.5),
        (2, 1, 1, 1 / ABF),
        (3, 1, 0, 1 / ABC),
        (4, 0, 0, None),
        (5, 1, 0, 1 / interpolate(0, 1, 9, 14, 11, 42)),
    ],
    "next_word_accuracy": [("x", 4, 4, 2, 3, 0.5625), (None, 2, 1, 1, 1, 0.5)],
    "probability_calibration": [(5, 4, 2, ABC, 0.5), (4, 1, 1, BCD, 1.0)],
    "model_size_tradeoff": [
        *[(1, 6, 3, 6, 5, 3), (2, 3, 3, 6, 5, 3)],
        *[(4, 2, 2, 6, 5, 3), (5, 1, 1, 6, 4, 2)],
    ],
    "backtest_by_decade": [(1980, 5, 0, 0), (2000, 4, 2, 2), (2010, 1, 1, 0)],
    "good_turing_counts": [
        *[(1, 1, 2, None, 2 / 42), (1, 5, 1, None, 5 / 42), (1, 10, 1, 11.0, 10 / 42)],
        *[(1, 11, 1, None, 11 / 42), (1, 14, 1, None, 14 / 42)],
        *[(2, 1, 3, 2 / 3, 3 / 28), (2, 2, 1, None, 2 / 28), (2, 4, 1, None, 4 / 28)],
        *[(2, 9, 1, 10.0, 9 / 28), (2, 10, 1, None, 10 / 28)],
        *[(3, 1, 3, 2 / 3, 3 / 14), (3, 2, 1, None, 2 / 14)],
        *[(3, 4, 1, 5.0, 4 / 14), (3, 5, 1, None, 5 / 14)],
    ],
    "collocation_scores": [
        ("a", "b", 10, log2(2.8), 1.0),
        ("b", "c", 9, log2(28 / 12), 18 / 21),
    ],
    "reconcile_saved_stats": [
        (*"abd", "no_target"),
        *(
            (*"bcd", issue)
            for issue in ("target_conflict", "n3_differs", "impossible_counts")
        ),
    ],
    "find_stale_saved_counts": [("b", 2, 2, 14, 1), ("b c", 2, 2, 9, 1)],
    "audit_saved_model": [
        (*"abc", "repeated", 2),
        (*"abd", "repeated", 2),
        (*"abd", "conflicting", 2),
        (*"abe", "undefined", 1),
        (*"bcd", "out_of_range", 1),
    ],
    "corpus_line_outcomes": [
        ("x", "kept", 2, 1.0),
        *(("y", outcome, 1, 1 / 3) for outcome in ("kept", "stop_word", "not_trigram")),
        (None, "kept", 4, 0.8),
        (None, "null_line", 1, 0.2),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)
    jobs = discover_table_jobs()
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(
                lambda job: collect_rows(job(spark, data_dir)), jobs[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_backtest_breaks_ties_by_word_and_keeps_outlier_decades(spark, tmp_path):
    lines = [f"a b {'dc'[n % 2]}\t{10 * n + 7:04d}\t1\t1" for n in range(300)]
    data_dir = write_tables(
        tmp_path, {"corpus_lines": [(n, None, line) for n, line in enumerate(lines)]}
    )
    # Every prediction misses: either d has the higher count and the actual word is c,
    # or c wins the tie-break and the actual word is d.
    expected = [(10 * n, 1, int(n > 0), 0) for n in range(300)]
    assert_same_rows(
        collect_rows(discover_table_jobs()["backtest_by_decade"](spark, data_dir)),
        expected,
    )


def test_best_word_is_recomputed_for_each_pruning_threshold(table):
    model_rows = [
        (*"abx", 1, 0.9),
        (*"aby", 3, 0.5),
        (*"abz", 3, 0.5),
        (*"abv", 2, 0.4),
    ]
    model_rows += [(*"abw", 7, 0.1)]
    test_rows = [
        (*"abx", 1),
        (*"aby", 10),
        (*"abz", 100),
        (*"abv", 1000),
        (*"abw", 10_000),
    ]
    model_df = table(
        "w1 string, w2 string, w3 string, n3 long, probability double", model_rows
    )
    test_df = table("w1 string, w2 string, w3 string, times long", test_rows)
    metrics_df = evaluate_pruning_thresholds(model_df, test_df).select(
        "min_count", "n_trigrams", "n_hits"
    )
    assert_same_rows(
        collect_rows(metrics_df), [(1, 5, 1), (2, 4, 10), (3, 3, 10), (7, 1, 10_000)]
    )
