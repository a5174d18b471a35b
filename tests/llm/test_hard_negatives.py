"""Tests for hard negative mining and the angular bounds that prune most score computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from wordcast.llm.hard_negatives import mine_hard_negatives
from wordcast.llm.score_windows import PivotAngles, Vectors, compute_integer_scores

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(
    n: int, dim: int, n_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(n)
    centroids = rng.normal(size=(n_clusters, dim))
    return centroids[np.arange(n) % n_clusters] + noise * rng.normal(size=(n, dim))


def run_mining(spark, rows, **settings):
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS score"
    )
    return collect_rows(
        mine_hard_negatives(vectors, col("vec_id") % 5 == 0, **settings)
    )


def test_clusters_with_varying_norms_match_brute_force(spark, as_on_a_cluster):
    vectors = (
        make_clustered_vectors(600, 12, 9, 0.15) * (1 + np.arange(600) % 7)[:, None] / 8
    )
    rows = [(n - 50, vector, n % 4) for n, vector in enumerate(vectors.tolist())]
    expected = brute_force.hard_negatives(rows, lambda vec_id: vec_id % 5 == 0)
    assert len(expected) > 2000
    assert_same_rows(run_mining(spark, rows, tile_rows=40, block_anchors=50), expected)


def test_handles_ties_boundary_scores_and_invalid_rows(spark):
    grid_vectors = np.random.default_rng(0).integers(-2, 3, (150, 3)) / 256
    rows = [(n, vector, n % 3) for n, vector in enumerate(grid_vectors.tolist())]
    rows += [(n, [1.0, 1.0, 0.0], n % 2) for n in range(200, 300)]
    boundary_cases = [
        (1, 0),
        (100, 0),
        (-5, 0),
        (0, 0),
        (79, 1),
        (80, 1),
        (100, 1),
        (101, 1),
        (-5, 1),
    ]
    rows += [
        (300 + n, [code / 256], label) for n, (code, label) in enumerate(boundary_cases)
    ]
    rows += [(400 + n, [2.0**21 + n / 256, -1e-9], n % 2) for n in range(6)]
    invalid_vectors = [
        None,
        [1.0, None, 0.0],
        [float("nan"), 0.0, 0.0],
        [float("-inf"), 0.0, 0.0],
    ]
    rows += [(500, vector, 0) for vector in invalid_vectors] + [
        (505, [9.0] * 3, None),
        (None, [9.0] * 3, 1),
    ]
    rows += [(600, [], 0), (601, [], 0), (602, [], 1), (605, [0.0] * 3, 0), *rows[:3]]
    expected = brute_force.hard_negatives(rows, lambda vec_id: vec_id % 5 == 0)
    assert {row[5] for row in expected if row[:2] == (300, 301)} == {80, 100}
    assert_same_rows(run_mining(spark, rows, tile_rows=32), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)], [(5, [1.0], 0)]])
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    assert run_mining(spark, rows) == []


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(PythonException, match="64 bits"):
        run_mining(spark, [(5, [1e9], 0), (6, [1e9], 0)])


def test_score_bounds_hold_and_prune_most_pairs_of_clustered_vectors():
    codes = np.floor(256 * make_clustered_vectors(800, 32, 8, 0.05)).astype(np.int64)
    codes = np.vstack([codes, -codes[:5], 3 * codes[:5], 0 * codes[:1]])
    vectors = Vectors(np.arange(len(codes)), codes)
    lower, upper = PivotAngles.of(vectors).score_bounds(vectors, vectors)
    scores = codes @ codes.T
    assert (lower <= scores).all() and (scores <= upper).all()
    third_best_scores = np.sort(scores, axis=1)[:, -3:-2]
    candidate_mask = (upper >= 0.8 * third_best_scores) & (lower <= third_best_scores)
    assert candidate_mask.mean() < 0.2
    assert (
        compute_integer_scores(vectors, vectors, candidate_mask)
        == scores * candidate_mask
    ).all()
