"""Tests for near-duplicate detection on embeddings."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from wordcast.llm.directions import as_matrix, shard_by_direction
from wordcast.llm.embedding_dedup import (
    tiles_may_match,
    find_near_duplicate_vectors,
    outline,
    iter_candidate_pairs,
    quantise,
)
from wordcast.llm.shelves import TileShard, packed


@pytest.mark.parametrize("dim", [2, 64, 1500])
def test_int8_bound_is_tight_and_has_no_false_negatives(dim):
    rng = np.random.default_rng(dim)
    centroid = rng.normal(size=dim)
    vectors = centroid + 0.23 * rng.standard_t(5, size=(300, dim)) * rng.random(
        (300, 1)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - np.eye(300)
    threshold = float(np.median(cosines))
    tile = quantise(vectors, np.arange(300))
    candidate_mask = np.zeros((300, 300), bool)
    for rows, mask in iter_candidate_pairs(tile, tile, threshold):
        candidate_mask[rows] = mask
    assert candidate_mask[cosines >= threshold].all()
    assert cosines[candidate_mask].min() > threshold - 0.04


def test_pairs_near_threshold_match_brute_force_across_tiles(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 16))[np.minimum(rng.integers(0, 60, 400), 39)]
    vectors = (
        (centroids + 0.25 * rng.normal(size=centroids.shape))
        .astype(np.float32)
        .tolist()
    )
    rows = list(enumerate(vectors + [vectors[3]] * 150 + [[2 * x for x in vectors[5]]]))
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    result = find_near_duplicate_vectors(embeddings, tile_rows=70)
    assert_same_rows(
        collect_rows(result), brute_force.vector_duplicate_groups(rows, 0.95)
    )


def test_prunes_most_clustered_tile_pairs_without_losing_matches(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 32))[np.arange(2000) % 20] + 0.2 * rng.normal(
        size=(2000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        [*enumerate(vectors.tolist())], "node long, vector array<double>"
    )

    def serialize_tile(tile):
        return packed(outline(as_matrix(tile["vector"]))), packed(
            tile["node"].to_numpy()
        )

    shards = [
        *map(
            TileShard,
            shard_by_direction(
                vectors_df, 50, "nodes binary", serialize_tile
            ).inputFiles(),
        )
    ]
    tiles = [
        (cone, *s.load(n, "nodes")) for s in shards for n, cone in enumerate(s.outlines)
    ]
    assert sorted(np.concatenate([nodes for _, nodes in tiles])) == list(range(2000))
    assert max(len(nodes) for _, nodes in tiles) == 50
    pruned = [
        (a, b)
        for cone_a, a in tiles
        for cone_b, b in tiles
        if not tiles_may_match(cone_a, cone_b, 0.95)
    ]
    assert sum(len(a) * len(b) for a, b in pruned) > 0.9 * 2000**2
    assert all((vectors[a] @ vectors[b].T).max() < 0.95 for a, b in pruned)


def test_invalid_vectors_have_no_matches_and_all_rows_are_returned(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1.0]),
    ]
    rows += [
        (None, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (2, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    schema = "vec_id long, embedding array<double>, node int"
    result = find_near_duplicate_vectors(
        spark.createDataFrame([(*row, 0) for row in rows], schema)
    )
    expected = [(n, 0, n, True) for n in [2, 3, None, *range(10, 22)]]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert_same_rows(collect_rows(result), expected)
