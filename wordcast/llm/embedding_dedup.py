"""Exact near-duplicate detection for embeddings, prefiltered by tiled int8 matrix products.

A unit vector `u` is quantized as `scale * codes + e`, storing the int8 codes and the norm of the
residual `e`. For two such vectors, Cauchy-Schwarz gives

    u . v  <=  scale_u * scale_v * (codes_u . codes_v)  +  |e_u|  +  (1 + |e_u|) * |e_v|

Candidate pairs whose upper bound reaches the threshold are then verified in double precision.

Identical vectors are deduplicated first. The distinct vectors are clustered by direction into
tiles, which are written once and never reshuffled. Each tile has a bounding cone, and tile pairs
whose cones are too far apart are pruned without being loaded. A task emits one row per matched
vector rather than one per matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    md5,
    unhex,
    when,
)

from wordcast.llm import directions
from wordcast.llm.batches import Columns
from wordcast.llm.components import with_component_min, find_local_roots, new_node_ids
from wordcast.llm.shelves import TileShard, map_shard_pairs, packed, iter_tile_pairs
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

_TILE_SCHEMA = "records binary, vectors binary, copies binary"
_MATCHES_SCHEMA = "node long, n_linked long, root long"
_CHUNK_ROWS = 128
# Well above the amount by which float32 rounding of the scales and errors can lower a bound.
_ROUNDING_TOLERANCE = 1e-5
_MAX_BUFFERED_MATCHES = 1 << 19


def find_near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = 0.95,
    tile_rows: int = 1024,
) -> DataFrame:
    """Group rows into connected components of pairs with cosine similarity >= `min_cosine`.

    Returns one row per input row, with `id_col`, `n_links` (the number of other rows it matches
    directly), `component_id` (the smallest id in its component, including its own) and `kept`
    (whether its id equals `component_id`).

    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing.
    Vectors of different dimensions never match. Duplicate rows match each other, and are all
    `kept` if their id is the smallest. `component_id` is null only if every id in the component
    is null. Other columns are ignored, and empty input gives an empty result.

    A task compares two tiles of at most `tile_rows` rows at a time. If the vectors do not cluster,
    no tile pairs can be pruned and the cost is quadratic in the number of vectors.
    """
    vector = col(vector_col).cast("array<double>")
    is_valid = directions.is_finite(vector) & exists(vector, lambda x: x != 0)
    digest = unhex(md5(vector.cast("string")))
    hashed_df = vectors.select(
        col(id_col).alias("id"),
        when(is_valid, digest).alias("digest"),
        vector.alias("vector"),
    )
    nodes = materialize(
        hashed_df.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("least_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("node", new_node_ids())
    )

    distinct_df = nodes.select("node", "copies", "vector")
    shards = directions.shard_by_direction(
        distinct_df, tile_rows, _TILE_SCHEMA, _pack_tile
    )
    match_fn = partial(_match_shards, min_cosine)
    matches = materialize(map_shard_pairs(shards, shards, _MATCHES_SCHEMA, match_fn))
    release(shards)
    edges = matches.where("node != root").selectExpr("node AS a", "root AS b")
    degrees = matches.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    components = with_component_min(nodes.drop("vector"), edges, "least_id")
    components = skew_safe_join(components, degrees, ["node"], "left")

    component_id = coalesce("least_id", "id")
    return skew_safe_join(
        hashed_df.drop("vector"), components, ["digest"], "left"
    ).select(
        col("id").alias(id_col),
        expr("coalesce(copies - 1, 0) + coalesce(n_linked, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def quantise(vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Normalize non-zero vectors and quantize them to int8 `node, scale, error, codes` records."""
    unit_vectors = directions.l2_normalize(vectors)
    records = np.empty(len(unit_vectors), _record_dtype(unit_vectors.shape[1]))
    records["node"], records["scale"] = nodes, np.abs(unit_vectors).max(axis=1) / 127
    scale = records["scale"].astype(np.float64)[:, None]
    records["codes"] = np.rint(unit_vectors / scale)
    records["error"] = np.linalg.norm(unit_vectors - scale * records["codes"], axis=1)
    return records


def outline(vectors: np.ndarray) -> np.ndarray:
    """Return the bounding cone of the vectors as `[angular radius, *centroid]`."""
    centroid, radius = directions.bounding_cone(directions.l2_normalize(vectors))
    return np.append(radius, centroid)


def tiles_may_match(left: np.ndarray, right: np.ndarray, min_cosine: float) -> bool:
    """Return whether two tiles' bounding cones are close enough to contain a matching pair."""
    min_angle = directions.angles(left[1:], right[1:]) - left[0] - right[0]
    return min_angle <= math.acos(min_cosine) + directions.ANGLE_TOLERANCE


def iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of `left` row indices with their candidate masks, excluding self-pairs."""
    # Sums of int8 products are exact in floating point as long as they fit in the mantissa.
    dtype = np.float32 if left["codes"].shape[1] * 127**2 < 2**24 else np.float64
    codes = right["codes"].astype(dtype).T
    scale = right["scale"].copy()
    error = right["error"]
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = left[start : start + _CHUNK_ROWS]
        products = chunk["codes"].astype(dtype) @ codes
        products *= scale
        thresholds = min_cosine - _ROUNDING_TOLERANCE - chunk["error"]
        row_bounds = (
            products.max(axis=1) * chunk["scale"] + (1 + chunk["error"]) * error.max()
        )
        rows = np.flatnonzero(row_bounds >= thresholds)
        candidates = chunk[rows, None]
        bounds = (
            products[rows] * candidates["scale"] + (1 + candidates["error"]) * error
        )
        yield start + rows, (bounds >= thresholds[rows, None]) & (
            candidates["node"] != right["node"]
        )


def _record_dtype(dim: int) -> np.dtype:
    return np.dtype(
        [("node", "<i8"), ("scale", "<f4"), ("error", "<f4"), ("codes", "i1", (dim,))]
    )


def _pack_tile(tile: pa.Table) -> Columns:
    vectors = directions.rescale_vectors(directions.as_matrix(tile["vector"]))
    records = quantise(vectors, tile["node"].to_numpy())
    return [
        *map(packed, (outline(vectors), records, vectors, tile["copies"].to_numpy()))
    ]


def _match_shards(
    min_cosine: float, left: TileShard, right: TileShard
) -> Iterator[Columns]:
    """Yield `_MATCHES_SCHEMA` columns for the nodes that match between two shards."""
    load, buffer = lru_cache(maxsize=4)(TileShard.load), []
    for i, j in iter_tile_pairs(left, right):
        if not tiles_may_match(left.outlines[i], right.outlines[j], min_cosine):
            continue
        (left_records,), (right_records,) = load(left, i, "records"), load(
            right, j, "records"
        )
        candidates = np.zeros((len(left_records), len(right_records)), bool)
        for rows, mask in iter_candidate_pairs(left_records, right_records, min_cosine):
            candidates[rows] = mask
        if left is right and i == j:
            candidates = np.triu(candidates)
        if candidates.any():
            payloads = load(left, i, "vectors", "copies"), load(
                right, j, "vectors", "copies"
            )
            vectors, copies = zip(*payloads, strict=True)
            nodes = np.append(left_records["node"], right_records["node"])
            buffer.append(
                _summarize_matches(
                    _verify_candidates(candidates, *vectors, min_cosine), nodes, *copies
                )
            )
            if sum(matches.shape[1] for matches in buffer) > _MAX_BUFFERED_MATCHES:
                buffer = [_merge_matches(buffer)]
    if buffer:
        yield _merge_matches(buffer)


def _verify_candidates(
    candidates: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Recheck candidate pairs in double precision and clear false positives in place."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    for row in np.flatnonzero(candidates.any(axis=1)):
        cols = np.flatnonzero(candidates[row])
        candidates[row, cols] = (
            right[cols] @ left[row] / (right_norms[cols] * left_norms[row])
            >= min_cosine
        )
    return candidates


def _summarize_matches(
    match_mask: np.ndarray,
    nodes: np.ndarray,
    left_copies: np.ndarray,
    right_copies: np.ndarray,
) -> np.ndarray:
    """Return each matched node in a tile pair with its matching row count and component root."""
    left_idx, right_idx = np.nonzero(match_mask)
    n_linked = np.zeros(len(nodes), np.int64)
    np.add.at(n_linked, left_idx, right_copies[right_idx])
    np.add.at(n_linked, len(match_mask) + right_idx, left_copies[left_idx])
    roots = find_local_roots(len(nodes), left_idx, len(match_mask) + right_idx)
    return np.stack([nodes, n_linked, nodes[roots]])[:, n_linked > 0]


def _merge_matches(summaries: list[np.ndarray]) -> np.ndarray:
    """Merge the match summaries of several tile pairs into one record per node."""
    all_nodes, counts, roots = np.hstack(summaries)
    nodes, node_idx = np.unique(all_nodes, return_inverse=True)
    n_linked = np.zeros(len(nodes), np.int64)
    np.add.at(n_linked, node_idx, counts)
    merged_roots = find_local_roots(len(nodes), node_idx, np.searchsorted(nodes, roots))
    return np.stack([nodes, n_linked, nodes[merged_roots]])
