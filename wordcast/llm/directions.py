"""Vector angle utilities and tiling of vectors by direction.

Clustering only affects how many comparisons can be pruned later, never the results. Centroids are
therefore fitted on a sample of at most `MAX_SAMPLE_ELEMENTS` elements; every vector is assigned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, forall

from wordcast.llm.batches import Columns, map_batches
from wordcast.llm.shelves import TILE_HEADER_SCHEMA, write_tile_shards
from wordcast.runtime.scratch import materialize, release
from wordcast.runtime.shipping import ship_package

MAX_SAMPLE_ELEMENTS = 1 << 22
# In radians. Well above the rounding error of a computed angle, even for angles near 0.
ANGLE_TOLERANCE = 1e-4
_MAX_TILE_ELEMENTS = 1 << 20
_TILES_PER_SHARD = 64
_MAX_CELLS = 2048
_SAMPLES_PER_CELL = 32
_LLOYD_ITERATIONS = 4
_CHUNK_ROWS = 1024


def is_finite(vector: Column) -> Column:
    """Return whether all elements are non-null and finite, or null for a null vector."""
    return forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return one or more vectors of equal dimension as the rows of a matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow or underflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors, -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit norm. Zero vectors stay zero, so are orthogonal to all others."""
    vectors = rescale_vectors(vectors.astype(np.float64))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise angles between the unit vectors in `left` and `right`."""
    return np.arccos(np.clip(left @ right.T, -1, 1))


def bounding_cone(unit_vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the normalized centroid of the unit vectors and their maximum angle to it."""
    centroid = l2_normalize(unit_vectors.sum(axis=0, keepdims=True))[0]
    return centroid, angles(unit_vectors, centroid).max()


def spherical_kmeans(unit_vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit unit-norm centroids using k-means++ initialization and a few Lloyd iterations."""
    rng, seed_indices = np.random.default_rng(0), []
    min_distances = np.full(len(unit_vectors), 2.0)
    for _ in range(min(n_clusters, len(unit_vectors))):
        seed_indices.append(
            rng.choice(len(unit_vectors), p=min_distances / min_distances.sum())
        )
        min_distances = np.clip(
            1 - unit_vectors @ unit_vectors[seed_indices[-1]], 1e-12, min_distances
        )
    centroids = unit_vectors[seed_indices]
    for _ in range(_LLOYD_ITERATIONS):
        np.add.at(centroids, _nearest_centroids(unit_vectors, centroids), unit_vectors)
        centroids = l2_normalize(centroids)
    return centroids


def shard_by_direction(
    vectors: DataFrame,
    tile_rows: int,
    payload_schema: str,
    pack_fn: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Split vectors into tiles, serialize each with `pack_fn`, and write the tiles to shards.

    `vectors` must be materialized and have a finite `vector` column. A tile holds up to
    `tile_rows` vectors of the same dimension, which is the tile's key. They belong to one cluster
    (cell) and have similar angles to its centroid, so outliers loosen the bounds of few tiles.
    `pack_fn` returns the tile's outline (pruning metadata) followed by the `payload_schema`
    columns. Large cells are split across several tasks.
    """
    n_rows = vectors.count()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    assigned_df = materialize(
        _assign_cells(vectors, min(n_rows // tile_rows + 1, _MAX_CELLS))
    )
    # Use enough shards for the shard pairs to saturate all cores, provided there are enough tiles.
    min_shards = min(math.isqrt(8 * n_cores), n_rows // tile_rows)
    n_shards = max(min_shards, 2 * n_rows // (tile_rows * _TILES_PER_SHARD) + 1)
    sort_keys = ("dim", "cell", "angle", F.hash(*vectors.drop("vector").columns))
    sorted_df = assigned_df.repartitionByRange(
        n_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = write_tile_shards(
        pack_tiles(sorted_df, tile_rows, payload_schema, pack_fn), _TILES_PER_SHARD
    )
    release(assigned_df)
    return shards


def pack_tiles(
    sorted_df: DataFrame,
    tile_rows: int,
    payload_schema: str,
    pack_fn: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Pack consecutive rows with the same `dim` and `cell` into tiles of up to `tile_rows` rows."""

    def pack_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        runs = (run for batch in partition for run in _iter_cell_runs(batch))
        for (dim, _), cell_runs in groupby(runs, lambda run: run[0]):
            size, pending = min(tile_rows, _MAX_TILE_ELEMENTS // (dim + 1) + 1), []
            for _, rows in cell_runs:
                table = pa.Table.from_batches([*pending, rows])
                cutoff = len(table) - len(table) % size
                yield from (
                    ([dim], *pack_fn(table[i : i + size]))
                    for i in range(0, cutoff, size)
                )
                pending = table[cutoff:].to_batches() if cutoff < len(table) else []
            if pending:
                yield [dim], *pack_fn(pa.Table.from_batches(pending))

    return map_batches(
        sorted_df, f"{TILE_HEADER_SCHEMA}, {payload_schema}", pack_partition
    )


def _iter_cell_runs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    offset = 0
    for key, run in groupby(
        zip(batch["dim"].to_pylist(), batch["cell"].to_pylist(), strict=True)
    ):
        size = len(list(run))
        yield key, batch[offset : offset + size]
        offset += size


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(unit_vectors, len(unit_vectors) // _CHUNK_ROWS + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _assign_cells(vectors: DataFrame, n_cells: int) -> DataFrame:
    """Add `dim`, `cell` and `angle`. Only vectors of the most common dimension are clustered."""
    ship_package(vectors.sparkSession)
    with_dim_df = vectors.withColumn("dim", F.size("vector"))
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(with_dim_df, n_cells)
    )

    @arrow_udf("cell long, angle double")
    def assign_cell(batch: pa.Array) -> pa.Array:
        centroids = centroids_bc.value
        cell = np.zeros(len(batch), np.int64)
        angle = np.zeros(len(batch))
        dim_mask = pc.list_value_length(batch).to_numpy() == centroids.shape[1]
        if dim_mask.any():
            unit_vectors = l2_normalize(as_matrix(batch.filter(dim_mask)))
            cell[dim_mask] = _nearest_centroids(unit_vectors, centroids)
            angle[dim_mask] = np.arccos(
                np.vecdot(unit_vectors, centroids[cell[dim_mask]]).clip(-1, 1)
            )
        return pa.StructArray.from_arrays([cell, angle], ["cell", "angle"])

    return with_dim_df.withColumn("place", assign_cell("vector")).select(
        *with_dim_df.columns, "place.*"
    )


def _fit_centroids(vectors: DataFrame, n_cells: int) -> np.ndarray:
    if n_cells == 1:
        return np.zeros((1, 0))
    dim, n_rows = vectors.groupBy("dim").count().orderBy(desc("count"), "dim").first()
    n_samples = min(n_cells * _SAMPLES_PER_CELL, MAX_SAMPLE_ELEMENTS // (dim + 1))
    sample_df = vectors.where(col("dim") == dim).sample(
        fraction=min(n_samples / n_rows, 1.0), seed=0
    )
    sample = sample_df.select("vector").limit(n_samples).toArrow()["vector"]
    return (
        spherical_kmeans(l2_normalize(as_matrix(sample)), n_cells)
        if len(sample)
        else np.zeros((1, 0))
    )
