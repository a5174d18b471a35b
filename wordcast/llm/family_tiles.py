"""All-pairs Jaccard comparison within a family (candidate group), using binary matrix products.

Used for families that are small, or so dense that prefix filtering prunes too few pairs. The
`inner` sets are already known to be connected, so they are only compared with the other sets. Each
comparison returns a spanning forest of its matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod

from wordcast.llm import shelves
from wordcast.llm.batches import Columns, map_groups
from wordcast.llm.components import find_local_roots
from wordcast.llm.prefix_filter import meets_jaccard_threshold
from wordcast.llm.words import find_sorted

_EDGES_SCHEMA = "a long, b long"
_TILE_COLUMNS = ("nodes", "sizes", "shingles")
_MATMUL_CHUNK_COLUMNS = 2048
_TILES_PER_SHARD = 8

ShingleSets = tuple[np.ndarray, np.ndarray, np.ndarray]


def links_in_one_tile(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges between `node, family, inner, shingles` rows of families that fit in a task."""

    def find_edges(family: pa.Table) -> Columns:
        outer_sets = family.filter(pc.invert(family["inner"]))
        return _spanning_edges(
            _to_shingle_sets(outer_sets), _to_shingle_sets(family), threshold
        )

    return map_groups(
        sets.select("node", "family", "inner", "shingles"),
        ["family"],
        _EDGES_SCHEMA,
        find_edges,
    )


def links_across_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges for large families, split into `inner_tiles` and `outer_tiles` tiles.

    Each set is shuffled once.
    """

    def pack_tile(tile: pa.Table) -> Columns:
        is_inner = np.array(tile["inner"][0].as_py())
        return [tile["family"][0].as_py()], *map(
            shelves.packed, (is_inner, *_to_shingle_sets(tile))
        )

    tile_id = pmod("node", expr("if(inner, inner_tiles, outer_tiles)")).alias("tile")
    schema = ", ".join(
        [shelves.TILE_HEADER_SCHEMA, *(f"{name} binary" for name in _TILE_COLUMNS)]
    )
    assigned_df = sets.select("node", "family", "inner", tile_id, "shingles")
    tiles = map_groups(assigned_df, ["family", "inner", "tile"], schema, pack_tile)
    shards = shelves.write_tile_shards(tiles, _TILES_PER_SHARD)
    return shelves.map_shard_pairs(
        shards, shards, _EDGES_SCHEMA, partial(_match_shards, threshold)
    )


def _match_shards(
    threshold: Fraction, left: shelves.TileShard, right: shelves.TileShard
) -> Iterator[Columns]:
    for i, j in shelves.iter_tile_pairs(left, right):
        if not (left.outlines[i] and right.outlines[j]):
            yield _spanning_edges(
                left.load(i, *_TILE_COLUMNS), right.load(j, *_TILE_COLUMNS), threshold
            )


def _to_shingle_sets(table: pa.Table) -> ShingleSets:
    sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
    return (
        table["node"].to_numpy(),
        sizes,
        pc.list_flatten(table["shingles"]).to_numpy(),
    )


def _spanning_edges(
    left: ShingleSets, right: ShingleSets, threshold: Fraction
) -> Columns:
    nodes = np.append(left[0], right[0])
    overlaps = _overlaps(left, right)
    left_idx, right_idx = np.nonzero(
        meets_jaccard_threshold(overlaps, left[1][:, None] + right[1], threshold)
    )
    roots = nodes[find_local_roots(len(nodes), left_idx, len(overlaps) + right_idx)]
    return nodes[nodes != roots], roots[nodes != roots]


def _overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets."""
    vocab = np.intersect1d(left[2], right[2])

    def iter_incidence_blocks(
        sizes: np.ndarray, shingles: np.ndarray
    ) -> Iterator[np.ndarray]:
        columns = find_sorted(vocab, shingles)
        order = np.argsort(columns)
        rows = np.repeat(np.arange(len(sizes)), sizes)[order]
        columns = columns[order]
        for offset in range(0, len(vocab), _MATMUL_CHUNK_COLUMNS):
            start, end = np.searchsorted(
                columns, [offset, offset + _MATMUL_CHUNK_COLUMNS]
            )
            block = np.zeros(
                (len(sizes), min(_MATMUL_CHUNK_COLUMNS, len(vocab) - offset)),
                np.float32,
            )
            block[rows[start:end], columns[start:end] - offset] = 1
            yield block

    overlaps = np.zeros((len(left[0]), len(right[0])), np.int64)
    for left_block, right_block in zip(
        iter_incidence_blocks(*left[1:]), iter_incidence_blocks(*right[1:]), strict=True
    ):
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps
