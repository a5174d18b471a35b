"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), as one sorted table.

Each tree orders all signatures by its own sequence of hash values. The first `min_depth` values
are hashed into the entry's `root`, and the next eight form its `path`, one byte each. Sorting makes
entries with a long common prefix adjacent, and range partitioning keeps tasks balanced even when
a single skewed root holds most of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, inline

from wordcast.llm.batches import Columns, list_array, map_batches
from wordcast.llm.components import find_local_roots
from wordcast.llm.words import mix64

SIGNATURE_SCHEMA = "roots array<long>, paths array<long>, sketch array<long>"
PATH_LEVELS = 8
_PAIR_LOW_BIT_MASK = np.uint64(0x5555555555555555)
# Standard deviations by which a candidate's sketch estimate may fall below the target similarity.
_SKETCH_TOLERANCE = 4.75


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters, with signature computation and candidate search.

    Two sets of Jaccard similarity J share no root with probability (1 - J ** min_depth) ** n_trees,
    which is 3 in a million for J = 0.8 by default. An entry is compared with all others in its
    region: the shortest prefix shared by at most `region_size` entries. Dense regions therefore use
    longer prefixes, which skips some pairs under an oversized root, so that root's entries are
    flagged for an exact search.
    """

    n_trees: int = 24
    min_depth: int = 4
    region_size: int = 64
    seed: int = 0

    @property
    def n_hashes(self) -> int:
        """The signature length: the root hashes plus extras, rounded up to whole sketch words."""
        return 32 * math.ceil(self.n_trees * self.min_depth / 32) + 64

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                0, 2**32, self.n_hashes, np.uint32
            )
            | 1
        )

    @cached_property
    def _path_columns(self) -> np.ndarray:
        extra_columns = np.arange(self.n_trees * self.min_depth, self.n_hashes)
        columns_per_tree = np.tile(extra_columns, (self.n_trees, 1))
        return np.random.default_rng(self.seed).permuted(columns_per_tree, axis=1)[
            :, :PATH_LEVELS
        ]

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> Columns:
        """Return the `SIGNATURE_SCHEMA` columns for each set `hashes[offsets[i]:offsets[i+1]]`.

        The sketch stores two bits of each MinHash value.
        """
        n_sets = len(offsets) - 1
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes32 = hashes.astype(np.uint32) | 1
        starts = offsets[non_empty]
        min_hashes = np.zeros((n_sets, self.n_hashes), np.uint64)
        for column, multiplier in enumerate(self._multipliers):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        values = mix64(min_hashes)

        roots = np.tile(
            mix64(np.arange(1, self.n_trees + 1, dtype=np.uint64)), (n_sets, 1)
        )
        for level in range(self.min_depth):
            roots = mix64(
                roots + values[:, level * self.n_trees : (level + 1) * self.n_trees]
            )
        paths = _pack_bits(values[:, self._path_columns], 8)
        sketch = _pack_bits(values.reshape(n_sets, -1, 32), 2)
        return [
            list_array(
                np.arange(n_sets + 1) * matrix.shape[1], matrix.ravel().view(np.int64)
            )
            for matrix in (roots, paths, sketch)
        ]

    def neighbours(self, nodes: DataFrame, similarity: float) -> DataFrame:
        """Return a row per `node` and tree in which the node has candidates or is `crowded`.

        `nodes` must include the signature columns. A candidate is a common-prefix neighbour whose
        sketch is consistent with `similarity`. `nearest` is the best candidate, `closeness` ranks
        it by prefix length and then by sketch agreement, and `anchor` is the smallest node in the
        local connected component of candidate pairs. Without candidates, `nearest` and `anchor`
        are the node itself. `crowded` flags all entries of a root that may not have been compared
        exhaustively, because it has over `region_size` entries or lies on a partition boundary.
        """
        entries = (
            nodes.select("node", "sketch", inline(arrays_zip("roots", "paths")))
            .toDF("node", "sketch", "root", "path")
            .orderBy("root", "path", "node")
        )
        match_prob = similarity + (1 - similarity) / 4
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes)
        min_agreement = math.floor(
            self.n_hashes * (match_prob - _SKETCH_TOLERANCE * stddev)
        )
        schema = "node long, nearest long, closeness long, anchor long, crowded boolean"
        return map_batches(entries, schema, partial(self._walk, min_agreement))

    def region_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum path depth at which each sorted entry's region fits `region_size`."""
        depths = np.zeros(len(prefix_lengths), np.int64)
        for depth in range(PATH_LEVELS):
            region_ids = np.cumsum(prefix_lengths < depth)
            depths += np.bincount(region_ids)[region_ids] > self.region_size
        return depths

    def _walk(
        self, min_agreement: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        overlap: list[pa.RecordBatch] = []
        boundary_roots: list[int] = []
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            if not overlap:
                boundary_roots.append(batch["root"][0].as_py())
            if next_batch is None:
                boundary_roots.append(batch["root"][-1].as_py())
            entries = pa.concat_batches([*overlap, batch])
            overlap = [entries[-self.region_size :]]
            nodes = entries["node"].to_numpy()
            roots = entries["root"].to_numpy()
            root_sizes = np.unique(roots, return_counts=True)[1]
            is_crowded = np.repeat(root_sizes > self.region_size, root_sizes) | np.isin(
                roots, boundary_roots
            )
            left, right, closeness = self._candidates(entries, min_agreement)
            best_match = np.arange(len(nodes), dtype=np.int64)
            np.maximum.at(best_match, left, closeness << 32 | right)
            np.maximum.at(best_match, right, closeness << 32 | left)
            components = find_local_roots(len(nodes), left, right)
            anchors = nodes.copy()
            np.minimum.at(anchors, components, nodes)
            idx = np.flatnonzero((best_match >> 32 > 0) | is_crowded)
            nearest = nodes[best_match[idx] & 0xFFFFFFFF]
            yield nodes[idx], nearest, best_match[idx] >> 32, anchors[
                components[idx]
            ], is_crowded[idx]

    def _candidates(self, entries: pa.RecordBatch, min_agreement: int) -> np.ndarray:
        """Pair each entry with its predecessor under the same root and the rest of its region."""
        sketches = (
            entries["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(entries), -1)
        )
        prefix_lengths = _common_prefix_lengths(
            entries["root"].to_numpy(), entries["path"].to_numpy()
        )
        depths = self.region_depths(prefix_lengths)
        right = np.flatnonzero(prefix_lengths >= 0)
        common_depth = prefix_lengths[right]
        candidates = []
        for lag in range(1, self.region_size + 1):
            diff_bits = sketches[right] ^ sketches[right - lag]
            n_mismatches = np.bitwise_count(
                (diff_bits | diff_bits >> 1) & _PAIR_LOW_BIT_MASK
            )
            agreement = self.n_hashes - n_mismatches.sum(axis=1, dtype=np.int64)
            pairs = np.stack(
                [right - lag, right, (common_depth + 1) * self.n_hashes + agreement]
            )
            candidates.append(pairs[:, agreement >= min_agreement])
            common_depth = np.minimum(common_depth, prefix_lengths[right - lag])
            in_region = common_depth >= depths[right]
            right = right[in_region]
            common_depth = common_depth[in_region]
            if len(right) == 0:
                break
        return np.concatenate(candidates, axis=1)


def _pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Pack the low `bits` of each value along the last axis, most significant first."""
    shifts = np.arange(64 - bits, -1, -bits).astype(np.uint64)
    return np.bitwise_or.reduce((values & np.uint64(2**bits - 1)) << shifts, axis=-1)


def _common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the number of path levels shared with the previous entry, or -1 at a new root."""
    diff_bits = (paths[1:] ^ paths[:-1]).view(np.uint64)
    levels = sum(diff_bits >> 8 * level == 0 for level in range(PATH_LEVELS))
    return np.concatenate([[-1], np.where(roots[1:] == roots[:-1], levels, -1)])
