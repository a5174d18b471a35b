"""Search materialized tiles for the top-k integer inner products within given score windows.

If an anchor is at angle `a` from a pivot direction and a row is at angle `b`, the triangle
inequality puts the angle between them between `|a - b|` and `a + b`. Their cosine thus lies in

    cos(a) cos(b) - sin(a) sin(b)  ...  cos(a) cos(b) + sin(a) sin(b)

and that interval, widened for rounding error and multiplied by both norms, bounds their score.
Pruning has two stages. A tile is skipped without being loaded if the bounds from its bounding cone
overlap no window. Each row is then bounded using its precomputed angles to the tile's nearest
pivots. Only rows whose bounds overlap a window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordcast.llm.batches import Columns
from wordcast.llm.directions import (
    ANGLE_TOLERANCE,
    angles,
    as_matrix,
    bounding_cone,
    spherical_kmeans,
    l2_normalize,
)
from wordcast.llm.shelves import TileShard, packed

ROW_TILE_SCHEMA = (
    "names binary, codes binary, references binary, nearest binary, angles binary"
)
ANCHOR_TILE_SCHEMA = "names binary, codes binary, windows binary"
MATCH_SCHEMA = "anchor long, window_no int, id long, score long"
_N_PIVOTS = 16
_ANGLES_PER_ROW = 2
_ANCHORS_PER_BATCH = 128
_MAX_GATHER_ELEMENTS = 1 << 20
_METADATA_DTYPE = np.dtype([("row", "<i8"), ("id", "<i8"), ("label", "<i8")])


@dataclass(frozen=True)
class Vectors:
    """Integer vectors (`codes`) with their `row`, `id` and `label` metadata (`names`)."""

    names: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Vectors:
        """Read the `vector` column, downcast to the smallest integer dtype that fits."""
        metadata = np.rec.fromarrays(
            [table[name].to_numpy() for name in _METADATA_DTYPE.names], _METADATA_DTYPE
        )
        matrix = as_matrix(table["vector"])
        max_abs = np.abs(matrix).max(initial=0)
        _check_int64_overflow(max_abs)
        return cls(
            np.asarray(metadata), matrix.astype(np.min_scalar_type(-int(max_abs) - 1))
        )

    @cached_property
    def norms(self) -> np.ndarray:
        """The L2 norm of each vector."""
        return np.linalg.norm(self.codes.astype(np.float64), axis=1)

    @cached_property
    def directions(self) -> np.ndarray:
        """The vectors normalized to unit length."""
        return l2_normalize(self.codes)

    def take(self, indices: np.ndarray) -> Vectors:
        """Return the vectors at the given indices."""
        return Vectors(self.names[indices], self.codes[indices])


@dataclass(frozen=True)
class PivotAngles:
    """Row `r` of a tile is at angle `angles[k, r]` from the pivot `references[nearest[k, r]]`."""

    references: np.ndarray
    nearest: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, rows: Vectors) -> PivotAngles:
        """Choose pivots by spherical k-means and compute each row's angles to the nearest ones."""
        pivots = spherical_kmeans(rows.directions, _N_PIVOTS)
        all_angles = angles(pivots, rows.directions)
        nearest = all_angles.argsort(axis=0)[:_ANGLES_PER_ROW]
        nearest_angles = np.take_along_axis(all_angles, nearest, axis=0)
        return cls(pivots, nearest.astype(np.uint8), nearest_angles.astype(np.float32))

    def score_bounds(
        self, anchors: Vectors, rows: Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued lower and upper bounds on the score of each anchor-row pair."""
        anchor_angles = angles(anchors.directions, self.references)
        lower = -1.0
        upper = 1.0
        for nearest, row_angles in zip(
            self.nearest, self.angles.astype(np.float64), strict=True
        ):
            midpoint = np.cos(anchor_angles)[:, nearest] * np.cos(row_angles)
            margin = (
                np.sin(anchor_angles)[:, nearest] * np.sin(row_angles) + ANGLE_TOLERANCE
            )
            lower = np.maximum(lower, midpoint - margin)
            upper = np.minimum(upper, midpoint + margin)
        norms = np.outer(anchors.norms, rows.norms)
        return np.floor(lower * norms), np.ceil(upper * norms)


def pack_rows(table: pa.Table) -> Columns:
    """Serialize a row tile: `outline` (cone radius, norm range, centre), then `ROW_TILE_SCHEMA`."""
    rows = Vectors.of(table)
    (centre, radius), pivot_angles = bounding_cone(rows.directions), PivotAngles.of(
        rows
    )
    tile_stats = np.array([radius, rows.norms.min(), rows.norms.max(), *centre])
    arrays = (
        rows.names,
        rows.codes,
        pivot_angles.references,
        pivot_angles.nearest,
        pivot_angles.angles,
    )
    return [packed(array) for array in (tile_stats, *arrays)]


def pack_anchors(table: pa.Table) -> Columns:
    """Serialize an anchor tile (`ANCHOR_TILE_SCHEMA`), padding `windows` with empty intervals."""
    anchors = Vectors.of(table)
    window_lists = table["windows"].combine_chunks()
    counts = pc.list_value_length(window_lists).to_numpy()
    windows = np.tile(np.array([1, 0], np.int64), (len(table), counts.max(), 1))
    windows[np.arange(counts.max()) < counts[:, None]] = as_matrix(
        window_lists.flatten()
    )
    return [
        packed(array) for array in (np.zeros(0), anchors.names, anchors.codes, windows)
    ]


def search(
    same_label: bool, k: int, anchor_shelf: TileShard, row_shelf: TileShard
) -> Iterator[Columns]:
    """Yield the shard's top `k` rows per window as `MATCH_SCHEMA`, ranked by score and then id."""
    for anchor_tile_idx, dim in enumerate(anchor_shelf.keys):
        metadata, codes, windows = anchor_shelf.load(
            anchor_tile_idx, "names", "codes", "windows"
        )
        tracker = _TopKTracker(Vectors(metadata, codes), windows, same_label, k)
        for row_tile_idx, tile_stats in enumerate(row_shelf.outlines):
            if row_shelf.keys[row_tile_idx] == dim and len(
                active := tracker.in_reach(tile_stats)
            ):
                rows = Vectors(*row_shelf.load(row_tile_idx, "names", "codes"))
                pivot_angles = PivotAngles(
                    *row_shelf.load(row_tile_idx, "references", "nearest", "angles")
                )
                for anchor_batch in np.array_split(
                    active, len(active) // _ANCHORS_PER_BATCH + 1
                ):
                    tracker.visit(anchor_batch, rows, pivot_angles)
        yield tracker.matches()


def compute_integer_scores(
    anchors: Vectors, rows: Vectors, mask: np.ndarray
) -> np.ndarray:
    """Return the exact score of each pair selected by `mask`, and 0 for the others."""
    # No partial sum exceeds the product of the norms, and doubles are exact up to 2 ** 53.
    dtype = np.float64 if anchors.norms.max() * rows.norms.max() < 2**52 else np.int64
    left = anchors.codes.astype(dtype)
    right = rows.codes.astype(dtype)
    scores = np.zeros(mask.shape, np.int64)
    is_dense = mask.all(axis=1)
    scores[is_dense] = left[is_dense] @ right.T
    pairs = np.argwhere(mask & ~is_dense[:, None]).T
    for anchor_idx, row_idx in np.array_split(
        pairs, pairs.shape[1] * left.shape[1] // _MAX_GATHER_ELEMENTS + 1, 1
    ):
        scores[anchor_idx, row_idx] = np.vecdot(left[anchor_idx], right[row_idx])
    return scores


class _TopKTracker:
    """Track the top `k` rows per window, raising a full window's lower bound to its k-th score."""

    def __init__(
        self, anchors: Vectors, windows: np.ndarray, same_label: bool, k: int
    ) -> None:
        self._anchors = anchors
        self._same_label = same_label
        self._k = k
        self._low = windows[..., 0].copy()
        self._high = windows[..., 1].copy()
        self._found = np.zeros((3, 0), np.int64)

    def in_reach(self, tile_stats: np.ndarray) -> np.ndarray:
        """Return the indices of anchors with a window that overlaps the tile's score bounds."""
        radius = tile_stats[0] + ANGLE_TOLERANCE
        norms = tile_stats[1:3]
        centre = tile_stats[3:]
        _check_int64_overflow(
            self._anchors.norms.max() * norms.max() * (1 + ANGLE_TOLERANCE)
        )
        centre_angles = angles(self._anchors.directions, centre)[:, None]
        cosines = np.cos(np.clip(centre_angles + [radius, -radius], 0, np.pi))
        cosines += [-ANGLE_TOLERANCE, ANGLE_TOLERANCE]
        corner_scores = (cosines[:, :, None] * norms).reshape(
            -1, 4
        ) * self._anchors.norms[:, None]
        lower = corner_scores.min(axis=1, keepdims=True)
        upper = corner_scores.max(axis=1, keepdims=True)
        return np.flatnonzero(
            self._overlaps(slice(None), lower, upper).any(axis=(1, 2))
        )

    def visit(
        self, anchor_batch: np.ndarray, rows: Vectors, pivot_angles: PivotAngles
    ) -> None:
        """Score the rows whose bounds overlap a window of `anchor_batch` and update the top `k`."""
        anchors = self._anchors.take(anchor_batch)
        eligible = (
            anchors.names["label"][:, None] == rows.names["label"]
        ) == self._same_label
        eligible &= anchors.names["row"][:, None] != rows.names["row"]
        if not eligible.any():
            return
        in_bounds = self._overlaps(
            anchor_batch, *pivot_angles.score_bounds(anchors, rows)
        ).any(axis=1)
        eligible &= in_bounds
        # When the bounds prune no rows, one matrix product is cheaper than gathering by label.
        scores = compute_integer_scores(
            anchors, rows, eligible | in_bounds.all(axis=1, keepdims=True)
        )
        anchor_idx, window_idx, row_idx = np.nonzero(
            self._overlaps(anchor_batch, scores, scores) & eligible[:, None]
        )
        window_ids = anchor_batch[anchor_idx] * self._low.shape[1] + window_idx
        self._keep_best(
            np.stack(
                [window_ids, scores[anchor_idx, row_idx], rows.names["id"][row_idx]]
            )
        )

    def matches(self) -> Columns:
        """Return the matches found so far as `MATCH_SCHEMA` columns."""
        window_ids, scores, ids = self._found
        anchor_idx, window_idx = np.divmod(window_ids, self._low.shape[1])
        return self._anchors.names["row"][anchor_idx], window_idx, ids, scores

    def _overlaps(
        self, anchor_batch: np.ndarray | slice, lower: np.ndarray, upper: np.ndarray
    ):
        low = self._low[anchor_batch, :, None]
        high = self._high[anchor_batch, :, None]
        return (upper[:, None] >= low) & (lower[:, None] <= high) & (low <= high)

    def _keep_best(self, new_matches: np.ndarray) -> None:
        affected = np.isin(self._found[0], new_matches[0])
        candidates = np.hstack([self._found[:, affected], new_matches])
        window_ids, scores, _ = candidates = candidates[
            :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
        ]
        rank = np.arange(len(window_ids)) - np.searchsorted(window_ids, window_ids) + 1
        self._found = np.hstack(
            [self._found[:, ~affected], candidates[:, rank <= self._k]]
        )
        self._low.flat[window_ids[rank == self._k]] = scores[rank == self._k]


def _check_int64_overflow(magnitude: float) -> None:
    if magnitude >= 2**63:
        raise OverflowError(
            "the integer scores may not fit into 64 bits; use a smaller scale"
        )
