"""Materialize tiles of arrays once and compare them pairwise without further shuffles.

A tile is a row whose columns are serialized arrays. A shard is a Parquet file of a few tiles, one
per row group. Only file paths are joined. Each task opens its two shards from shared scratch
storage and loads only the tiles that their summary statistics (`outline`) do not prune, so it can
be retried on any executor.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wordcast.llm.batches import Columns, map_batches
from wordcast.llm.stores import resolve_filesystem
from wordcast.runtime.scratch import materialize

# Leading columns of every tile. Only tiles with the same `key` are compared.
TILE_HEADER_SCHEMA = "key long, outline binary"
_TASKS_PER_CORE = 4
_PAIRS_PER_TASK = 64


def packed(array: np.ndarray) -> list[bytes]:
    """Serialize an array as a single-row binary column of a tile."""
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return [buffer.getvalue()]


def write_tile_shards(tiles_df: DataFrame, tiles_per_shelf: int) -> DataFrame:
    """Materialize a table of tiles. Each partition writes its own shards, preserving row order."""
    options = {
        "maxRecordsPerFile": str(tiles_per_shelf),
        "parquet.block.row.count.limit": "1",
        "parquet.enable.dictionary": "false",
    }
    return materialize(tiles_df, options)


class TileShard:
    """Reader for one shard file, with each tile's key and summary statistics loaded up front."""

    def __init__(self, uri: str) -> None:
        filesystem, path = resolve_filesystem(unquote(uri))
        self._file = pq.ParquetFile(path, filesystem=filesystem)
        headers = self._file.read(["key", "outline"], use_threads=False)
        if len(headers) != self._file.num_row_groups:
            raise ValueError(f"{uri} does not have a row group for each tile")
        self.keys: list[int] = headers["key"].to_pylist()
        self.outlines = [
            _deserialize_array(tile_stats) for tile_stats in headers["outline"]
        ]

    def load(self, tile_idx: int, *columns: str) -> list[np.ndarray]:
        """Read and deserialize the given columns of one tile."""
        row = self._file.read_row_group(tile_idx, list(columns), use_threads=False)
        return [_deserialize_array(row[name][0]) for name in columns]


def iter_tile_pairs(left: TileShard, right: TileShard) -> Iterator[tuple[int, int]]:
    """Yield index pairs of tiles with equal keys. Within a shard, each pair is yielded once."""
    for left_idx, key in enumerate(left.keys):
        for right_idx in range(left_idx if left is right else 0, len(right.keys)):
            if right.keys[right_idx] == key:
                yield left_idx, right_idx


def map_shard_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    schema: str,
    func: Callable[[TileShard, TileShard], Iterable[Columns]],
) -> DataFrame:
    """Apply `func` to each pair of shards from two materialized tables that share a key.

    In a self-join, each unordered pair is processed once, and a shard paired with itself is passed
    as the same object for both arguments.
    """

    def list_shard_paths(tiles_df: DataFrame, path_col: str) -> DataFrame:
        return tiles_df.select(
            "key", col("_metadata.file_path").alias(path_col)
        ).distinct()

    def process_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        open_shard = lru_cache(maxsize=2)(TileShard)
        for batch in partition:
            for pair in batch.to_pylist():
                yield from func(open_shard(pair["a"]), open_shard(pair["b"]))

    pairs_df = (
        list_shard_paths(left_df, "a")
        .join(list_shard_paths(right_df, "b"), "key")
        .select("a", "b")
    )
    pairs_df = materialize(
        (pairs_df.where("a <= b") if left_df is right_df else pairs_df).distinct()
    )
    n_pairs = pairs_df.count()
    n_cores = left_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(n_pairs, _TASKS_PER_CORE * n_cores), n_pairs // _PAIRS_PER_TASK + 1
    )
    return map_batches(pairs_df.repartition(n_tasks), schema, process_partition)


def _deserialize_array(value: pa.Scalar) -> np.ndarray:
    return np.load(io.BytesIO(value.as_buffer()), allow_pickle=False)
