"""Accumulate a numeric array from the texts in each task, then sum the arrays in Spark.

The arrays are split into blocks and merged by a two-level tree aggregation, first among adjacent
partitions and then globally. This limits the fan-in per task, and the driver collects only the
final array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from wordcast.llm.batches import SLICE_BYTES, Columns, map_batches, map_texts

_BLOCK_SCHEMA = "block int, numbers binary"
_VALUES_PER_BLOCK = 1 << 14
_BLOCKS_PER_BATCH = 64
_MERGE_FAN_IN = 256


def sum_over_texts(
    docs_df: DataFrame,
    text_col: str,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.Array], None],
    slice_bytes: int = SLICE_BYTES,
    rounded: bool = False,
    n_tasks: int | None = None,
) -> np.ndarray:
    """Sum the zero-initialized float32 arrays that `accumulate(acc, texts)` updates in each task.

    If `rounded`, values are shuffled as bfloat16, with a relative error of at most 0.4%. `n_tasks`
    caps the number of input tasks; if it is within the merge fan-in, a single merge is enough.
    """

    def aggregate_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        acc = np.zeros(shape, np.float32)
        for texts in slices:
            accumulate(acc, texts)
        nonzero_blocks = {
            block_id: block
            for block_id, block in enumerate(_split_into_blocks(acc))
            if block.any()
        }
        return _serialize_blocks(nonzero_blocks, rounded)

    texts_df = docs_df.coalesce(n_tasks) if n_tasks else docs_df
    partials_df = map_texts(
        texts_df, text_col, _BLOCK_SCHEMA, aggregate_partition, slice_bytes
    )
    if n_tasks is None or n_tasks > _MERGE_FAN_IN:
        partials_df = partials_df.withColumn(
            "neighbours", floor(spark_partition_id() / _MERGE_FAN_IN)
        )
        partials_df = _merge_blocks(
            partials_df.repartition("block", "neighbours"), rounded
        )
    merged_df = _merge_blocks(partials_df.repartition("block"), rounded)
    total = np.zeros(shape, np.float32)
    blocks = _split_into_blocks(total)
    for block_id, payload in zip(*merged_df.toArrow().columns, strict=True):
        blocks[block_id.as_py()][:] = _decode_block(payload.as_buffer(), rounded)
    return total


def _split_into_blocks(array: np.ndarray) -> list[np.ndarray]:
    return np.split(
        array.reshape(-1), range(_VALUES_PER_BLOCK, array.size, _VALUES_PER_BLOCK)
    )


def _merge_blocks(blocks_df: DataFrame, rounded: bool) -> DataFrame:
    def sum_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in partition:
            for block_id, payload in zip(
                batch["block"].to_pylist(), batch["numbers"], strict=True
            ):
                values = _decode_block(payload.as_buffer(), rounded)
                sums[block_id] = np.add(sums.get(block_id, 0), values, dtype=np.float64)
        return _serialize_blocks(sums, rounded)

    return map_batches(blocks_df, _BLOCK_SCHEMA, sum_partition)


def _serialize_blocks(
    blocks: dict[int, np.ndarray], rounded: bool
) -> Iterator[Columns]:
    block_ids = list(blocks)
    for start in range(0, len(block_ids), _BLOCKS_PER_BATCH):
        batch_ids = block_ids[start : start + _BLOCKS_PER_BATCH]
        yield batch_ids, [
            _encode_block(blocks[block_id], rounded) for block_id in batch_ids
        ]


def _encode_block(values: np.ndarray, rounded: bool) -> bytes:
    bits = values.astype(np.float32, copy=False).view(np.uint32)
    return (((bits + 0x8000) >> 16).astype(np.uint16) if rounded else bits).tobytes()


def _decode_block(buffer: pa.Buffer, rounded: bool) -> np.ndarray:
    if rounded:
        return (np.frombuffer(buffer, np.uint16).astype(np.uint32) << 16).view(
            np.float32
        )
    return np.frombuffer(buffer, np.float32)
