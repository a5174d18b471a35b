"""Group rows of words and `n3` counts by shuffling them as compressed blocks.

Nearly every trigram in raw text is unique, so map-side aggregation saves little, and a shuffled
row takes several times the space of its words. Instead, each map task serializes its rows for a
bucket as one Parquet block. Spark shuffles the blocks, and each bucket is processed in one call.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from wordcast.runtime.shipping import ship_package

ROWS_PER_BUCKET = 600_000
_BUCKETS_PER_TASK = 8
_BYTES_PER_CHUNK = 32 * 2**20
_MAX_BUCKETS = 8192


def should_pack(n_rows: int) -> bool:
    """Return whether packing saves space. With too many buckets, each block holds only a few rows."""
    return n_rows <= _MAX_BUCKETS * ROWS_PER_BUCKET


def summed(rows: pa.Table) -> pa.Table:
    """Sum `n3`, grouping by all other columns."""
    keys = [name for name in rows.column_names if name != "n3"]
    sums = rows.group_by(keys, use_threads=False).aggregate([("n3", "sum")])
    return sums.append_column("n3", sums["n3_sum"]).select(rows.column_names)


def per_bucket(
    rows: DataFrame,
    key: list[Column],
    n_rows: int,
    work: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Hash-partition `rows` into buckets by `key` and apply `work` to each bucket.

    `work` receives rows partially aggregated by `summed` and must preserve the schema. `n_rows`
    is an estimate used only to size the buckets.
    """
    spark = rows.sparkSession
    ship_package(spark)
    parallelism = spark.sparkContext.defaultParallelism
    n_buckets = max(n_rows // ROWS_PER_BUCKET + 1, 4 * parallelism)

    def process_bucket(blocks: pa.Table) -> pa.Table:
        readers = (
            pq.ParquetFile(pa.BufferReader(block.as_buffer()))
            for block in blocks["block"]
        )
        return work(
            pa.concat_tables(
                r.read(use_threads=False) for r in readers
            ).combine_chunks()
        )

    return (
        rows.withColumn("_route", shiftrightunsigned(xxhash64(*key), 32))
        .mapInArrow(
            lambda batches: _pack_batches(batches, n_buckets),
            "bucket bigint, block binary",
        )
        .repartition(max(n_buckets // _BUCKETS_PER_TASK, 2 * parallelism), "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, rows.schema.toNullable())
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split each chunk into one block per bucket, sorted by key hash to improve compression."""
    for chunk in _iter_chunks(batches):
        chunk = summed(chunk).combine_chunks()
        chunk = chunk.take(np.argsort(chunk["_route"].to_numpy()))
        bucket_ids = chunk["_route"].to_numpy() * n_buckets >> 32
        buckets, offsets, sizes = np.unique(
            bucket_ids, return_index=True, return_counts=True
        )
        chunk = chunk.drop_columns("_route")
        blocks = [
            _serialize_block(chunk.slice(*span))
            for span in zip(offsets, sizes, strict=True)
        ]
        yield pa.record_batch(
            [buckets, pa.array(blocks, pa.binary())], ["bucket", "block"]
        )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_block(rows: pa.Table) -> bytes:
    encodings = {pa.string(): "DELTA_BYTE_ARRAY", pa.int64(): "DELTA_BINARY_PACKED"}
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding={
            field.name: encodings.get(field.type, "PLAIN") for field in rows.schema
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
