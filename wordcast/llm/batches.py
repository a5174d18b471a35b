"""Apply vectorised Arrow and NumPy functions to a text column, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordcast.runtime.shipping import ship_package

SLICE_BYTES = 1 << 19

Columns = Sequence[pa.Array | np.ndarray | list]


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about `slice_bytes`. Nulls become empty strings, and no text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    downcast_types = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}
    for start, end in pairwise(bounds):
        yield texts[start:end].cast(
            downcast_types.get(texts.type, texts.type)
        ).fill_null("")


def with_text_columns(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[pa.Array], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each slice of texts.

    Only the text column is sent to the Python workers. All rows and columns are preserved, except
    that a new column replaces an existing one of the same name.
    """
    spark_schema, arrow_schema = _prepare_output_schemas(df, schema)

    @arrow_udf(spark_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            texts for batch in batches for texts in iter_text_slices(batch, slice_bytes)
        )
        return map(
            pa.RecordBatch.to_struct_array,
            _iter_output_batches(map(compute, slices), arrow_schema),
        )

    # Marked as non-deterministic only so that a downstream filter does not re-evaluate the UDF.
    result = compute_udf.asNondeterministic()(text_col)
    struct_col = unique_column_name()
    new_columns = {name: col(struct_col)[name] for name in spark_schema.names}
    return df.withColumn(struct_col, result).withColumns(new_columns).drop(struct_col)


def filter_by_text(
    df: DataFrame, text_col: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows, unchanged, whose text satisfies the vectorised `predicate`."""
    mask_col = unique_column_name()
    flagged = with_text_columns(
        df, text_col, f"{mask_col} boolean", lambda texts: [predicate(texts)]
    )
    return flagged.where(mask_col).drop(mask_col)


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches and return the resulting rows."""
    spark_schema, arrow_schema = _prepare_output_schemas(df, schema)
    return df.mapInArrow(
        lambda batches: _iter_output_batches(compute(batches), arrow_schema),
        spark_schema,
    )


def map_texts(
    df: DataFrame,
    text_col: str,
    schema: str,
    compute: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to each partition's text slices and return the resulting rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return compute(
            texts
            for batch in batches
            for texts in iter_text_slices(batch[0], slice_bytes)
        )

    return map_batches(df.select(text_col), schema, process_partition)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    compute: Callable[[pa.Table], Columns],
) -> DataFrame:
    """Apply `compute` to each group and return the resulting rows. Callers must bound group size."""
    spark_schema, arrow_schema = _prepare_output_schemas(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Return the lists `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def row_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text, to distinguish different texts with a duplicate or null id."""
    text = col(text_col).cast("string")
    return xxhash64(id_col, text, text.isNull())


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `id, row_key, text`, to avoid name collisions with columns added downstream."""
    return docs.select(
        col(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_key"),
        col(text_col).cast("string").alias("text"),
    )


def unique_column_name() -> str:
    """Return a random column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def release_unused_memory() -> None:
    """Return unused memory held by the Arrow and system allocators to the OS."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_output_schemas(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _iter_output_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a task's output batches, then release unused memory to the OS.

    Spark reuses Python workers across tasks. Their allocators release nothing while idle, so each
    worker's peak memory usage would otherwise keep counting against the executor's limit.
    """
    yield from (_to_record_batch(columns, arrow_schema) for columns in results)
    release_unused_memory()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
