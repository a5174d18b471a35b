"""Read and write UTF-8 text files as a single `line` column, without quoting or escaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when

Paths = str | Sequence[str]

# Spark pads part file numbers to five digits, so filename order breaks above this many files.
MAX_ORDERED_FILES = 100_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def as_list(paths: Paths) -> list[str]:
    """Normalize a path or sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text from files, directories or glob patterns, decompressing files as needed."""
    return spark.read.text(as_list(paths)).select(col("value").alias("line"))


def trigram_text() -> Column:
    """Concatenate `w1`, `w2` and `w3` into the space-separated first field of a line.

    Readers strip a byte order mark (U+FEFF) at the start of a file, so a `w1` that starts with
    one is prefixed with a space.
    """
    first_word = col("w1")
    bom_padded = when(
        first_word.startswith("\N{BYTE ORDER MARK}"), concat(lit(" "), first_word)
    )
    return concat_ws(" ", bom_padded.otherwise(first_word), "w2", "w3")


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Write one `line` per row to a new directory.

    With `order_by`, the part files are sorted in parallel and globally ordered by filename.
    `single_file` writes from a single task, so it is only suitable for small outputs.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = (
            df.sortWithinPartitions(*order_by)
            if single_file
            else _range_partition_and_sort(df, order_by)
        )
    # Write one file per task: the per-task file counter is padded to only three digits.
    options = {"maxRecordsPerFile": 0} if order_by or single_file else {}
    df.select(line).write.mode("errorifexists").options(**options).text(path)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    partition_counts = (df.sparkSession.conf.get(key) for key in _PARTITION_SETTINGS)
    if all(int(value or 0) <= MAX_ORDERED_FILES for value in partition_counts):
        return df.orderBy(*order_by)
    return df.repartitionByRange(MAX_ORDERED_FILES, *order_by).sortWithinPartitions(
        *order_by
    )
