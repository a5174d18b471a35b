"""I/O for model files (`w1 w2 w3<TAB>probability`). A null probability is written as `NaN`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    element_at,
    get,
    lit,
    monotonically_increasing_id,
)

from wordcast.functions.text import parse_finite_decimal, once, words
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.model import get_model_order
from wordcast.operators.ranking import with_index_by_block
from wordcast.sources.lines import Paths, read_lines, trigram_text, write_lines


def _format_model_line() -> Column:
    probability = coalesce(col("probability").cast("string"), lit("NaN"))
    return concat_ws("\t", trigram_text(), probability)


def write_model(model: DataFrame, path: str) -> None:
    """Write a model to a new directory without sorting it."""
    write_lines(model, _format_model_line(), path)


def write_sorted_model(model: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a model sorted by context, then descending probability, across files in name order."""
    write_lines(model, _format_model_line(), path, get_model_order(), single_file)


def sort_model_files(
    spark: SparkSession,
    paths: Paths,
    output_path: str,
    single_file: bool = False,
    collation: str | None = None,
) -> None:
    """Write a copy of the model files, sorted by code point or by the given `collation`.

    The input may contain any number of duplicate lines. Using the read position as the last sort
    key spreads duplicates across tasks to avoid skew. This is safe on retry, because a retried
    task reads the same lines at the same positions.
    """
    model = read_model(spark, paths).withColumn("place", monotonically_increasing_id())
    write_lines(
        model,
        _format_model_line(),
        output_path,
        [*get_model_order(collation), "place"],
        single_file,
    )


def parse_model_lines(lines: DataFrame) -> DataFrame:
    """Parse `line` into a trigram (the first three tokens) and `probability` (the last token).

    Lines with fewer than four tokens are dropped. The probability is null unless the last token
    is a finite number.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    return (
        lines.withColumn("_words", once(words("line")))
        .where(array_size("_words") > len(TRIGRAM_KEYS))
        .select(
            *passthrough_cols,
            *(
                get("_words", index).alias(name)
                for index, name in enumerate(TRIGRAM_KEYS)
            ),
            once(parse_finite_decimal(element_at("_words", -1))).alias("probability"),
        )
    )


def read_model(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read model files, preserving duplicate lines."""
    return parse_model_lines(read_lines(spark, paths))


def read_model_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Read model files and add `pos`, the 0-based row index across the files in name order."""
    lines = spark.read.text(path).select(
        col("value").alias("line"), "_metadata.file_name", "_metadata.file_block_start"
    )
    return with_index_by_block(
        parse_model_lines(lines), ["file_name", "file_block_start"], "pos"
    )
