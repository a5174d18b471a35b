"""Extract word sequences from free text and typing requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrays_zip,
    col,
    concat,
    lit,
    posexplode,
    try_element_at,
)

from wordcast.functions.text import once, words
from wordcast.operators.keys import CONTEXT_KEYS


def explode_word_windows(
    df: DataFrame, text_column: str, word_columns: Sequence[str], padded: bool = False
) -> DataFrame:
    """Explode `text_column` into one row per sliding window of words, stored in `word_columns`.

    `word_no` is the 0-based position of the window's last word. With `padded`, the text is
    left-padded with nulls so that every word ends a window.
    """
    context_size = len(word_columns) - 1
    tokens = words(text_column)
    if padded:
        tokens = concat(array_repeat(lit(None).cast("string"), context_size), tokens)
    n_windows = array_size("_words") - context_size
    slices = (
        F.slice("_words", 1 + i, n_windows).alias(name)
        for i, name in enumerate(word_columns)
    )
    other_columns = [name for name in df.columns if name != text_column]
    return (
        _repartition_small_input(df)
        .withColumn("_words", once(tokens))
        .where(n_windows > 0)
        .select(
            *other_columns, posexplode(arrays_zip(*slices)).alias("_start", "_window")
        )
        .select(
            *other_columns,
            (col("_start") + (0 if padded else context_size)).alias("word_no"),
            "_window.*",
        )
    )


def _repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before exploding it into words."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() < 2 * parallelism
    ):
        return df.repartition(parallelism)
    return df


def with_context(requests: DataFrame) -> DataFrame:
    """Replace `left_text` with its last two words, `w1` and `w2`. Missing words are null."""
    context_columns = {
        "w1": try_element_at("_words", lit(-2)),
        "w2": try_element_at("_words", lit(-1)),
    }
    return (
        requests.withColumn("_words", once(words("left_text")))
        .withColumns(context_columns)
        .drop("_words", "left_text")
    )


def deduplicate_requests(typing_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request with `request_id` and `columns`, which may include `w1` and `w2`.

    Redelivered rows are exact duplicates, so deduplication can run after the long text columns
    have been pruned.
    """
    needs_context = any(name in CONTEXT_KEYS for name in columns)
    requests = with_context(typing_log) if needs_context else typing_log
    return requests.select("request_id", *columns).distinct()
