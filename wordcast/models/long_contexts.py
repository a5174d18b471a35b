"""Relative-frequency models for n-grams beyond trigrams, counted from raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    count,
    explode,
    least,
    split,
    when,
)

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.sequences import explode_word_windows
from wordcast.operators.wordlist import WordList
from wordcast.runtime.scratch import materialize


def build_sequence_model(
    texts: DataFrame,
    text_col: str,
    stop_words: WordList,
    max_order: int = 5,
    min_count: int = 2,
) -> DataFrame:
    """Estimate each word's probability given histories of 1 to `max_order - 1` words.

    N-grams containing a stop word are excluded. Those seen fewer than `min_count` times are
    dropped from the output but still contribute to `history_count`.
    """
    token_cols = [f"t{i}" for i in range(max_order)]
    windows = stop_words.mark(
        explode_word_windows(texts.select(text_col), text_col, token_cols, padded=True),
        token_cols,
    )
    is_valid_token = [
        col(name).isNotNull() & ~col(f"{name}_listed") for name in token_cols
    ]
    histories = [
        when(least(*is_valid_token[-n:]), concat_ws(" ", *token_cols[-n:-1]))
        for n in range(2, max_order + 1)
    ]
    ngram_counts = materialize(
        windows.select(explode(array(*histories)).alias("history"), token_cols[-1])
        .dropna(subset="history")
        .groupBy("history", col(token_cols[-1]).alias("word"))
        .agg(count("*").alias("ngram_count"))
    )
    history_counts = ngram_counts.groupBy("history").agg(
        F.sum("ngram_count").alias("history_count")
    )
    frequent_ngrams = skew_safe_join(
        ngram_counts.where(col("ngram_count") >= min_count),
        history_counts.where(col("history_count") >= min_count),
        ["history"],
    )
    return frequent_ngrams.select(
        (array_size(split("history", " ")) + 1).alias("n"),
        *frequent_ngrams.columns,
        (col("ngram_count") / col("history_count")).alias("probability"),
    )
