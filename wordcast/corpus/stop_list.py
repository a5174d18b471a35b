"""Statistics for deciding which words to add to or remove from the stop list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    asc,
    col,
    count,
    count_if,
    explode,
    when,
)

from wordcast.operators.counts import count_unigrams
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.neighbours import count_neighbours
from wordcast.operators.ranking import top_k
from wordcast.operators.wordlist import WordList


def count_removals_by_stop_word(records: DataFrame, stop_words: WordList) -> DataFrame:
    """Count the lines and matches that each stop word removes, in total and as the sole cause."""
    matched_words = array(
        *(when(col(f"{name}_listed"), col(name)) for name in TRIGRAM_KEYS)
    )
    is_sole_match = array_size("found") == 1
    removal_counts = (
        stop_words.mark(records, TRIGRAM_KEYS)
        .where(col("w1_listed") | col("w2_listed") | col("w3_listed"))
        .withColumn("found", array_distinct(array_compact(matched_words)))
        .withColumn("word", explode("found"))
        .groupBy("word")
        .agg(
            count("*").alias("n_lines"),
            F.sum("match_count").alias("match_total"),
            count_if(is_sole_match).alias("n_sole_lines"),
            F.sum(when(is_sole_match, col("match_count"))).alias("sole_match_total"),
        )
    )
    return stop_words.words.join(removal_counts, "word", "left").fillna(0)


def rank_words_by_degree(trigrams: DataFrame, k: int) -> DataFrame:
    """Return the top `k` words ranked by their number of distinct left and right neighbours."""
    degrees = (
        count_neighbours(trigrams)
        .groupBy("word")
        .agg(
            count_if("on_left").alias("n_left"),
            count_if(~col("on_left")).alias("n_right"),
        )
    )
    order = [(col("n_left") + col("n_right")).desc(), asc("word")]
    top_words = degrees.join(count_unigrams(trigrams), "word").orderBy(*order).limit(k)
    return top_k(top_words, [], order, k).select("rank_no", *top_words.columns)
