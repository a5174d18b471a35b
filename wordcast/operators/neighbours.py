"""Adjacent-word co-occurrence counts, the input to word classes, vectors and similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from wordcast.operators.counts import count_bigrams

NEIGHBOUR_KEYS = ("on_left", "neighbour")


def count_neighbours(trigrams: DataFrame) -> DataFrame:
    """Return the co-occurrence count `n` per `word`, `neighbour` and neighbour side (`on_left`)."""

    def build_neighbour_struct(word_col: str, neighbour_col: str) -> Column:
        return struct(
            col(word_col).alias("word"),
            lit(neighbour_col == "left_word").alias("on_left"),
            col(neighbour_col).alias("neighbour"),
        )

    neighbours = array(
        build_neighbour_struct("right_word", "left_word"),
        build_neighbour_struct("left_word", "right_word"),
    )
    return count_bigrams(trigrams).select(
        inline(neighbours), col("bigram_count").alias("n")
    )
