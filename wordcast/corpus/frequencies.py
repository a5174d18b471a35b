"""N-gram frequency statistics that guide smoothing, pruning thresholds and phrase suggestions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, log2

from wordcast.operators.counts import count_bigrams, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import BIGRAM_KEYS
from wordcast.runtime.scratch import materialize


def counts_of_counts(trigrams_df: DataFrame) -> DataFrame:
    """Return the number of n-grams per order and count `r`, with Good-Turing adjusted counts."""
    counts_by_order = [
        count_unigrams(trigrams_df).select(lit(1), "unigram_count"),
        count_bigrams(trigrams_df).select(lit(2), "bigram_count"),
        trigrams_df.select(lit(3), "n3"),
    ]
    ngrams_df = reduce(DataFrame.union, counts_by_order).toDF("n", "r")
    histogram_df = materialize(
        ngrams_df.groupBy("n", "r").agg(count("*").alias("n_types"))
    )
    mass = col("r").cast("double") * col("n_types")
    next_mass_df = histogram_df.select(
        "n", (col("r") - 1).alias("r"), mass.alias("next_mass")
    )
    totals_df = histogram_df.groupBy("n").agg(F.sum(mass).alias("total_mass"))
    return (
        histogram_df.join(next_mass_df, ["n", "r"], "left")
        .join(
            broadcast(totals_df), "n"
        )  # Safe to broadcast: one row per n-gram order (1-3)
        .select(
            "n",
            "r",
            "n_types",
            (col("next_mass") / col("n_types")).alias("adjusted_count"),
            (mass / col("total_mass")).alias("mass_share"),
        )
    )


def collocations(trigrams_df: DataFrame, min_count: int) -> DataFrame:
    """Score frequent bigrams by pointwise mutual information and the Dice coefficient."""
    bigrams_df = materialize(count_bigrams(trigrams_df))
    count_sum = F.sum("bigram_count").cast("double")
    frequent_df = bigrams_df.where(col("bigram_count") >= min_count)
    for word_col, marginal_col in zip(
        BIGRAM_KEYS, ("as_left", "as_right"), strict=True
    ):
        frequent_df = skew_safe_join(
            frequent_df,
            bigrams_df.groupBy(word_col).agg(count_sum.alias(marginal_col)),
            [word_col],
        )
    joint_count = col("bigram_count")
    left_count = col("as_left")
    right_count = col("as_right")
    return frequent_df.select(
        *BIGRAM_KEYS,
        "bigram_count",
        log2(
            joint_count
            * bigrams_df.agg(count_sum).scalar()
            / (left_count * right_count)
        ).alias("pmi"),
        (2.0 * joint_count / (left_count + right_count)).alias("dice"),
    )
