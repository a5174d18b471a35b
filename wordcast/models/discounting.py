"""Normalized models using absolute discounting (Chen and Goodman, 1998). Counts must be positive.

A fixed discount is subtracted from each n-gram count, and the probability mass this frees for each
history is redistributed according to the next lower-order model.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, log10

from wordcast.operators.counts import count_bigrams, total_count, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS, LAST_BIGRAM_KEYS, TRIGRAM_KEYS
from wordcast.runtime.scratch import materialize

DISCOUNT = 0.75


def score_kneser_ney(trigrams: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Score trigrams with interpolated Kneser-Ney, using continuation counts for lower orders."""
    bigrams = materialize(
        trigrams.groupBy(*LAST_BIGRAM_KEYS).agg(count("*").alias("n"))
    )
    n_bigrams = bigrams.agg(count("*")).scalar()
    unigram_model = (
        bigrams.groupBy("w3")
        .count()
        .select("w3", (col("count") / n_bigrams).alias("p"))
    )
    bigram_model = _interpolate(bigrams, LAST_BIGRAM_KEYS, unigram_model, discount)
    model = _interpolate(
        trigrams.withColumnRenamed("n3", "n"), TRIGRAM_KEYS, bigram_model, discount
    )
    return model.withColumnRenamed("p", "probability")


def build_backoff_entries(trigrams: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Return every unigram, bigram and trigram with its log10 probability and backoff weight."""
    trigram_counts = trigrams.withColumnRenamed("n3", "n")
    bigram_counts = materialize(count_bigrams(trigrams).toDF(*LAST_BIGRAM_KEYS, "n"))
    unigram_probability = col("unigram_count") / total_count(trigrams).scalar()
    unigram_model = materialize(
        count_unigrams(trigrams).select("word", unigram_probability).toDF("w3", "p")
    )
    bigram_model = materialize(
        _interpolate(bigram_counts, LAST_BIGRAM_KEYS, unigram_model, discount)
    )
    trigram_model = _interpolate(trigram_counts, TRIGRAM_KEYS, bigram_model, discount)

    def build_entries(model: DataFrame, ngram_keys: Sequence[str]) -> DataFrame:
        order = lit(len(ngram_keys)).alias("n")
        return model.select(
            order, _concat_ngram(ngram_keys), log10("p").alias("log10_prob")
        )

    def compute_backoffs(counts: DataFrame, history_keys: Sequence[str]) -> DataFrame:
        history_stats = _compute_history_stats(counts, history_keys, discount)
        return history_stats.select(
            _concat_ngram(history_keys), log10("freed").alias("log10_backoff")
        )

    entries_by_order = [
        build_entries(unigram_model, ["w3"]).join(
            compute_backoffs(bigram_counts, ["w2"]), "ngram", "left"
        ),
        build_entries(bigram_model, LAST_BIGRAM_KEYS).join(
            compute_backoffs(trigram_counts, CONTEXT_KEYS), "ngram", "left"
        ),
        build_entries(trigram_model, TRIGRAM_KEYS).withColumn(
            "log10_backoff", lit(None).cast("double")
        ),
    ]
    return reduce(DataFrame.unionByName, entries_by_order).select(
        "n", "ngram", "log10_prob", "log10_backoff"
    )


def _concat_ngram(ngram_keys: Sequence[str]) -> Column:
    return concat_ws(" ", *ngram_keys).alias("ngram")


def _compute_history_stats(
    counts: DataFrame, history_keys: Sequence[str], discount: float
) -> DataFrame:
    """Return each history's `total` count and the probability mass `freed` by discounting."""
    return counts.groupBy(*history_keys).agg(
        F.sum("n").alias("total"), (discount * count("*") / F.sum("n")).alias("freed")
    )


def _interpolate(
    counts: DataFrame,
    ngram_keys: Sequence[str],
    lower_order_model: DataFrame,
    discount: float,
) -> DataFrame:
    """Interpolate discounted counts with the lower-order model, returning `ngram_keys` and `p`.

    `lower_order_model` is keyed by the same n-grams without their first word.
    """
    with_history = skew_safe_join(
        counts,
        _compute_history_stats(counts, ngram_keys[:-1], discount),
        ngram_keys[:-1],
    )
    probability = (col("n") - discount) / col("total") + col("freed") * col("p")
    return skew_safe_join(with_history, lower_order_model, ngram_keys[1:]).select(
        *ngram_keys, probability.alias("p")
    )
