"""Evaluation metrics on held-out text.

`test_trigrams` has one row per group and trigram, with its occurrence count in `times`, so even a
very frequent trigram is looked up only once per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

from wordcast.functions import smoothing
from wordcast.operators.counts import count_bigrams, total_count, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS, LAST_BIGRAM_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import (
    best_words,
    get_next_word_order,
    filter_positive_probabilities,
)
from wordcast.operators.ranking import with_preceding_sums
from wordcast.operators.stats import ALL_COUNT_COLUMNS, attach_total


def with_corpus_counts(df: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Add the six corpus count columns to each trigram in `df`, using 0 for unseen n-grams.

    The bigram and unigram aggregates are each joined twice, but Spark computes each only once.
    """
    bigrams = count_bigrams(trigrams)
    unigrams = count_unigrams(trigrams)
    df = skew_safe_join(df, trigrams.select(*TRIGRAM_KEYS, "n3"), TRIGRAM_KEYS, "left")
    for join_keys, count_col in ((LAST_BIGRAM_KEYS, "n2"), (CONTEXT_KEYS, "c2")):
        df = skew_safe_join(df, bigrams.toDF(*join_keys, count_col), join_keys, "left")
    for join_key, count_col in (("w3", "n1"), ("w2", "c1")):
        df = skew_safe_join(df, unigrams.toDF(join_key, count_col), [join_key], "left")
    return attach_total(df, total_count(trigrams)).fillna(0, list(ALL_COUNT_COLUMNS))


def _sum_occurrences(condition: Column) -> Column:
    return F.sum(when(condition, col("times")).otherwise(0))


def perplexity(
    test_trigrams: DataFrame, trigrams: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's perplexity. Out-of-vocabulary target words are counted but not scored."""
    score = when(col("n1") > 0, smoothing.probability(smoothing.divide_or_zero))
    is_scored = col("log_score").isNotNull()
    mean_log_score = try_divide(
        F.sum(col("times") * col("log_score")), _sum_occurrences(is_scored)
    )
    return (
        with_corpus_counts(test_trigrams, trigrams)
        .withColumn("log_score", log(score))
        .groupBy(*by)
        .agg(
            _sum_occurrences(is_scored).alias("n_scored"),
            _sum_occurrences(~is_scored).alias("n_unknown"),
            exp(-mean_log_score).alias("perplexity"),
        )
    )


def coverage(
    test_trigrams: DataFrame, trigrams: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count each group's test occurrences by the longest n-gram suffix found in the corpus."""
    joined = skew_safe_join(test_trigrams, trigrams, TRIGRAM_KEYS, "left")
    joined = skew_safe_join(
        joined,
        count_bigrams(trigrams).toDF(*LAST_BIGRAM_KEYS, "n2"),
        LAST_BIGRAM_KEYS,
        "left",
    )
    joined = skew_safe_join(
        joined, count_unigrams(trigrams).toDF("w3", "n1"), ["w3"], "left"
    )
    matched_order = coalesce(*(when(col(f"n{n}") > 0, n) for n in (3, 2, 1)), lit(0))
    order_by_column = {"n_trigram": 3, "n_bigram": 2, "n_unigram": 1, "n_unknown": 0}
    return joined.groupBy(*by).agg(
        F.sum("times").alias("n_tests"),
        *(
            _sum_occurrences(matched_order == n).alias(name)
            for name, n in order_by_column.items()
        ),
    )


def compute_accuracy(
    test_trigrams: DataFrame, model: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's top-1 and top-5 hits and its mean reciprocal rank with no rank cutoff."""
    ranked = with_preceding_sums(
        filter_positive_probabilities(model),
        CONTEXT_KEYS,
        get_next_word_order(),
        {"n_better": lit(1)},
    )
    ranks = ranked.select(*TRIGRAM_KEYS, (col("n_better") + 1).alias("rank"))
    contexts = ranked.select(*CONTEXT_KEYS).distinct().withColumn("answered", lit(True))
    joined = skew_safe_join(
        skew_safe_join(test_trigrams, contexts, CONTEXT_KEYS, "left"),
        ranks,
        TRIGRAM_KEYS,
        "left",
    )
    reciprocal_rank_sum = coalesce(F.sum(col("times") / col("rank")), lit(0.0))
    return joined.groupBy(*by).agg(
        F.sum("times").alias("n_tests"),
        _sum_occurrences(col("answered")).alias("n_answered"),
        _sum_occurrences(col("rank") == 1).alias("n_top1"),
        _sum_occurrences(col("rank") <= 5).alias("n_top5"),
        (reciprocal_rank_sum / F.sum("times")).alias("mrr"),
    )


def calibration(
    test_trigrams: DataFrame, model: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compare the top prediction's probability with its observed hit rate, in equal-width bins."""
    probability = col("probability")
    bin_index = least(floor(n_bins * probability), lit(n_bins - 1)).cast("int")
    n_tests = F.sum("times")
    n_hits = _sum_occurrences(col("w3") == col("best_word"))
    return (
        skew_safe_join(test_trigrams, best_words(model), CONTEXT_KEYS)
        .groupBy(bin_index.alias("bin"))
        .agg(
            n_tests.alias("n_tests"),
            n_hits.alias("n_hits"),
            (F.sum(col("times") * probability) / n_tests).alias("mean_probability"),
            (n_hits / n_tests).alias("hit_rate"),
        )
    )
