"""Expanding-window backtest: predict each decade from a model of all earlier decades.

Building each model separately would aggregate and join the early decades again for every later
one. Instead, each trigram, bigram and unigram has a row for every decade in which it occurs or is
looked up, and a running sum gives its count before that decade. Rows have a fixed width, and an
outlier year adds only the cost of its own records. Years have four digits, so no key has more than
1,000 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lead, lit, when

from wordcast.functions.periods import decade_of
from wordcast.operators.counts import explode_bigrams, explode_words, trigram_counts
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS, BIGRAM_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import best_words, with_probability
from wordcast.operators.stats import attach_counts
from wordcast.runtime.scratch import materialize


def decade_backtest(dated_records: DataFrame) -> DataFrame:
    """Sum trigram occurrences per decade: total, with a known context, and correctly predicted."""
    group_keys = ["decade"]
    trigrams = materialize(
        trigram_counts(
            dated_records.withColumn("decade", decade_of("pub_year")), group_keys
        )
    )
    predictions = best_words(
        with_probability(_prior_trigram_counts(trigrams)), group_keys
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n3")).otherwise(0))

    return (
        skew_safe_join(trigrams, predictions, [*group_keys, *CONTEXT_KEYS], "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("n3").alias("test_count"),
            sum_counts_if(col("best_word").isNotNull()).alias("answered_count"),
            sum_counts_if(col("best_word") == col("w3")).alias("hit_count"),
        )
    )


def _prior_trigram_counts(trigrams: DataFrame) -> DataFrame:
    """Return the trigrams and counts from earlier decades for each decade's test contexts."""
    test_contexts = trigrams.select(*CONTEXT_KEYS, "decade").distinct()
    trigram_window = Window.partitionBy(*TRIGRAM_KEYS).orderBy("decade")
    count_intervals = trigrams.select(
        *TRIGRAM_KEYS,
        F.sum("n3").over(trigram_window).alias("n3"),
        col("decade").alias("after"),
        lead("decade").over(trigram_window).alias("through"),
    )
    in_interval = expr("decade > after AND (through IS NULL OR decade <= through)")
    candidates = skew_safe_join(
        count_intervals, test_contexts, CONTEXT_KEYS, condition=in_interval
    )
    candidates = materialize(candidates.drop("after", "through"))

    bigrams = _counts_before_decade(
        trigrams, candidates, [explode_bigrams()], BIGRAM_KEYS
    )
    unigrams = _counts_before_decade(trigrams, candidates, [explode_words()], ["word"])
    totals = _counts_before_decade(trigrams, candidates, [], [])
    return attach_counts(
        candidates,
        bigrams.withColumnRenamed("n", "bigram_count"),
        unigrams.withColumnRenamed("n", "unigram_count"),
        broadcast(totals.select("decade", (len(TRIGRAM_KEYS) * col("n")).alias("c0"))),
        by=["decade"],
    )


def _counts_before_decade(
    trigrams: DataFrame,
    candidates: DataFrame,
    key_exprs: Sequence[Column],
    keys: Sequence[str],
) -> DataFrame:
    """Return as `n` the count over earlier decades for each candidate key from `key_exprs`."""
    observed = trigrams.select(*key_exprs, "decade", "n3", lit(False).alias("needed"))
    lookups = candidates.select(*key_exprs, "decade", lit(0), lit(True))
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("decade")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        observed.union(lookups)
        .groupBy(*keys, "decade")
        .agg(F.sum("n3").alias("n3"), F.max("needed").alias("needed"))
        .withColumn("n", F.sum("n3").over(prior_window))
        .where("needed")
        .select(*keys, "decade", "n")
    )
