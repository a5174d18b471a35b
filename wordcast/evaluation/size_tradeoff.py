"""Evaluate every minimum-count pruning threshold without building the pruned models.

Each trigram, context or hit counts towards one contiguous range of thresholds. It is recorded as
deltas at the range boundaries, and running sums in descending count order give the metrics for
all thresholds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, stack

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import get_next_word_order
from wordcast.operators.ranking import (
    with_preceding_minima,
    with_preceding_sums,
    top_one,
)
from wordcast.runtime.scratch import materialize

_METRIC_COLUMNS = ("n_trigrams", "n_contexts", "n_answered", "n_hits")


def evaluate_pruning_thresholds(
    model: DataFrame, test_trigrams: DataFrame
) -> DataFrame:
    """Return the pruned model's metrics for each distinct trigram count used as `min_count`.

    `model` holds the rows eligible for deployment, with `n3` and `probability`. `test_trigrams`
    holds each held-out trigram with its occurrence count in `times`. Both are scanned several
    times, so materialize them first.
    """
    trigram_deltas = model.select("n3", lit(1).alias("n_trigrams"))
    deltas = materialize(
        trigram_deltas.unionByName(
            _context_deltas(model, test_trigrams), allowMissingColumns=True
        )
        .unionByName(_hit_deltas(model, test_trigrams), allowMissingColumns=True)
        .groupBy("n3")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        .fillna(0)
    )
    preceding_sum_cols = {f"{name}_above": col(name) for name in _METRIC_COLUMNS}
    running_totals = {
        name: col(name) + col(f"{name}_above") for name in _METRIC_COLUMNS
    }
    n_tests = coalesce(test_trigrams.agg(F.sum("times")).scalar(), lit(0))
    return (
        with_preceding_sums(deltas, [], [desc("n3")], preceding_sum_cols)
        .withColumns({**running_totals, "min_count": col("n3"), "n_tests": n_tests})
        .select(
            "min_count", "n_trigrams", "n_contexts", "n_tests", "n_answered", "n_hits"
        )
    )


def _context_deltas(model: DataFrame, test_trigrams: DataFrame) -> DataFrame:
    """Return `n_contexts` and `n_answered` deltas at each context's highest trigram count.

    A context yields predictions until its most frequent trigram is pruned.
    """
    contexts = model.groupBy(*CONTEXT_KEYS).agg(F.max("n3").alias("n3"))
    test_counts = test_trigrams.groupBy(*CONTEXT_KEYS).agg(
        F.sum("times").alias("n_answered")
    )
    return contexts.join(test_counts, list(CONTEXT_KEYS), "left").select(
        "n3", lit(1).alias("n_contexts"), "n_answered"
    )


def _hit_deltas(model: DataFrame, test_trigrams: DataFrame) -> DataFrame:
    """Return `n_hits` deltas at the thresholds where a context's top prediction changes.

    A word is the top prediction for thresholds from its own count down to, but excluding, the
    highest count of any higher-ranked word.
    """
    tested_model = skew_safe_join(
        model, test_trigrams.select(*CONTEXT_KEYS).distinct(), CONTEXT_KEYS, "left_semi"
    )
    candidates = materialize(
        top_one(tested_model, [*CONTEXT_KEYS, "n3"], get_next_word_order())
    )
    top_predictions = (
        with_preceding_minima(
            candidates, CONTEXT_KEYS, get_next_word_order(), {"negated": -col("n3")}
        )
        .withColumn("rival_count", -col("negated"))
        .where("rival_count IS NULL OR rival_count < n3")
    )
    boundary_deltas = stack(lit(2), "n3", "times", "rival_count", -col("times"))
    return (
        top_predictions.join(test_trigrams, list(TRIGRAM_KEYS))
        .select(boundary_deltas.alias("n3", "n_hits"))
        .dropna()
    )
