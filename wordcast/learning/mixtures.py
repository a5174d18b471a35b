"""Fit mixture weights by expectation maximisation."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from wordcast.evaluation.held_out import with_corpus_counts
from wordcast.functions.smoothing import divide_or_zero
from wordcast.operators.joins import held_in_place, skew_safe_join
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.model import filter_positive_probabilities
from wordcast.runtime.scratch import materialize, release

_ESTIMATE_COUNT_COLUMNS = {"e1": ("n1", "c0"), "e2": ("n2", "c1"), "e3": ("n3", "c2")}
_TRACE_SCHEMA = pa.schema(
    [("round_no", pa.int32())]
    + [(name, pa.float64()) for name in ("weight1", "weight2", "weight3", "perplexity")]
)


def fit_interpolation_trace(
    tests: DataFrame, trigrams: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit the word, pair and trigram weights to held-out trigrams that end in a known word.

    Returns the weights and their perplexity at the start and after each iteration. The three
    estimates are looked up once; an iteration is then one scan that yields five numbers.
    """
    estimates = materialize(
        with_corpus_counts(tests, trigrams)
        .where(col("n1") > 0)
        .select(
            "times",
            *(
                divide_or_zero(*pair).alias(name)
                for name, pair in _ESTIMATE_COUNT_COLUMNS.items()
            ),
        )
    )
    times = col("times")
    weights, trace = [1 / len(_ESTIMATE_COUNT_COLUMNS)] * len(
        _ESTIMATE_COUNT_COLUMNS
    ), []
    for iteration in range(iterations + 1):
        terms = [
            weight * col(name)
            for weight, name in zip(weights, _ESTIMATE_COUNT_COLUMNS, strict=True)
        ]
        mixture = sum(terms[1:], terms[0])
        n_tests, log_likelihood, *shares = estimates.agg(
            F.sum(times),
            F.sum(times * log(mixture)),
            *(F.sum(times * term / mixture) for term in terms),
        ).first()
        if not n_tests:
            break
        values = (iteration, *weights, math.exp(-log_likelihood / n_tests))
        trace.append(dict(zip(_TRACE_SCHEMA.names, values, strict=True)))
        weights = [share / n_tests for share in shares]
    return tests.sparkSession.createDataFrame(
        pa.Table.from_pylist(trace, _TRACE_SCHEMA)
    )


def fit_mixture_weights(
    observed: DataFrame, models: DataFrame, component: str, iterations: int = 15
) -> DataFrame:
    """Find the `weight` of each model in the mix that best predicts the `observed` trigrams.

    `observed` holds distinct trigrams with their number of `times`, so a trigram's window has
    one row per model. `component` names the column that tells the models apart; those that
    cover no observation get no row. The weights stay a table throughout.
    """
    likelihoods = materialize(
        skew_safe_join(filter_positive_probabilities(models), observed, TRIGRAM_KEYS)
    )
    # Shares depend only on the ratios of the weights, so these are normalised once, at the end.
    weights = materialize(
        likelihoods.groupBy(component).agg(
            F.sum("times").alias("n_covered"), lit(1.0).alias("weight")
        )
    )
    claim = col("weight") * col("probability")
    share = col("times") * claim / F.sum(claim).over(Window.partitionBy(*TRIGRAM_KEYS))
    with held_in_place(likelihoods, TRIGRAM_KEYS) as by_trigram:
        for _ in range(iterations):
            # Every row has a weight; the outer join just keeps the cached side from being moved.
            earlier, weights = weights, materialize(
                skew_safe_join(by_trigram, weights, [component], "left")
                .withColumn("share", share)
                .groupBy(component)
                .agg(F.sum("times").alias("n_covered"), F.sum("share").alias("weight"))
            )
            release(earlier)
    release(likelihoods)
    return weights.withColumn(
        "weight", col("weight") / weights.agg(F.sum("weight")).scalar()
    )
