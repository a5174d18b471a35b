"""Estimate count table cardinalities with HyperLogLog before running an expensive build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from wordcast.operators.keys import CONTEXT_KEYS, LAST_BIGRAM_KEYS, TRIGRAM_KEYS

_NGRAM_COLUMNS_BY_METRIC = {
    "approx_words": [("w1",), ("w2",), ("w3",)],
    "approx_pairs": [CONTEXT_KEYS, LAST_BIGRAM_KEYS],
    "approx_trigrams": [TRIGRAM_KEYS],
}


def estimate_distinct_ngrams(
    records: DataFrame, group_col: str, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct words, bigrams and trigrams per `group_col`, plus an `is_total` row.

    The total is the union of the per-group sketches, so the records are scanned only once. The
    default sketch size has a standard error of 0.8%.
    """
    sketches = [
        reduce(
            hll_union,
            (hll_sketch_agg(xxhash64(*cols), log2_registers) for cols in column_sets),
        ).alias(metric)
        for metric, column_sets in _NGRAM_COLUMNS_BY_METRIC.items()
    ]
    return (
        records.groupBy(group_col)
        .agg(count("*").alias("n_lines"), *sketches)
        .withColumn("is_total", explode(lit([False, True])))
        .groupBy("is_total", when(~col("is_total"), col(group_col)).alias(group_col))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(metric)).alias(metric)
                for metric in _NGRAM_COLUMNS_BY_METRIC
            ),
        )
    )
