"""Data quality checks for the statistics and model files saved by a previous build."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    inline,
    least,
    struct,
    when,
)

from wordcast.operators.keys import TRIGRAM_KEYS


def find_stats_violations(stats: DataFrame) -> DataFrame:
    """Find trigrams in `load_both_sides` output that would be dropped or scored incorrectly."""
    n1, n2, n3, c0, c1, c2 = map(col, ("n1", "n2", "n3", "c0", "c1", "c2"))
    has_context = n3.isNotNull()
    has_target = col("target_n3").isNotNull()
    is_consistent = (
        (n3 > 0) & c2.between(n3, c1) & (c1 <= c0) & n2.between(n3, least(n1, c1))
    )
    checks = {
        "no_context": ~has_context,
        "no_target": ~has_target,
        "context_conflict": col("context_conflict"),
        "target_conflict": col("target_conflict"),
        "n3_differs": n3 != col("target_n3"),
        "impossible_counts": has_context & has_target & ~is_consistent,
    }
    return _explode_violations(stats, checks).select(*TRIGRAM_KEYS, "fault")


def find_model_violations(saved_rows: DataFrame) -> DataFrame:
    """Find saved model trigrams with duplicate rows or missing, invalid or conflicting values."""
    trigrams = saved_rows.groupBy(*TRIGRAM_KEYS).agg(
        count("*").alias("n_lines"),
        count("probability").alias("n_numbers"),
        F.min("probability").alias("lowest"),
        F.max("probability").alias("highest"),
    )
    checks = {
        "undefined": col("n_numbers") < col("n_lines"),
        "out_of_range": (col("lowest") <= 0) | (col("highest") > 1),
        "repeated": col("n_lines") > 1,
        "conflicting": col("lowest") != col("highest"),
    }
    return _explode_violations(trigrams, checks).select(
        *TRIGRAM_KEYS, "fault", "n_lines"
    )


def _explode_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    violations = array(
        *(when(is_violated, name) for name, is_violated in checks.items())
    )
    return df.withColumn("fault", explode(violations)).dropna(subset="fault")


def find_conflicting_counts(saved_stats: DataFrame) -> DataFrame:
    """Find unigrams and bigrams with conflicting counts in one run's `load_stats` output."""

    def build_count_struct(word_columns: list[str], count_column: str) -> Column:
        return struct(
            concat_ws(" ", *word_columns).alias("ngram"),
            col(count_column).alias("value"),
        )

    ngram_counts = when(
        col("side") == "context",
        array(build_count_struct(["w2"], "c1"), build_count_struct(["w1", "w2"], "c2")),
    ).otherwise(
        array(build_count_struct(["w3"], "n1"), build_count_struct(["w2", "w3"], "n2"))
    )
    return (
        saved_stats.select(inline(ngram_counts))
        .groupBy("ngram", "value")
        .agg(count("*").alias("times"))
        .groupBy("ngram")
        .agg(
            F.sum("times").alias("n_reports"),
            count("*").alias("n_values"),
            F.max(struct("times", "value")).alias("usual"),
        )
        .where(col("n_values") > 1)
        .select(
            "ngram",
            "n_reports",
            "n_values",
            col("usual.value").alias("usual_count"),
            (col("n_reports") - col("usual.times")).alias("n_deviating"),
        )
    )
