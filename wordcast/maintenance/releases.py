"""Compare or blend a freshly built model with a saved one. Both have one row per trigram."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.runtime.scratch import materialize


def _join_model_versions(fresh: DataFrame, saved: DataFrame) -> DataFrame:
    origin = (
        when(col("saved").isNull(), "fresh")
        .when(col("fresh").isNull(), "saved")
        .otherwise("both")
    )
    return (
        fresh.select(*TRIGRAM_KEYS, col("probability").alias("fresh"))
        .join(
            saved.select(*TRIGRAM_KEYS, col("probability").alias("saved")),
            list(TRIGRAM_KEYS),
            "full",
        )
        .withColumn("origin", origin)
        .fillna({"fresh": 0.0, "saved": 0.0})
    )


def compare_contexts(fresh: DataFrame, saved: DataFrame) -> DataFrame:
    """Return each context's added, removed and shared word counts and L1 probability distance."""
    origin = col("origin")
    return (
        _join_model_versions(fresh, saved)
        .groupBy(*CONTEXT_KEYS)
        .agg(
            count_if(origin == "fresh").alias("n_added"),
            count_if(origin == "saved").alias("n_removed"),
            count_if(origin == "both").alias("n_shared"),
            F.sum(F.abs(col("fresh") - col("saved"))).alias("moved_mass"),
        )
    )


def blend(fresh: DataFrame, saved: DataFrame, saved_weight: float) -> DataFrame:
    """Linearly interpolate contexts present in both models, leaving other contexts unchanged."""
    joined = materialize(_join_model_versions(fresh, saved))
    is_shared = bool_or(col("origin") != "saved") & bool_or(col("origin") != "fresh")
    contexts = joined.groupBy(*CONTEXT_KEYS).agg(is_shared.alias("shared"))
    interpolated = (1 - saved_weight) * col("fresh") + saved_weight * col("saved")
    probability = when(col("shared"), interpolated).otherwise(
        col("fresh") + col("saved")
    )
    return skew_safe_join(joined, contexts, CONTEXT_KEYS).select(
        *TRIGRAM_KEYS, probability.alias("probability"), "origin"
    )
