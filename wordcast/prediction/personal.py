"""Point-in-time correct suggestions from a user's own typing history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS
from wordcast.operators.ranking import with_preceding_minima, with_preceding_sums

_USER_CONTEXT_KEYS = ("user_id", "w2")
_USER_CONTEXT_TIME_KEYS = (*_USER_CONTEXT_KEYS, "typed_at")


def suggest_from_user_history(requests: DataFrame, best_words: DataFrame) -> DataFrame:
    """Suggest the user's most frequent choice after the same word, or else the model's top word.

    `requests` must be a materialized table with one row per request. Counts never decrease, so
    the most frequent word at any timestamp is the one with the highest earlier running count.
    This needs only two running aggregates and avoids joining each request to its full history.
    """
    choice_counts = (
        requests.dropna(subset="chosen_word")
        .groupBy(*_USER_CONTEXT_TIME_KEYS, "chosen_word")
        .agg(count("*").alias("now"))
    )
    running_counts = with_preceding_sums(
        choice_counts,
        [*_USER_CONTEXT_KEYS, "chosen_word"],
        ["typed_at"],
        {"before": col("now")},
    )
    # Negate the count so that min() picks the highest count, breaking ties by the lowest word.
    sort_key = struct((-col("before") - col("now")).alias("minus_times"), "chosen_word")
    best_per_timestamp = (
        running_counts.select(*_USER_CONTEXT_TIME_KEYS, sort_key.alias("standing"))
        .unionByName(
            requests.select(*_USER_CONTEXT_TIME_KEYS), allowMissingColumns=True
        )
        .groupBy(*_USER_CONTEXT_TIME_KEYS)
        .agg(F.min("standing").alias("standing"))
    )
    top_choices = with_preceding_minima(
        best_per_timestamp,
        _USER_CONTEXT_KEYS,
        ["typed_at"],
        {"favourite": col("standing")},
    )

    enriched = skew_safe_join(
        skew_safe_join(requests, top_choices, _USER_CONTEXT_TIME_KEYS),
        best_words,
        CONTEXT_KEYS,
        "left",
    )
    origin = (
        when(col("favourite").isNotNull(), "user")
        .when(col("best_word").isNotNull(), "corpus")
        .otherwise("none")
    )
    return enriched.select(
        "request_id",
        coalesce("favourite.chosen_word", "best_word").alias("word"),
        origin.alias("origin"),
        coalesce(-col("favourite.minus_times"), lit(0)).alias("times_chosen"),
    )
