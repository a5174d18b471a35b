"""Replay the typing log against a model. `requests` must have one row per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    when,
    xxhash64,
)

from wordcast.functions.periods import utc_date
from wordcast.operators.counts import explode_words
from wordcast.operators.joins import skew_safe_join, disable_broadcast
from wordcast.operators.keys import CONTEXT_KEYS
from wordcast.operators.model import best_words
from wordcast.operators.wordlist import WordList
from wordcast.prediction.completion import complete_with_backoff
from wordcast.runtime.scratch import materialize


def count_keystrokes_per_word(
    requests: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Count the keystrokes needed before each `chosen_word` appears in the top `k` suggestions.

    Both inputs must be materialized. Each distinct context and word is evaluated once, up to the
    prefix length at which the word is guaranteed to appear. Words that can never be suggested
    are skipped.
    """
    entry_keys = [*CONTEXT_KEYS, "chosen_word"]
    word_length = length("chosen_word")
    upper_bounds = disable_broadcast(_keystroke_upper_bounds(candidates, k))
    suggestible = materialize(
        skew_safe_join(
            requests.select(*entry_keys).distinct(),
            upper_bounds,
            {"chosen_word": "word"},
        )
    )
    prefix_queries = (
        suggestible.where(col("most_keys") > 0)
        .select(
            *entry_keys, explode(sequence(lit(0), col("most_keys") - 1)).alias("keys")
        )
        .withColumn("typed_prefix", left("chosen_word", "keys"))
    )
    min_keystrokes = (
        complete_with_backoff(prefix_queries, [*entry_keys, "keys"], candidates, k)
        .where(col("word") == col("chosen_word"))
        .select(*entry_keys, "keys")
        .union(suggestible.select(*entry_keys, "most_keys"))
        .groupBy(*entry_keys)
        .agg(F.min("keys").alias("keys"))
    )
    keystrokes_needed = coalesce("keys", word_length)
    return skew_safe_join(requests, min_keystrokes, entry_keys, "left").select(
        "request_id",
        word_length.alias("word_length"),
        keystrokes_needed.alias("keys_needed"),
        (word_length - keystrokes_needed).alias("keys_saved"),
    )


def _keystroke_upper_bounds(candidates: DataFrame, k: int) -> DataFrame:
    """Return `most_keys`, an upper bound on the keystrokes each `word` needs in any context.

    A candidate with an empty history is guaranteed to appear once at most `k` words share the
    typed prefix. Prefixes shared by more than `k` words are always a word's shortest, so their
    count is the bound. Prefixes are shuffled as hashes to keep long words cheap; a hash collision
    can only raise the bound.
    """
    words = candidates.groupBy("word").agg(
        bool_or(col("history") == "").alias("anywhere")
    )
    words = materialize(words.withColumn("word_hash", xxhash64("word")))
    word_length = length("word")
    prefixes = words.withColumn("keys", explode(sequence(lit(0), word_length))).select(
        "word_hash", xxhash64(left("word", "keys")).alias("prefix")
    )
    frequent_prefixes = (
        prefixes.groupBy("prefix").count().where(col("count") > k).select("prefix")
    )
    matched_prefixes = skew_safe_join(
        prefixes, disable_broadcast(frequent_prefixes), ["prefix"], "left_semi"
    )
    frequent_prefix_counts = disable_broadcast(
        matched_prefixes.groupBy("word_hash").count()
    )
    prefix_bound = when(col("anywhere"), coalesce("count", lit(0)).cast("int"))
    return words.join(frequent_prefix_counts, "word_hash", "left").select(
        "word", least(prefix_bound, word_length).alias("most_keys")
    )


def compare_models_by_day(
    requests: DataFrame, fresh_model: DataFrame, saved_model: DataFrame
) -> DataFrame:
    """Count requests per UTC day by which of the two models ranked the chosen word first."""
    for prediction_col, model in (
        ("fresh_word", fresh_model),
        ("saved_word", saved_model),
    ):
        predictions = best_words(model).select(
            *CONTEXT_KEYS, col("best_word").alias(prediction_col)
        )
        requests = skew_safe_join(requests, predictions, CONTEXT_KEYS, "left")
    fresh_correct = col("fresh_word").eqNullSafe(col("chosen_word"))
    saved_correct = col("saved_word").eqNullSafe(col("chosen_word"))
    return requests.groupBy(utc_date("typed_at").alias("typed_on")).agg(
        count("*").alias("n_requests"),
        count_if(fresh_correct & saved_correct).alias("both_right"),
        count_if(fresh_correct & ~saved_correct).alias("fresh_only"),
        count_if(~fresh_correct & saved_correct).alias("saved_only"),
        count_if(~fresh_correct & ~saved_correct).alias("neither_right"),
    )


def find_out_of_vocabulary_words(
    requests: DataFrame, trigrams: DataFrame, stop_words: WordList
) -> DataFrame:
    """Return usage statistics for chosen words absent from `trigrams`, excluding stop words."""
    word_usage = (
        stop_words.exclude(requests, ["chosen_word"])
        .groupBy(col("chosen_word").alias("word"))
        .agg(
            count("*").alias("n_requests"),
            count_distinct("user_id").alias("n_users"),
            F.min("typed_at").alias("first_typed_at"),
        )
    )
    return word_usage.join(
        trigrams.select(explode_words()).distinct(), "word", "left_anti"
    )
