"""Compute and apply changesets for the serving table of each context's best next word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wordcast.operators.keys import CONTEXT_KEYS


def diff_best_words(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn the `old` best-word table into `new`."""
    before = old.select(*CONTEXT_KEYS, col("best_word").alias("old_word"))
    after = new.select(
        *CONTEXT_KEYS,
        col("best_word").alias("new_word"),
        col("probability").alias("new_probability"),
    )
    action = (
        when(col("old_word").isNull(), "insert")
        .when(col("new_word").isNull(), "delete")
        .otherwise("update")
    )
    return (
        before.join(after, list(CONTEXT_KEYS), "full")
        .where(~col("old_word").eqNullSafe(col("new_word")))
        .select(
            *CONTEXT_KEYS,
            action.alias("action"),
            "old_word",
            "new_word",
            "new_probability",
        )
    )


def apply_changes(best_words: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes idempotently, returning `w1`, `w2` and `best_word`."""
    unchanged = best_words.join(changes, list(CONTEXT_KEYS), "left_anti").select(
        *CONTEXT_KEYS, "best_word"
    )
    upserts = changes.where(col("action") != "delete")
    return unchanged.union(upserts.select(*CONTEXT_KEYS, "new_word"))
