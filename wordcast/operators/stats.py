"""Compute the six counts that `wordcast.functions.smoothing` uses to score each trigram.

These operators scan `trigrams` several times, so pass a materialized table to avoid recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wordcast.operators.blocks import should_pack
from wordcast.operators.counts import count_bigrams, total_count, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import (
    CONTEXT_KEYS,
    LAST_BIGRAM_KEYS,
    BIGRAM_KEYS,
    TRIGRAM_KEYS,
)
from wordcast.operators.packed_stats import with_pooled_counts
from wordcast.runtime.scratch import materialize

CONTEXT_COUNT_COLUMNS = ("c1", "c2", "n3")
TARGET_COUNT_COLUMNS = ("c0", "n1", "n2", "n3")
ALL_COUNT_COLUMNS = ("n1", "n2", "n3", "c0", "c1", "c2")


def compute_context_stats(trigrams: DataFrame) -> DataFrame:
    """Add the middle word's count as `c1` and the first bigram's count as `c2`."""
    bigram_lookup = _build_bigram_lookup(
        count_bigrams(trigrams), count_unigrams(trigrams)
    )
    return _join_context_counts(trigrams, bigram_lookup).select(
        *TRIGRAM_KEYS, *CONTEXT_COUNT_COLUMNS
    )


def compute_target_stats(trigrams: DataFrame) -> DataFrame:
    """Add the last word's count as `n1` and the last bigram's count as `n2`."""
    bigram_lookup = _build_bigram_lookup(
        count_bigrams(trigrams), count_unigrams(trigrams)
    )
    return _join_target_counts(trigrams, bigram_lookup).select(
        *TRIGRAM_KEYS, "n1", "n2", "n3"
    )


def attach_total(df: DataFrame, total: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the total `c0`, using a scalar subquery for one corpus or a join on `by` for several."""
    return (
        skew_safe_join(df, total, by)
        if by
        else df.withColumn("c0", total.select("c0").scalar())
    )


def join_stats(context: DataFrame, target: DataFrame) -> DataFrame:
    """Join context and target statistics, each unique by trigram. `n3` comes from `context`."""
    return context.join(target.drop("n3"), list(TRIGRAM_KEYS)).select(
        *TRIGRAM_KEYS, *ALL_COUNT_COLUMNS
    )


def compute_trigram_stats(
    trigrams: DataFrame,
    by: Sequence[str] = (),
    only: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add all six counts, preserving the other columns of `trigrams`.

    If `only`, a table of contexts or trigrams, is given, rows are filtered to match it before the
    joins. Their counts are still aggregated over all trigrams. Otherwise, `packed` enables the
    `packed_stats` implementation, which returns the same rows with less disk usage.
    """
    # Materialized totals have a known size, so a small table is broadcast before any shuffle.
    total = materialize(total_count(trigrams, by)) if by else total_count(trigrams)
    if (
        packed
        and only is None
        and should_pack(n_exploded_rows := len(TRIGRAM_KEYS) * trigrams.count())
    ):
        return attach_total(
            with_pooled_counts(trigrams, by, n_exploded_rows), total, by
        )
    bigrams = count_bigrams(trigrams, by)
    unigrams = count_unigrams(trigrams, by)
    selected_trigrams = trigrams
    if only is not None:
        selected_trigrams = skew_safe_join(
            trigrams, only.distinct(), only.columns, "left_semi"
        )
    return attach_counts(selected_trigrams, bigrams, unigrams, total, by)


def attach_counts(
    trigrams: DataFrame,
    bigrams: DataFrame,
    unigrams: DataFrame,
    total: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join precomputed bigram, unigram and total counts to the trigrams.

    Context and target statistics both need a bigram's count and the count of its second word, so
    they share one lookup table and the trigrams are shuffled twice instead of five times.
    """
    bigram_lookup = _build_bigram_lookup(bigrams, unigrams, by)
    return attach_total(
        _join_context_counts(
            _join_target_counts(trigrams, bigram_lookup, by), bigram_lookup, by
        ),
        total,
        by,
    )


def _build_bigram_lookup(
    bigrams: DataFrame, unigrams: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return skew_safe_join(
        bigrams, unigrams.withColumnRenamed("word", "right_word"), [*by, "right_word"]
    )


def _join_context_counts(
    df: DataFrame, bigram_lookup: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    join_keys = dict(zip([*by, *CONTEXT_KEYS], [*by, *BIGRAM_KEYS], strict=True))
    return skew_safe_join(df, bigram_lookup, join_keys).withColumnsRenamed(
        {"bigram_count": "c2", "unigram_count": "c1"}
    )


def _join_target_counts(
    df: DataFrame, bigram_lookup: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    join_keys = dict(zip([*by, *LAST_BIGRAM_KEYS], [*by, *BIGRAM_KEYS], strict=True))
    return skew_safe_join(df, bigram_lookup, join_keys).withColumnsRenamed(
        {"bigram_count": "n2", "unigram_count": "n1"}
    )
