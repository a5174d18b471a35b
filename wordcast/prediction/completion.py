"""Autocomplete a partially typed word.

Joining requests directly to candidates on context would produce a cross product of requests and
next words for each popular context. Instead, candidates are ranked once per prefix, for the
requested prefix lengths only, and each request joins to a single top-k list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    inline,
    least,
    left,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from wordcast.operators.counts import explode_bigrams, explode_words, total_count
from wordcast.operators.joins import skew_safe_join, disable_broadcast
from wordcast.operators.keys import CONTEXT_KEYS, BIGRAM_KEYS
from wordcast.operators.model import filter_positive_probabilities, with_probability
from wordcast.operators.ranking import top_k, collect_top_k
from wordcast.operators.stats import attach_counts
from wordcast.runtime.scratch import materialize

NGRAM_ORDERS = (3, 2, 1)


def _history_column(ngram_order: int) -> Column:
    """Concatenate the context words for an n-gram order. The result is null if any is missing."""
    history_by_order = {3: concat("w1", lit(" "), "w2"), 2: col("w2"), 1: lit("")}
    return history_by_order[ngram_order]


def get_model_candidates(model: DataFrame) -> DataFrame:
    """Return the model rows with a positive probability as `history`, `word` and `score`."""
    candidates = filter_positive_probabilities(model).select(
        _history_column(3), "w3", "probability"
    )
    return candidates.toDF("history", "word", "score")


def get_backoff_candidates(trigrams: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the model candidates for the requests, plus bigram and unigram backoff candidates.

    The model needs counts over all trigrams, while the lower orders are scored using only
    trigrams with a positive count. A single aggregation per order computes both.
    """

    def aggregate_counts(
        explode_expr: Column, keys: Sequence[str], count_column: str
    ) -> DataFrame:
        positive_sum = F.sum(when(col("n3") > 0, col("n3"))).alias("score")
        exploded = trigrams.select(explode_expr, "n3")
        return materialize(
            exploded.groupBy(*keys).agg(F.sum("n3").alias(count_column), positive_sum)
        )

    bigram_stats = aggregate_counts(explode_bigrams(), BIGRAM_KEYS, "bigram_count")
    unigram_stats = aggregate_counts(explode_words(), ["word"], "unigram_count")
    requested_trigrams = skew_safe_join(
        trigrams, requests.select(*CONTEXT_KEYS).distinct(), CONTEXT_KEYS, "left_semi"
    )
    bigrams = disable_broadcast(bigram_stats.drop("score"))
    trigram_stats = attach_counts(
        requested_trigrams, bigrams, unigram_stats.drop("score"), total_count(trigrams)
    )
    candidates_by_order = [
        get_model_candidates(with_probability(trigram_stats)),
        bigram_stats.select(*BIGRAM_KEYS, "score").dropna(),
        unigram_stats.select(_history_column(1), "word", "score").dropna(),
    ]
    return reduce(DataFrame.union, candidates_by_order)


def _top_k_completions(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` `words` and their `scores` for each queried `history` and `prefix`."""
    prefix_lengths = queries.select(
        "history",
        left("prefix", lit(1)).alias("initial"),
        length("prefix").alias("length"),
    ).distinct()
    by_initial = candidates.withColumn(
        "initial", explode(array(lit(""), left("word", lit(1))))
    )
    by_prefix = (
        skew_safe_join(
            disable_broadcast(by_initial), prefix_lengths, ["history", "initial"]
        )
        .where(col("length") <= length("word"))
        .select("history", left("word", "length").alias("prefix"), "word", "score")
    )
    array_columns = {"words": "word", "scores": "score"}
    return collect_top_k(
        by_prefix, ["history", "prefix"], [desc("score"), "word"], k, array_columns
    )


def _with_prefix(requests: DataFrame) -> DataFrame:
    return requests.withColumn("prefix", coalesce("typed_prefix", lit("")))


def complete_from_model(requests: DataFrame, model: DataFrame, k: int = 3) -> DataFrame:
    """Add `suggestions` and their `probabilities` to requests with `w1`, `w2` and `typed_prefix`.

    Both arrays are empty if no word in the model matches the context and prefix.
    """
    queries = _with_prefix(requests).withColumn("history", _history_column(3))
    completions = _top_k_completions(get_model_candidates(model), queries, k)
    return skew_safe_join(queries, completions, ["history", "prefix"], "left").select(
        *requests.columns,
        coalesce("words", array()).alias("suggestions"),
        coalesce("scores", array()).alias("probabilities"),
    )


def complete_with_backoff(
    requests: DataFrame, keys: Sequence[str], candidates: DataFrame, k: int
) -> DataFrame:
    """Return up to `k` rows per request, with its `keys`, `rank_no`, `word` and `ngram_order`.

    Trigram candidates rank first, then bigram candidates, then the most frequent unigrams.
    Keeping `k` words per order is sufficient: a lower order is used only when the higher orders
    yield fewer than `k` words, and each duplicate it loses is a word already in the result.
    All histories are looked up in one join and then grouped by `keys`, which must uniquely
    identify a request.
    """
    histories = [
        struct(lit(n).alias("n"), _history_column(n).alias("history"))
        for n in NGRAM_ORDERS
    ]
    queries = _with_prefix(requests).select(*keys, "prefix", inline(array(*histories)))
    completions = _top_k_completions(candidates, queries, k).drop("scores")
    order_aggs = (
        flatten(collect_list(when(col("n") == n, col("words")))).alias(f"order_{n}")
        for n in NGRAM_ORDERS
    )
    matches = skew_safe_join(
        disable_broadcast(queries), completions, ["history", "prefix"]
    )
    matches_by_request = matches.groupBy(*keys).agg(*order_aggs)
    order_columns = [f"order_{order}" for order in NGRAM_ORDERS]
    suggestions = F.slice(array_distinct(concat(*order_columns)), 1, k)
    highest_order = coalesce(
        *(when(array_contains(f"order_{n}", col("word")), n) for n in NGRAM_ORDERS)
    )
    return matches_by_request.select(
        "*", posexplode(suggestions).alias("place", "word")
    ).select(
        *keys,
        (col("place") + 1).alias("rank_no"),
        "word",
        highest_order.alias("ngram_order"),
    )


def build_prefix_index(unigrams: DataFrame, max_length: int, k: int) -> DataFrame:
    """Return the `k` most frequent words per prefix, with their share of the prefix's total."""
    prefix_lengths = sequence(lit(1), least(length("word"), lit(max_length)))
    by_prefix = (
        unigrams.where(col("unigram_count") > 0)
        .withColumn("length", explode(prefix_lengths))
        .select(left("word", "length").alias("prefix"), "word", "unigram_count")
    )
    totals = by_prefix.groupBy("prefix").agg(F.sum("unigram_count").alias("total"))
    top_words = top_k(by_prefix, ["prefix"], [desc("unigram_count"), "word"], k)
    share = col("unigram_count") / col("total")
    return top_words.join(totals, "prefix").select(
        "prefix", "rank_no", "word", "unigram_count", share.alias("share")
    )


def top_k_middle_words(trigrams: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent middle words for each (`w1`, `w3`) pair."""
    group_keys = ["w1", "w3"]
    totals = trigrams.groupBy(*group_keys).agg(
        F.sum("n3").alias("total"), count("*").alias("n_fillers")
    )
    top_words = top_k(trigrams, group_keys, [desc("n3"), "w2"], k)
    share = col("n3") / col("total")
    return top_words.join(totals, group_keys).select(
        *group_keys, "rank_no", "w2", share.alias("share"), "n_fillers"
    )
