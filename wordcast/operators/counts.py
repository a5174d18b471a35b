"""Trigram, bigram, unigram and total counts.

Bigram and unigram counts are pooled over all trigram positions, so `a a a` counts the bigram
`a a` twice and the unigram `a` three times. They are rolled up from the trigram table, so the
corpus is read once. Every sum uses map-side aggregation, so a frequent word shuffles only one
row per task. `by` lists grouping columns; each group is counted as a separate corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    struct,
)

from wordcast.functions.text import normalize_whitespace
from wordcast.operators import blocks
from wordcast.operators.keys import (
    CONTEXT_KEYS,
    LAST_BIGRAM_KEYS,
    BIGRAM_KEYS,
    TRIGRAM_KEYS,
)
from wordcast.operators.records import drop_malformed, parse_records, split_trigrams
from wordcast.operators.sequences import explode_word_windows
from wordcast.operators.wordlist import WordList

_BYTES_PER_WORD = 6


def count_corpus(lines: DataFrame, stop_words: WordList) -> DataFrame:
    """Count trigrams in raw lines; a faster equivalent of `trigram_counts(parse_valid_records(...))`.

    The corpus has one line per n-gram and publication year. Aggregating first means that
    tokenization and stop word filtering run once per n-gram instead of once per line.
    """
    ngram_counts = (
        drop_malformed(parse_records(lines))
        .groupBy(normalize_whitespace(col("ngram")).alias("ngram"))
        .agg(F.sum("match_count").alias("n3"))
    )
    return stop_words.exclude(split_trigrams(ngram_counts), TRIGRAM_KEYS).select(
        *TRIGRAM_KEYS, "n3"
    )


def trigram_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the `match_count` of parsed records per trigram into `n3`."""
    return records.groupBy(*by, *TRIGRAM_KEYS).agg(F.sum("match_count").alias("n3"))


def count_text_trigrams(
    texts: DataFrame,
    text_col: str,
    stop_words: WordList,
    by: Sequence[str] = (),
    packed: bool = False,
) -> DataFrame:
    """Count the trigrams in `text_col` into `n3`, excluding those that contain a stop word.

    `packed` produces the same rows with less disk usage by shuffling compressed `blocks`.
    """
    occurrences = stop_words.exclude(
        explode_word_windows(texts.select(*by, text_col), text_col, TRIGRAM_KEYS),
        TRIGRAM_KEYS,
    )
    if packed:
        estimated_words = (
            texts.agg(F.sum(octet_length(text_col))).first()[0] or 0
        ) // _BYTES_PER_WORD
        if blocks.should_pack(estimated_words):
            key_cols = [col(name) for name in (*by, *TRIGRAM_KEYS)]
            unit_counts = occurrences.select(
                *key_cols, lit(1).cast("bigint").alias("n3")
            )
            return blocks.per_bucket(
                unit_counts, key_cols, estimated_words, blocks.summed
            )
    return occurrences.groupBy(*by, *TRIGRAM_KEYS).agg(count("*").alias("n3"))


def filter_positive_counts(trigrams: DataFrame) -> DataFrame:
    """Keep trigrams whose net count is positive after all corrections."""
    return trigrams.where(col("n3") > 0)


def explode_bigrams() -> Column:
    """Explode a trigram into its two bigrams, as `left_word` and `right_word`."""
    bigrams = [
        struct(col(left).alias("left_word"), col(right).alias("right_word"))
        for left, right in (CONTEXT_KEYS, LAST_BIGRAM_KEYS)
    ]
    return inline(array(*bigrams))


def explode_words() -> Column:
    """Explode a trigram into one `word` row per position."""
    return explode(array(*TRIGRAM_KEYS)).alias("word")


def count_bigrams(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `left_word`, `right_word` and their pooled `bigram_count`."""
    contributions = trigrams.select(*by, explode_bigrams(), "n3")
    return contributions.groupBy(*by, *BIGRAM_KEYS).agg(
        F.sum("n3").alias("bigram_count")
    )


def count_unigrams(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `word` and its pooled `unigram_count`."""
    contributions = trigrams.select(*by, explode_words(), "n3")
    return contributions.groupBy(*by, "word").agg(F.sum("n3").alias("unigram_count"))


def total_count(trigrams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `c0`, the total word count over all trigrams. An empty corpus yields no rows."""
    totals = trigrams.groupBy(*by).agg((len(TRIGRAM_KEYS) * F.sum("n3")).alias("c0"))
    return totals.where(col("c0").isNotNull())
