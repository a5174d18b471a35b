"""Correct out-of-vocabulary words using candidates at edit distance 1, ranked by context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    when,
    xxhash64,
)

from wordcast.operators.counts import count_bigrams, count_unigrams
from wordcast.operators.joins import skew_safe_join, disable_broadcast
from wordcast.operators.keys import CONTEXT_KEYS, LAST_BIGRAM_KEYS, TRIGRAM_KEYS
from wordcast.operators.ranking import top_one
from wordcast.operators.sequences import explode_word_windows
from wordcast.operators.wordlist import WordList
from wordcast.runtime.scratch import materialize


def suggest_corrections(
    passages: DataFrame, trigrams: DataFrame, stop_words: WordList
) -> DataFrame:
    """Return each out-of-vocabulary (OOV) token with its `correction` and `n_candidates`.

    Candidates are ranked by trigram count, then bigram count, then unigram count.
    """
    vocabulary = materialize(count_unigrams(trigrams))
    token_keys = [*CONTEXT_KEYS, "word"]
    tokens = explode_word_windows(
        passages.select("passage_id", "body"), "body", token_keys, padded=True
    )
    oov_tokens = materialize(
        skew_safe_join(
            stop_words.exclude(tokens, ["word"]),
            disable_broadcast(vocabulary),
            ["word"],
            "left_anti",
        )
    )
    edit_candidates = materialize(
        find_edit_candidates(oov_tokens.select("word").distinct(), vocabulary)
    )
    candidate_counts = edit_candidates.groupBy("word").agg(
        count("*").cast("int").alias("n_candidates")
    )

    candidates = (
        oov_tokens.select(*token_keys)
        .distinct()
        .join(disable_broadcast(edit_candidates), "word")
    )
    candidates = candidates.withColumnRenamed("candidate", "w3")
    candidates = skew_safe_join(candidates, trigrams, TRIGRAM_KEYS, "left")
    candidates = skew_safe_join(
        candidates,
        count_bigrams(trigrams).toDF(*LAST_BIGRAM_KEYS, "n2"),
        LAST_BIGRAM_KEYS,
        "left",
    )
    sort_order = [*map(desc_nulls_last, ("n3", "n2", "unigram_count")), "w3"]
    corrections = top_one(candidates, token_keys, sort_order).select(
        *token_keys, col("w3").alias("correction")
    )
    return (
        skew_safe_join(
            oov_tokens,
            skew_safe_join(corrections, candidate_counts, ["word"]),
            token_keys,
            "left",
        )
        .select("passage_id", "word_no", "word", "correction", "n_candidates")
        .fillna({"n_candidates": 0})
    )


def find_edit_candidates(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Match each `word` to every vocabulary word at edit distance 1, returned as `candidate`.

    Both sides generate join keys that match only for words one insertion, deletion or substitution
    apart (Mor and Fraenkel, 1982), so the join yields only the relevant pairs. Keys and words are
    shuffled as hashes to keep very long words cheap; the edit distance is verified at the end.
    """
    word, position = col("word"), col("place")
    deletion_variant = concat(left(word, position), substr(word, position + 2))
    in_bounds = position < F.length(word)
    word_keys = [
        when(
            in_bounds, xxhash64(position, deletion_variant)
        ),  # substitution at this position
        xxhash64(position, word),  # insertion at this position
        when(in_bounds, xxhash64(deletion_variant)),  # deletion at this position
    ]
    vocabulary_keys = [
        when(in_bounds, xxhash64(position, deletion_variant)).otherwise(xxhash64(word))
    ]
    hash_pairs = (
        disable_broadcast(
            _explode_edit_keys(
                _filter_by_length(words, vocabulary), word_keys, "word_hash"
            )
        )
        .join(
            _explode_edit_keys(
                _filter_by_length(vocabulary, words), vocabulary_keys, "candidate_hash"
            ),
            "key",
        )
        .select("word_hash", "candidate_hash")
        .distinct()
    )
    candidates = vocabulary.withColumnRenamed("word", "candidate")
    return (
        hash_pairs.join(disable_broadcast(words), col("word_hash") == xxhash64("word"))
        .join(
            disable_broadcast(candidates),
            col("candidate_hash") == xxhash64("candidate"),
        )
        .where(levenshtein("word", "candidate", 1) == 1)
        .drop("word_hash", "candidate_hash")
    )


def _filter_by_length(words: DataFrame, other_words: DataFrame) -> DataFrame:
    """Keep words whose length differs by at most 1 from that of some word in `other_words`."""
    length = F.length("word")
    allowed_lengths = other_words.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    )
    return skew_safe_join(
        words.withColumn("length", length),
        allowed_lengths.distinct(),
        ["length"],
        "left_semi",
    )


def _explode_edit_keys(
    words: DataFrame, keys: list[Column], hash_column: str
) -> DataFrame:
    return (
        words.withColumn(hash_column, xxhash64("word"))
        .withColumn("place", explode(sequence(lit(0), F.length("word"))))
        .select(hash_column, explode(array(*keys)).alias("key"))
        .dropna(subset="key")
    )
