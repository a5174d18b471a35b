"""Predictive text for phone keypads, on which several letters share a key.

Enumerating all decodings of three typed words would require the Cartesian product of their
candidates. However, an unseen trigram's score is independent of its first word, and an unseen
bigram's score depends only on its last word. Each position in a key sequence is therefore joined
only to the corpus unigrams, bigrams and trigrams that match its keys, and `lattice` finds the
exact best path through them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    log,
    monotonically_increasing_id,
    row_number,
    sort_array,
    split,
    struct,
    translate,
    zip_with,
)

from wordcast.functions import smoothing
from wordcast.operators.counts import count_bigrams, total_count, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import LAST_BIGRAM_KEYS, TRIGRAM_KEYS
from wordcast.operators.sequences import explode_word_windows
from wordcast.operators.stats import attach_counts, attach_total
from wordcast.prediction.lattice import decode_lattices
from wordcast.runtime.scratch import materialize

# The letters on the eight keys of a Hebrew keypad, final forms included.
HEBREW_KEYPAD = ("אבג", "דהו", "זחט", "יךכל", "םמןנ", "סעףפ", "ץצק", "רשת")


def encode_keypad_text(
    text: Column | str, keypad: Sequence[str] = HEBREW_KEYPAD
) -> Column:
    """Replace each letter with the first letter on its key, leaving other characters unchanged."""
    letters = "".join(keypad)
    if len(set(letters)) < len(letters) or " " in letters:
        raise ValueError("a letter may be on one key only, and the space on none")
    return translate(text, letters, "".join(key[:1] * len(key) for key in keypad))


def find_known_word_spans(passages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each maximal span of in-vocabulary words as `words`, with its starting `word_no`.

    Group size is bounded by the length of a single passage.
    """
    tokens = explode_word_windows(
        passages.select("passage_id", "body"), "body", ["word"]
    )
    known_word_no = row_number().over(
        Window.partitionBy("passage_id").orderBy("word_no")
    )
    sorted_tokens = sort_array(collect_list(struct("word_no", "word")))
    return (
        skew_safe_join(tokens, vocabulary.select("word"), ["word"], "left_semi")
        .withColumn("stretch", col("word_no") - known_word_no)
        .groupBy("passage_id", "stretch")
        .agg(F.min("word_no").alias("word_no"), sorted_tokens["word"].alias("words"))
        .drop("stretch")
    )


def decode_passages(
    passages: DataFrame, trigrams: DataFrame, keypad: Sequence[str] = HEBREW_KEYPAD
) -> DataFrame:
    """Encode each span of known words as key presses, decode it, and count the word errors.

    `trigrams` must be a materialized table of positive counts. Duplicate key sequences are
    decoded only once.
    """
    key_sequence = encode_keypad_text(array_join("words", " "), keypad)
    unigrams = materialize(count_unigrams(trigrams))
    spans = materialize(
        find_known_word_spans(passages, unigrams).withColumn("keys", key_sequence)
    )
    decoded = decode_key_sequences(spans, trigrams, unigrams, keypad)
    mismatches = zip_with(
        "words", split("decoded", " "), lambda expected, actual: expected != actual
    )
    return skew_safe_join(spans, decoded, ["keys"]).select(
        "passage_id",
        "word_no",
        array_size("words").alias("n_words"),
        "decoded",
        "log_score",
        array_size(array_remove(mismatches, False)).alias("n_wrong"),
    )


def decode_key_sequences(
    encoded: DataFrame, trigrams: DataFrame, unigrams: DataFrame, keypad: Sequence[str]
) -> DataFrame:
    """Return `decoded` and its `log_score` for each distinct `keys` value in `encoded`.

    `keys` holds known words encoded with `encode_keypad_text` and separated by single spaces.
    """
    sequences = materialize(
        encoded.select("keys")
        .distinct()
        .withColumn("lattice", monotonically_increasing_id())
    )
    suffixes = array(
        "w3", expr("w2 || ' ' || w3"), expr("w1 || ' ' || w2 || ' ' || w3")
    )
    positions = explode_word_windows(
        sequences, "keys", TRIGRAM_KEYS, padded=True
    ).select("lattice", "word_no", explode(array_compact(suffixes)).alias("keys"))
    ngram_keys = encode_keypad_text(concat_ws(" ", *TRIGRAM_KEYS), keypad)
    lookup_keys = materialize(positions.select("keys").distinct())

    def filter_matching_ngrams(ngrams: DataFrame) -> DataFrame:
        ngram_text = concat_ws(
            " ", *(name for name in TRIGRAM_KEYS if name in ngrams.columns)
        )
        keyed_ngrams = ngrams.withColumn("keys", encode_keypad_text(ngram_text, keypad))
        return skew_safe_join(keyed_ngrams, lookup_keys, ["keys"], "left_semi").drop(
            "keys"
        )

    scores = _score_ngrams(filter_matching_ngrams, trigrams, unigrams)
    arcs = skew_safe_join(positions, scores.withColumn("keys", ngram_keys), ["keys"])
    return decode_lattices(arcs).select(
        encode_keypad_text("decoded", keypad).alias("keys"), "decoded", "log_score"
    )


def _score_ngrams(
    filter_fn: Callable[[DataFrame], DataFrame],
    trigrams: DataFrame,
    unigrams: DataFrame,
) -> DataFrame:
    """Score n-grams kept by `filter_fn`, treating bigrams and unigrams as unseen-trigram suffixes."""
    bigrams = materialize(count_bigrams(trigrams))
    total = total_count(trigrams)
    unigram_counts = unigrams.toDF("w3", "n1")
    bigram_counts = skew_safe_join(
        filter_fn(bigrams.toDF(*LAST_BIGRAM_KEYS, "n2")),
        unigrams.toDF("w2", "c1"),
        ["w2"],
    )
    lower_order = skew_safe_join(bigram_counts, unigram_counts, ["w3"]).unionByName(
        filter_fn(unigram_counts), allowMissingColumns=True
    )
    return (
        attach_counts(filter_fn(trigrams), bigrams, unigrams, total)
        .unionByName(attach_total(lower_order, total), allowMissingColumns=True)
        .fillna(0)
        .select(
            *TRIGRAM_KEYS,
            log(smoothing.probability(smoothing.divide_or_zero)).alias("log_score"),
        )
    )
