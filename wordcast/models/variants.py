"""Model variants that group, weight or merge trigram counts before scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from wordcast.functions.spelling import normalize_spelling
from wordcast.operators.counts import trigram_counts, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.model import score_trigrams
from wordcast.operators.wordlist import WordList
from wordcast.runtime.scratch import materialize

UNKNOWN_WORD = "<unk>"


def build_models_by_group(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build one model per group in a single pass, each using only that group's counts."""
    return score_trigrams(materialize(trigram_counts(records, by)), by)


def build_adapted_models(
    records: DataFrame, subcorpus_col: str, own_weight: float
) -> DataFrame:
    """Interpolate each non-null subcorpus's model with the general model of all records."""
    counts = materialize(trigram_counts(records, [subcorpus_col]))
    pooled_counts = materialize(
        counts.groupBy(*TRIGRAM_KEYS).agg(F.sum("n3").alias("n3"))
    )
    subcorpus_models = score_trigrams(
        counts.dropna(subset=subcorpus_col), [subcorpus_col]
    ).select(subcorpus_col, *TRIGRAM_KEYS, col("probability").alias("own_probability"))
    general_model = score_trigrams(pooled_counts).select(
        *TRIGRAM_KEYS, col("probability").alias("general_probability")
    )
    interpolated = own_weight * col("own_probability") + (1 - own_weight) * col(
        "general_probability"
    )
    return skew_safe_join(subcorpus_models, general_model, TRIGRAM_KEYS).withColumn(
        "probability", interpolated
    )


def build_recency_model(
    dated_records: DataFrame, reference_year: int, half_life: float
) -> DataFrame:
    """Score trigrams with counts that decay by half every `half_life` years before `reference_year`."""
    age = greatest(reference_year - col("pub_year"), lit(0))
    weighted = dated_records.withColumn(
        "match_count", col("match_count") * F.pow(0.5, age / half_life)
    )
    model = score_trigrams(materialize(trigram_counts(weighted)))
    return model.withColumnRenamed("n3", "weighted_count")


def score_normalized_trigrams(
    trigram_records: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Score trigrams after merging spelling variants. Stop words are normalized the same way.

    Records are aggregated first, so only distinct trigrams pass through the Python UDF.
    """
    normalized_stop_words = WordList(
        stop_words.select(normalize_spelling("word").alias("word"))
    )
    normalized_counts = materialize(
        trigram_counts(trigram_records)
        .withColumns({name: normalize_spelling(name) for name in TRIGRAM_KEYS})
        .groupBy(*TRIGRAM_KEYS)
        .agg(F.sum("n3").alias("n3"), count("*").alias("n_spellings"))
    )
    valid_trigrams = normalized_counts.where(least(*TRIGRAM_KEYS) != "")
    return score_trigrams(normalized_stop_words.exclude(valid_trigrams, TRIGRAM_KEYS))


def build_closed_vocabulary_model(trigrams: DataFrame, min_count: int) -> DataFrame:
    """Score trigrams after replacing words seen fewer than `min_count` times with `UNKNOWN_WORD`."""
    vocabulary = materialize(
        count_unigrams(trigrams)
        .where(col("unigram_count") >= min_count)
        .select("word", col("word").alias("known"))
    )
    mapped_trigrams = trigrams
    for word_col in TRIGRAM_KEYS:
        mapped_trigrams = (
            skew_safe_join(mapped_trigrams, vocabulary, {word_col: "word"}, "left")
            .withColumn(word_col, coalesce("known", lit(UNKNOWN_WORD)))
            .drop("known")
        )
    return score_trigrams(
        materialize(mapped_trigrams.groupBy(*TRIGRAM_KEYS).agg(F.sum("n3").alias("n3")))
    )
