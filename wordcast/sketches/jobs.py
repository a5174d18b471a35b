"""Jobs that compute approximate summaries of the corpus in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordcast.operators.counts import explode_bigrams
from wordcast.operators.keys import BIGRAM_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import score_trigrams
from wordcast.operators.sequences import explode_word_windows
from wordcast.plans.dataset import Dataset
from wordcast.runtime.scratch import new_scratch_path
from wordcast.sketches import bloom, cardinality, count_min, heavy_hitters, quantiles


def approx_ngram_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct n-grams per subcorpus and overall, to size a build in advance."""
    return cardinality.estimate_distinct_ngrams(
        Dataset(spark, data_dir).records, "subcorpus"
    )


def approx_frequent_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent trigrams without building the full count table."""
    return heavy_hitters.find_frequent_trigrams(Dataset(spark, data_dir).records)


def sketch_bigram_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Count-Min sketch of the bigram counts and query it for the bigrams in `passages`."""
    output = output or new_scratch_path(spark, "sketch")
    dataset = Dataset(spark, data_dir)
    positive_records = dataset.records.where(col("match_count") > 0)
    bigram_counts = positive_records.select(
        explode_bigrams(), col("match_count").alias("bigram_count")
    )
    count_min.write_sketch(bigram_counts, output)
    bigrams = explode_word_windows(
        dataset.table("passages").select("body"), "body", BIGRAM_KEYS
    )
    return count_min.estimate_counts(
        dataset.stop_words.exclude(bigrams, BIGRAM_KEYS), output
    )


def trigram_membership_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the known trigrams and probe it with the trigrams in `passages`."""
    output = output or new_scratch_path(spark, "filter")
    dataset = Dataset(spark, data_dir)
    bloom.write_bloom_filter(dataset.attested_trigrams, output)
    trigrams = explode_word_windows(
        dataset.table("passages").select("body"), "body", TRIGRAM_KEYS
    )
    return bloom.probe_bloom_filter(trigrams.select(*TRIGRAM_KEYS).distinct(), output)


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probability percentiles, for choosing thresholds at which to show a suggestion."""
    return quantiles.estimate_probability_percentiles(
        score_trigrams(Dataset(spark, data_dir).trigrams)
    )
