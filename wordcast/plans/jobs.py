"""Jobs that return each model build stage as a DataFrame, computed from `corpus_lines`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordcast.operators import counts, model, records, stats
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.ranking import with_global_index
from wordcast.plans.dataset import Dataset
from wordcast.plans.steps import score_and_write_model
from wordcast.runtime.files import join_path
from wordcast.runtime.scratch import resolve_output_path
from wordcast.sources import model_files, stage_files
from wordcast.sources.lines import read_lines
from wordcast.sources.tables import read_table

_RECORD_COLUMNS = ("line_id", "ngram", "match_count", "n_fields")


def parse_ngram_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every corpus line into its n-gram, count and number of fields."""
    parsed = records.parse_records(read_table(spark, data_dir, "corpus_lines"))
    return parsed.select(*_RECORD_COLUMNS)


def filter_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus records that have all four fields and a valid count."""
    return records.drop_malformed(parse_ngram_records(spark, data_dir))


def split_trigram_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed records with exactly three words, before stop word filtering."""
    trigram_records = records.parse_trigram_records(
        read_table(spark, data_dir, "corpus_lines")
    )
    return trigram_records.select("line_id", *TRIGRAM_KEYS, "match_count")


def filter_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trigram records with no stop words, which are the input to the model build."""
    return Dataset(spark, data_dir).records.select(
        "line_id", *TRIGRAM_KEYS, "match_count"
    )


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each trigram's counts across years, collections and duplicate lines."""
    return Dataset(spark, data_dir).count_trigrams()


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bigram counts across both bigram positions in the trigrams."""
    return counts.count_bigrams(trigram_counts(spark, data_dir))


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unigram counts across all three word positions in the trigrams."""
    return counts.count_unigrams(trigram_counts(spark, data_dir))


def attach_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigram with the corpus total and the counts of its last word and last bigram."""
    return _get_target_stats(Dataset(spark, data_dir).trigrams)


def join_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the context and target statistics separately and join them by trigram."""
    trigrams = Dataset(spark, data_dir).trigrams
    return stats.join_stats(
        stats.compute_context_stats(trigrams), _get_target_stats(trigrams)
    )


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each probability down into its six counts, two weights and three terms."""
    trigram_stats = stats.compute_trigram_stats(Dataset(spark, data_dir).trigrams)
    return model.with_weights(
        trigram_stats.select(*TRIGRAM_KEYS, *stats.ALL_COUNT_COLUMNS)
    )


def trigram_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observed trigram."""
    return Dataset(spark, data_dir).model


def sort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a global index `pos` to the model, ordered by context, then descending probability."""
    return with_global_index(Dataset(spark, data_dir).model, model.get_model_order())


def write_stage_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `total`, `context` and `target` outputs for later steps and return their lines."""
    output = resolve_output_path(spark, output)
    trigrams = Dataset(spark, data_dir).trigrams
    stage_files.write_total(counts.total_count(trigrams), join_path(output, "total"))
    stage_files.write_stats(
        stats.compute_context_stats(trigrams), "context", join_path(output, "context")
    )
    stage_files.write_stats(
        _get_target_stats(trigrams), "target", join_path(output, "target")
    )
    stage_outputs = [
        read_lines(spark, join_path(output, folder)).select(
            lit(folder).alias("folder"), "line"
        )
        for folder in ("total", *stage_files.COUNT_COLUMNS_BY_SIDE)
    ]
    return reduce(DataFrame.union, stage_outputs)


def write_model_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the model as sorted text files and return their contents."""
    output = resolve_output_path(spark, output)
    score_and_write_model(Dataset(spark, data_dir).trigrams, output, single_file)
    return model_files.read_model(spark, output)


def _get_target_stats(trigrams: DataFrame) -> DataFrame:
    target_stats = stats.attach_total(
        stats.compute_target_stats(trigrams), counts.total_count(trigrams)
    )
    return target_stats.select(*TRIGRAM_KEYS, *stats.TARGET_COUNT_COLUMNS)
