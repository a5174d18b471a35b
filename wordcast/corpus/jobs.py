"""Jobs that ingest and profile the corpus in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wordcast.corpus import counting, frequencies, stop_list, timeline
from wordcast.operators.records import (
    filter_dated_records,
    get_rejected_records,
    parse_trigram_records,
    with_rejection_reason,
)
from wordcast.plans.dataset import Dataset
from wordcast.runtime.files import write_table
from wordcast.runtime.scratch import resolve_output_path, new_scratch_path
from wordcast.sources.corpus import read_exported_corpus, write_corpus
from wordcast.sources.corpus_table import publish_corpus_table, read_corpus_table
from wordcast.sources.tables import read_table


def quarantine_corpus_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lines that the build rejects to a table partitioned by rejection reason."""
    output = resolve_output_path(spark, output)
    dataset = Dataset(spark, data_dir)
    rejected = get_rejected_records(dataset.table("corpus_lines"), dataset.stop_words)
    return write_table(rejected.hint("rebalance", "reason"), output, ["reason"])


def corpus_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per subcorpus and validation outcome, to identify low-quality sources."""
    dataset = Dataset(spark, data_dir)
    validated = with_rejection_reason(dataset.table("corpus_lines"), dataset.stop_words)
    outcome = coalesce("reason", lit("kept")).alias("outcome")
    outcome_counts = validated.groupBy("subcorpus", outcome).agg(
        count("*").alias("n_lines")
    )
    subcorpus_total = F.sum("n_lines").over(
        Window.partitionBy("subcorpus")
    )  # At most six rows
    return outcome_counts.withColumn("share", col("n_lines") / subcorpus_total)


def load_corpus_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and filter the corpus once into a typed table that later builds read by decade.

    Each run publishes a new version of the table, so reruns never duplicate rows.
    """
    output = output or new_scratch_path(spark, "corpus")
    publish_corpus_table(Dataset(spark, data_dir).records, output)
    return read_corpus_table(spark, output)


def count_corpus_from_passages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count trigrams per year in text passages and write them in the corpus input format."""
    output = resolve_output_path(spark, output)
    write_corpus(
        counting.yearly_trigram_counts(read_table(spark, data_dir, "passages")), output
    )
    return read_exported_corpus(spark, output)


def stop_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data each stop word filters out and how much unlisting it would restore."""
    dataset = Dataset(spark, data_dir)
    return stop_list.count_removals_by_stop_word(
        parse_trigram_records(dataset.table("corpus_lines")), dataset.stop_words
    )


def stop_word_candidates(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` words with the most distinct neighbours as stop word candidates."""
    return stop_list.rank_words_by_degree(Dataset(spark, data_dir).attested_trigrams, k)


def good_turing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts of counts for unigrams, bigrams and trigrams, for choosing discounts."""
    return frequencies.counts_of_counts(Dataset(spark, data_dir).attested_trigrams)


def collocation_scores(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Score bigrams to find collocations worth suggesting as a single unit."""
    return frequencies.collocations(
        Dataset(spark, data_dir).attested_trigrams, min_count
    )


def word_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's frequency per year, to identify outdated suggestions."""
    return timeline.word_shares_by_year(
        filter_dated_records(Dataset(spark, data_dir).records)
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative vocabulary size and model size by publication year."""
    return timeline.growth_by_year(
        filter_dated_records(Dataset(spark, data_dir).records)
    )
