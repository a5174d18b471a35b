"""Access to a data directory's input tables and the derived tables shared by most jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators import counts
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import (
    MODEL_COLUMNS,
    deduplicate_trigrams,
    score_trigrams,
    filter_positive_probabilities,
)
from wordcast.operators.records import parse_valid_records
from wordcast.operators.wordlist import WordList
from wordcast.runtime.scratch import materialize
from wordcast.sources.model_files import parse_model_lines
from wordcast.sources.tables import read_table


@dataclass
class Dataset:
    """A per-job view of a data directory. Derived tables are built lazily on first access.

    Counts are computed from `corpus_lines` and `stop_words`, unless `saved_counts` points to the
    output of the `trigram_counts` job. The caller must ensure that this output is up to date.
    """

    spark: SparkSession
    data_dir: str
    saved_counts: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def stop_words(self) -> WordList:
        """The stop word list."""
        return WordList(self.table("stop_words"))

    @cached_property
    def records(self) -> DataFrame:
        """The valid records parsed from the corpus."""
        return parse_valid_records(self.table("corpus_lines"), self.stop_words)

    def count_trigrams(self) -> DataFrame:
        """Return the trigram counts without materializing them, for jobs that read them once."""
        if self.saved_counts:
            return self.spark.read.parquet(self.saved_counts).select(
                *TRIGRAM_KEYS, "n3"
            )
        return counts.count_corpus(self.table("corpus_lines"), self.stop_words)

    @cached_property
    def trigrams(self) -> DataFrame:
        """The trigram counts, materialized so that the corpus is scanned only once."""
        return (
            self.count_trigrams()
            if self.saved_counts
            else materialize(self.count_trigrams())
        )

    @cached_property
    def attested_trigrams(self) -> DataFrame:
        """The trigrams with a positive count."""
        return counts.filter_positive_counts(self.trigrams)

    @cached_property
    def model(self) -> DataFrame:
        """The model built from the current trigram counts."""
        return score_trigrams(self.trigrams).select(*MODEL_COLUMNS)

    def model_for(self, queries: DataFrame) -> DataFrame:
        """Score and return only the `model` rows for the contexts in `queries`."""
        model_subset = score_trigrams(self.trigrams, only=queries.select(*CONTEXT_KEYS))
        return model_subset.select(*MODEL_COLUMNS)

    @cached_property
    def saved_model(self) -> DataFrame:
        """The positive-probability rows of the model in `model_lines`, deduplicated by trigram."""
        return deduplicate_trigrams(
            filter_positive_probabilities(parse_model_lines(self.table("model_lines")))
        )

    def held_out_trigrams(self, *by: str) -> DataFrame:
        """Count occurrences in `passages` of each trigram with no stop words, as `times`."""
        held_out_counts = counts.count_text_trigrams(
            self.table("passages"), "body", self.stop_words, by
        )
        return held_out_counts.withColumnRenamed("n3", "times")
