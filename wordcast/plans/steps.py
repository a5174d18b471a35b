"""Build model files from corpus files, either end to end or one step at a time.

    corpus -+- 1 total ---+
            +-------------+- 3 target --+
            +- 2 context ---------------+- 4 score -- 5 sort

`build_model` produces the same files as the five steps and scans the corpus only once. Every job
fails fast if its output directory already exists.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from wordcast.operators import counts, stats
from wordcast.operators.model import MODEL_COLUMNS, score_trigrams, with_probability
from wordcast.operators.records import parse_valid_records
from wordcast.operators.wordlist import WordList
from wordcast.runtime.files import require_new_path
from wordcast.runtime.scratch import materialize, release
from wordcast.sources import model_files, stage_files
from wordcast.sources.corpus import read_corpus
from wordcast.sources.corpus_table import read_corpus_table
from wordcast.sources.lines import Paths, as_list, read_lines


@dataclass
class CorpusFiles:
    """Corpus files and their stop words, given as a DataFrame with a `word` column."""

    spark: SparkSession
    paths: Paths
    stop_words: DataFrame
    corpus_format: str = "text"

    def _lines(self) -> DataFrame:
        return read_corpus(self.spark, self.paths, self.corpus_format)

    def records(self) -> DataFrame:
        """Return the valid records: well-formed trigrams with no stop words."""
        return parse_valid_records(self._lines(), WordList(self.stop_words))

    @cached_property
    def trigrams(self) -> DataFrame:
        """The trigram counts, materialized so that all steps in a run share one corpus scan."""
        return materialize(
            counts.count_corpus(self._lines(), WordList(self.stop_words))
        )

    def fingerprints(self) -> dict[str, str]:
        """Fingerprint every input to the counts. Files are identified by path, size and mtime."""
        file_listing = self.spark.read.format("binaryFile").load(as_list(self.paths))
        return {
            "corpus": _compute_fingerprint(
                file_listing.select("path", "length", "modificationTime")
            ),
            "format": self.corpus_format,
            "stop list": _compute_fingerprint(
                self.stop_words.select("word").dropna().distinct()
            ),
        }


def _compute_fingerprint(df: DataFrame) -> str:
    n_rows, checksum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(38)"))
    ).first()
    return f"{n_rows}:{checksum or 0}"


def build_model(corpus: CorpusFiles, output: str, single_file: bool = False) -> None:
    """Build the sorted next-word model from a corpus."""
    require_new_path(corpus.spark, output)
    score_and_write_model(corpus.trigrams, output, single_file)


def build_model_from_table(
    spark: SparkSession,
    table: str,
    output: str,
    decades: tuple[int, int] | None = None,
    single_file: bool = False,
) -> None:
    """Build the model from a parsed and filtered corpus table, optionally limited to `decades`."""
    require_new_path(spark, output)
    trigrams = materialize(
        counts.trigram_counts(read_corpus_table(spark, table, decades))
    )
    score_and_write_model(trigrams, output, single_file)
    release(trigrams)


def score_and_write_model(
    trigrams: DataFrame, output: str, single_file: bool = False
) -> None:
    """Score materialized trigram counts and write them as sorted model files.

    The scores are materialized because the sort reads its input twice, first to sample the range
    partition boundaries.
    """
    model = materialize(score_trigrams(trigrams).select(*MODEL_COLUMNS))
    model_files.write_sorted_model(model, output, single_file)
    release(model)


def save_total(corpus: CorpusFiles, output: str, share_scan: bool = False) -> None:
    """Step 1: write the total word count of the corpus.

    On its own this step needs no shuffle. If step 2 or 3 runs next, set `share_scan` to compute
    the total from the trigram counts that those steps already require.
    """
    require_new_path(corpus.spark, output)
    counts_df = (
        corpus.trigrams
        if share_scan
        else corpus.records().selectExpr("match_count AS n3")
    )
    stage_files.write_total(counts.total_count(counts_df), output)


def save_context_stats(corpus: CorpusFiles, output: str) -> None:
    """Step 2: write each trigram with the counts of its middle word and context bigram."""
    require_new_path(corpus.spark, output)
    stage_files.write_stats(
        stats.compute_context_stats(corpus.trigrams), "context", output
    )


def save_target_stats(corpus: CorpusFiles, total_path: str, output: str) -> None:
    """Step 3: write each trigram with the saved total and its last word and last bigram counts."""
    require_new_path(corpus.spark, output)
    total = stage_files.read_total(corpus.spark, total_path)
    if total.isEmpty() and not corpus.trigrams.isEmpty():
        raise ValueError(f"{total_path} holds no total, but the corpus is not empty")
    target_stats = stats.attach_total(
        stats.compute_target_stats(corpus.trigrams), total
    )
    stage_files.write_stats(target_stats, "target", output)


def score_saved_stats(spark: SparkSession, stats_paths: Paths, output: str) -> None:
    """Step 4: join the saved context and target statistics and write the unsorted model."""
    require_new_path(spark, output)
    joined_stats = stage_files.load_joined_stats(read_lines(spark, stats_paths))
    model_files.write_model(with_probability(joined_stats), output)


def sort_saved_model(
    spark: SparkSession,
    model_paths: Paths,
    output: str,
    single_file: bool = False,
    collation: str | None = None,
) -> None:
    """Step 5: sort model files by code point, or by `collation` if one is given."""
    require_new_path(spark, output)
    model_files.sort_model_files(spark, model_paths, output, single_file, collation)
