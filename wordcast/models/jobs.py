"""Jobs that build model variants and compact serving models from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from wordcast.functions.periods import decade_of
from wordcast.models import discounting, long_contexts, packing, pruning, variants
from wordcast.operators.counts import count_text_trigrams, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.model import score_trigrams, filter_positive_probabilities
from wordcast.operators.records import filter_dated_records, parse_trigram_records
from wordcast.operators.wordlist import WordList
from wordcast.plans.dataset import Dataset
from wordcast.plans.steps import build_model_from_table
from wordcast.runtime.files import join_path, write_table
from wordcast.runtime.scratch import materialize, resolve_output_path, new_scratch_path
from wordcast.sources.arpa import read_arpa, write_arpa
from wordcast.sources.corpus_table import publish_corpus_table
from wordcast.sources.model_files import read_model_in_order, write_sorted_model
from wordcast.sources.tables import read_table

# The most common function words in English, French, Spanish and German, plus a table separator.
DOCUMENT_STOP_WORDS = ("the", "of", "and", "de", "la", "der", "die", "|")


def build_models_by_decade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one model per publication decade and write the output partitioned by decade."""
    output = resolve_output_path(spark, output)
    records = Dataset(spark, data_dir).records.withColumn(
        "decade", decade_of("pub_year")
    )
    models = variants.build_models_by_group(records.dropna(subset="decade"), ["decade"])
    return write_table(models.hint("rebalance", "decade"), output, ["decade"])


def build_model_for_period(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_decade: int = 1950,
    last_decade: int = 1990,
    table: str | None = None,
) -> DataFrame:
    """Write the sorted model for a range of decades, scanning only that range of the corpus table.

    `table` is the output path of `load_corpus_table`. If omitted, the corpus is loaded first.
    """
    output = resolve_output_path(spark, output)
    if table is None:
        table = new_scratch_path(spark, "corpus")
        publish_corpus_table(Dataset(spark, data_dir).records, table)
    build_model_from_table(spark, table, output, (first_decade, last_decade))
    return read_model_in_order(spark, output)


def build_models_by_language(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_list: Sequence[str] = DOCUMENT_STOP_WORDS,
) -> DataFrame:
    """Build one model per language from raw documents and write the output partitioned by language.

    `lang` is also kept as a data column, because partition paths cannot distinguish an empty
    string from null. The models are larger than the input text, so they are written without
    another shuffle.
    """
    output = resolve_output_path(spark, output)
    stop_words = WordList(spark.tvf.explode(lit(list(stop_list))).toDF("word"))
    documents = read_table(spark, data_dir, "documents")
    write_options = {"compression": "zstd"}
    trigrams = count_text_trigrams(documents, "text", stop_words, ["lang"], packed=True)
    models = score_trigrams(materialize(trigrams, write_options), ["lang"], packed=True)
    models = models.withColumn("language", col("lang"))
    return write_table(models, output, ["language"], write_options).drop("language")


def adapt_model_to_subcorpus(
    spark: SparkSession, data_dir: str, own_weight: float = 0.5
) -> DataFrame:
    """Build one model per subcorpus, interpolated with the general model."""
    return variants.build_adapted_models(
        Dataset(spark, data_dir).records, "subcorpus", own_weight
    )


def recency_weighted_model(
    spark: SparkSession,
    data_dir: str,
    reference_year: int = 2008,
    half_life: float = 25.0,
) -> DataFrame:
    """Build a model that favours recent usage by halving count weights every `half_life` years."""
    return variants.build_recency_model(
        filter_dated_records(Dataset(spark, data_dir).records),
        reference_year,
        half_life,
    )


def build_normalized_spelling_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model that merges spellings differing in vowel points, direction marks or case."""
    records = parse_trigram_records(read_table(spark, data_dir, "corpus_lines"))
    return variants.score_normalized_trigrams(
        records, read_table(spark, data_dir, "stop_words")
    )


def closed_vocabulary_model(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Build a model with all rare words replaced by the unknown-word token."""
    return variants.build_closed_vocabulary_model(
        Dataset(spark, data_dir).trigrams, min_count
    )


def kneser_ney_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every observed trigram with interpolated Kneser-Ney smoothing."""
    return discounting.score_kneser_ney(Dataset(spark, data_dir).attested_trigrams)


def five_gram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word probabilities given up to four preceding words, from the `passages` table."""
    dataset = Dataset(spark, data_dir)
    return long_contexts.build_sequence_model(
        dataset.table("passages"), "body", dataset.stop_words
    )


def export_backoff_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the counts as a normalised back-off model in the ARPA text format."""
    output = resolve_output_path(spark, output)
    entries = discounting.build_backoff_entries(
        Dataset(spark, data_dir).attested_trigrams
    )
    write_arpa(materialize(entries), output, single_file)
    return read_arpa(spark, output)


def prune_model_by_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_count: int = 3,
    min_years: int = 2,
) -> DataFrame:
    """Write sorted model files for the trigrams that meet both `min_count` and `min_years`."""
    output = resolve_output_path(spark, output)
    records = Dataset(spark, data_dir).records
    pruned = materialize(pruning.prune_by_support(records, min_count, min_years))
    write_sorted_model(pruned, output)
    return pruned


def prune_model_by_loss(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.5
) -> DataFrame:
    """Write sorted model files for the `share` of trigrams that contribute most to likelihood."""
    output = resolve_output_path(spark, output)
    pruned = pruning.prune_by_weighted_difference(
        Dataset(spark, data_dir).attested_trigrams, share
    )
    write_sorted_model(pruned, output)
    return pruned


def build_vocabulary_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vocabulary with ids assigned by frequency and cumulative corpus coverage."""
    return _write_vocabulary(
        Dataset(spark, data_dir), resolve_output_path(spark, output)
    )


def encode_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the model with integer word ids for serving, writing `vocabulary` and `model` tables."""
    output = resolve_output_path(spark, output)
    dataset = Dataset(spark, data_dir)
    vocabulary = _write_vocabulary(dataset, join_path(output, "vocabulary"))
    encoded = packing.encode(filter_positive_probabilities(dataset.model), vocabulary)
    return write_table(encoded.orderBy("pos"), join_path(output, "model"))


def quantize_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quantize each probability to a one-byte code, writing `model` and `code_book` tables.

    Returns each original probability with its code and decoded value.
    """
    output = resolve_output_path(spark, output)
    quantized, code_book = packing.quantize(
        materialize(filter_positive_probabilities(Dataset(spark, data_dir).model))
    )
    write_table(quantized.select(*TRIGRAM_KEYS, "code"), join_path(output, "model"))
    code_book = write_table(code_book, join_path(output, "code_book"))
    return skew_safe_join(
        quantized, broadcast(code_book), ["code"]
    )  # Only 256 rows to broadcast


def _write_vocabulary(dataset: Dataset, path: str) -> DataFrame:
    unigrams = materialize(count_unigrams(dataset.trigrams))
    return write_table(packing.assign_vocabulary_ids(unigrams), path)
