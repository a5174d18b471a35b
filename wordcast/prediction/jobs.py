"""Prediction jobs that run on the typing log and passages in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators.counts import count_unigrams
from wordcast.operators.keys import CONTEXT_KEYS
from wordcast.operators.model import best_words, top_words
from wordcast.operators.sequences import deduplicate_requests, with_context
from wordcast.plans.dataset import Dataset
from wordcast.prediction import (
    completion,
    correction,
    generation,
    personal,
    released_model,
)
from wordcast.prediction.keypad import HEBREW_KEYPAD, decode_passages
from wordcast.runtime.files import write_table
from wordcast.runtime.scratch import materialize, resolve_output_path
from wordcast.sources.model_files import parse_model_lines, read_model


def top_next_words(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Write the suggestion table: the top `k` next words for each context."""
    output = resolve_output_path(spark, output)
    suggestions = top_words(Dataset(spark, data_dir).model, k)
    return write_table(
        suggestions.select(*CONTEXT_KEYS, "rank_no", "w3", "probability"), output
    )


def prefix_completion_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_length: int = 6,
    k: int = 5,
) -> DataFrame:
    """Write the `k` most frequent words for each prefix of up to `max_length` characters."""
    output = resolve_output_path(spark, output)
    unigrams = count_unigrams(Dataset(spark, data_dir).trigrams)
    return write_table(completion.build_prefix_index(unigrams, max_length, k), output)


def fill_middle_word(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Suggest the top `k` middle words for each pair of surrounding words."""
    return completion.top_k_middle_words(Dataset(spark, data_dir).attested_trigrams, k)


def suggest_for_requests(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return `k` completions per request, backing off from trigrams to bigrams to unigrams."""
    dataset = Dataset(spark, data_dir)
    requests = materialize(
        deduplicate_requests(dataset.table("typing_log"), *CONTEXT_KEYS, "typed_prefix")
    )
    candidates = completion.get_backoff_candidates(dataset.trigrams, requests)
    return completion.complete_with_backoff(requests, ["request_id"], candidates, k)


def suggest_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    model: str | None = None,
) -> DataFrame:
    """Write `k` completions for each request from a released model, without its corpus.

    `model` is the path to the model's text files. If omitted, the `model_lines` table is used.
    """
    output = resolve_output_path(spark, output)
    dataset = Dataset(spark, data_dir)
    model_df = (
        read_model(spark, model)
        if model
        else parse_model_lines(dataset.table("model_lines"))
    )
    return write_table(
        released_model.answers(model_df, dataset.table("typing_log"), k), output
    )


def decode_keypad_text(
    spark: SparkSession, data_dir: str, keypad: Sequence[str] = HEBREW_KEYPAD
) -> DataFrame:
    """Decode the passages from ambiguous key presses and count the word errors."""
    dataset = Dataset(spark, data_dir)
    return decode_passages(dataset.table("passages"), dataset.attested_trigrams, keypad)


def correct_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each out-of-vocabulary word in the passages to the best match at edit distance 1."""
    dataset = Dataset(spark, data_dir)
    return correction.suggest_corrections(
        dataset.table("passages"), dataset.attested_trigrams, dataset.stop_words
    )


def personal_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the next word from the user's typing history, falling back to the model."""
    dataset = Dataset(spark, data_dir)
    typing_log = dataset.table("typing_log").dropna(subset=["user_id", "typed_at"])
    requests = deduplicate_requests(
        typing_log, "user_id", "typed_at", *CONTEXT_KEYS, "chosen_word"
    )
    requests = materialize(requests.dropna(subset="w2"))
    return personal.suggest_from_user_history(
        requests, best_words(dataset.model_for(requests))
    )


def generate_greedy(
    spark: SparkSession, data_dir: str, max_words: int = 10
) -> DataFrame:
    """Extend each typed message by up to `max_words`, using greedy decoding."""
    dataset = Dataset(spark, data_dir)
    return generation.generate_greedy_phrases(
        _get_prompts(dataset), dataset.model, max_words
    ).drop(*CONTEXT_KEYS)


def generate_beam(
    spark: SparkSession, data_dir: str, n_words: int = 4, width: int = 3
) -> DataFrame:
    """Generate `width` continuations of `n_words` for each typed context, using beam search."""
    dataset = Dataset(spark, data_dir)
    prompts = with_context(dataset.table("typing_log")).dropna(subset="w1")
    return generation.generate_beam_phrases(prompts, dataset.model, n_words, width)


def generate_sampled(
    spark: SparkSession, data_dir: str, seed: int = 0, max_words: int = 10
) -> DataFrame:
    """Extend each typed message by up to `max_words` sampled from the model."""
    dataset = Dataset(spark, data_dir)
    return generation.generate_sampled_phrases(
        _get_prompts(dataset), dataset.model, max_words, seed
    ).drop(*CONTEXT_KEYS)


def best_phrase_per_context(
    spark: SparkSession, data_dir: str, n_words: int = 5
) -> DataFrame:
    """Find each context's most probable phrase of `n_words`, which greedy decoding can miss."""
    return generation.generate_viterbi_phrases(Dataset(spark, data_dir).model, n_words)


def _get_prompts(dataset: Dataset) -> DataFrame:
    return deduplicate_requests(dataset.table("typing_log"), *CONTEXT_KEYS).dropna(
        subset="w1"
    )
