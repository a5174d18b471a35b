"""Jobs that evaluate a freshly built model against the other tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordcast.evaluation import (
    backtest,
    behaviour,
    contribution,
    held_out,
    replay,
    size_tradeoff,
)
from wordcast.operators.counts import filter_positive_counts, trigram_counts
from wordcast.operators.keys import CONTEXT_KEYS
from wordcast.operators.model import score_trigrams, filter_positive_probabilities
from wordcast.operators.records import filter_dated_records
from wordcast.operators.sequences import deduplicate_requests
from wordcast.plans.dataset import Dataset
from wordcast.prediction.completion import get_backoff_candidates
from wordcast.runtime.scratch import materialize


def passage_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perplexity and out-of-vocabulary word count of each held-out passage."""
    dataset = Dataset(spark, data_dir)
    test_trigrams = dataset.held_out_trigrams("passage_id")
    scores = held_out.perplexity(
        test_trigrams, dataset.attested_trigrams, ["passage_id"]
    )
    passage_ids = dataset.table("passages").select("passage_id")
    return passage_ids.join(scores, "passage_id", "left").fillna(
        0, ["n_scored", "n_unknown"]
    )


def ngram_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trigram, bigram and unigram coverage of held-out text per subcorpus."""
    dataset = Dataset(spark, data_dir)
    test_trigrams = dataset.held_out_trigrams("subcorpus")
    return held_out.coverage(test_trigrams, dataset.attested_trigrams, ["subcorpus"])


def next_word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-word ranking metrics on held-out text per subcorpus."""
    dataset = Dataset(spark, data_dir)
    test_trigrams = materialize(dataset.held_out_trigrams("subcorpus"))
    return held_out.compute_accuracy(
        test_trigrams, dataset.model_for(test_trigrams), ["subcorpus"]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top prediction's probability with its hit rate on held-out text."""
    dataset = Dataset(spark, data_dir)
    test_trigrams = materialize(dataset.held_out_trigrams())
    return held_out.calibration(test_trigrams, dataset.model_for(test_trigrams))


def model_size_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model size and hits on held-out text for every minimum-count pruning threshold."""
    dataset = Dataset(spark, data_dir)
    unpruned_model = materialize(
        filter_positive_counts(
            filter_positive_probabilities(score_trigrams(dataset.trigrams))
        )
    )
    return size_tradeoff.evaluate_pruning_thresholds(
        unpruned_model, materialize(dataset.held_out_trigrams())
    )


def subcorpus_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how excluding each subcorpus affects the trigram count and held-out metrics."""
    dataset = Dataset(spark, data_dir)
    counts = materialize(
        trigram_counts(dataset.records.where("match_count > 0"), ["subcorpus"])
    )
    return contribution.leave_one_out(counts, "subcorpus", dataset.held_out_trigrams())


def backtest_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model drift by predicting each decade from all earlier decades."""
    return backtest.decade_backtest(
        filter_dated_records(Dataset(spark, data_dir).records)
    )


def keystroke_savings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Count the keystrokes needed before each chosen word appears in the top `k` suggestions."""
    dataset = Dataset(spark, data_dir)
    requests = materialize(
        deduplicate_requests(
            _load_requests_with_chosen_word(dataset), *CONTEXT_KEYS, "chosen_word"
        )
    )
    candidates = get_backoff_candidates(dataset.trigrams, requests)
    return replay.count_keystrokes_per_word(requests, materialize(candidates), k)


def compare_models_on_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily top-1 hits of the saved model and a fresh build on the typing log."""
    dataset = Dataset(spark, data_dir)
    requests = deduplicate_requests(
        dataset.table("typing_log"), "typed_at", *CONTEXT_KEYS, "chosen_word"
    )
    requests = materialize(requests.dropna())
    return replay.compare_models_by_day(
        requests, dataset.model_for(requests), dataset.saved_model
    )


def missing_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-vocabulary words that users enter, with request and user counts."""
    dataset = Dataset(spark, data_dir)
    requests = deduplicate_requests(
        _load_requests_with_chosen_word(dataset), "user_id", "typed_at", "chosen_word"
    )
    return replay.find_out_of_vocabulary_words(
        requests, dataset.attested_trigrams, dataset.stop_words
    )


def context_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each context's next-word count, probability mass and effective branching factor."""
    return behaviour.context_profiles(Dataset(spark, data_dir).model)


def word_stationary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-run word distribution of generated text using PageRank."""
    return behaviour.compute_word_pagerank(Dataset(spark, data_dir).attested_trigrams)


def greedy_generation_fate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine for each context whether greedy decoding terminates or enters a cycle."""
    return behaviour.classify_greedy_walks(Dataset(spark, data_dir).model)


def _load_requests_with_chosen_word(dataset: Dataset) -> DataFrame:
    return dataset.table("typing_log").where(col("chosen_word") != "")
