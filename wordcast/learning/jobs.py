"""Jobs that train and apply models on a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wordcast.learning import acceptance, dating, mixtures, similarity, unseen_contexts
from wordcast.learning.word_classes import cluster_words
from wordcast.learning.word_vectors import train_word_vectors
from wordcast.operators.counts import trigram_counts
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import score_trigrams, filter_positive_probabilities
from wordcast.operators.records import filter_dated_records
from wordcast.operators.sequences import deduplicate_requests
from wordcast.plans.dataset import Dataset
from wordcast.runtime.files import write_table
from wordcast.runtime.scratch import materialize, resolve_output_path

logger = logging.getLogger(__name__)


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word pairs with similar neighbour sets, for use as alternative suggestions."""
    return similarity.find_similar_pairs(Dataset(spark, data_dir).attested_trigrams)


def fit_interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit unigram, bigram and trigram weights to the passages, instead of the fixed formula."""
    data = Dataset(spark, data_dir)
    return mixtures.fit_interpolation_trace(
        data.held_out_trigrams(), data.attested_trigrams
    )


def fit_subcorpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mixture of subcorpus models that best predicts the typing log."""
    data = Dataset(spark, data_dir)
    requests = deduplicate_requests(
        data.table("typing_log"), *CONTEXT_KEYS, "chosen_word"
    ).dropna()
    observed = materialize(
        requests.groupBy(*CONTEXT_KEYS, "chosen_word")
        .count()
        .toDF(*TRIGRAM_KEYS, "times")
    )
    counts = materialize(
        trigram_counts(data.records.dropna(subset="subcorpus"), ["subcorpus"])
    )
    models = score_trigrams(counts, ["subcorpus"], only=observed.select(*TRIGRAM_KEYS))
    return mixtures.fit_mixture_weights(observed, models, "subcorpus")


def date_passages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a period model on the corpus, then estimate each passage's year."""
    data = Dataset(spark, data_dir)
    output = resolve_output_path(spark, output)
    model = dating.train_period_model(filter_dated_records(data.records), output)
    passages = data.table("passages")
    estimated_years = dating.estimate_years(passages, "passage_id", "body", model)
    recorded_years = passages.select("passage_id", "pub_year")
    return recorded_years.join(estimated_years, "passage_id", "left").fillna(
        0, ["n_known"]
    )


def learn_word_classes(
    spark: SparkSession, data_dir: str, output: str | None = None, n_classes: int = 32
) -> DataFrame:
    """Cluster the vocabulary into classes of similar words, for use where counts are sparse."""
    output = resolve_output_path(spark, output)
    return write_table(
        cluster_words(Dataset(spark, data_dir).attested_trigrams, n_classes), output
    )


def learn_word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 32
) -> DataFrame:
    """Train low-dimensional embeddings in which words with similar contexts are close together."""
    output = resolve_output_path(spark, output)
    return write_table(
        train_word_vectors(Dataset(spark, data_dir).attested_trigrams, size), output
    )


def learn_suggestion_acceptance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learn_before: str = "2024-03-13T00:00:00Z",
) -> DataFrame:
    """Train an acceptance classifier on requests before `learn_before`, and score the later ones.

    The classifier is saved as a Spark ML pipeline. If there is no training data, no model is
    saved and every score is 0.5.
    """
    output = resolve_output_path(spark, output)
    data = Dataset(spark, data_dir)
    columns = ("typed_at", *CONTEXT_KEYS, "typed_prefix", "chosen_word")
    requests = materialize(deduplicate_requests(data.table("typing_log"), *columns))
    features = materialize(
        acceptance.build_suggestion_features(requests, data.model_for(requests))
    )
    is_training = col("typed_at") < lit(learn_before).cast("timestamp")
    training_data = features.where(is_training)
    test_data = features.where(~is_training)
    if training_data.isEmpty():
        logger.warning(
            "no suggestion was made before %s, so nothing is learned", learn_before
        )
        scored = test_data.withColumn("score", lit(0.5))
    else:
        classifier = acceptance.train_acceptance_model(training_data)
        classifier.save(output)
        scored = acceptance.score(test_data, classifier)
    return scored.select("request_id", "suggestion", "accepted", "score")


def learn_unseen_context_predictor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a predictor for unseen contexts, and apply it to those found in the passages."""
    output = resolve_output_path(spark, output)
    data = Dataset(spark, data_dir)
    predictor = write_table(
        unseen_contexts.train_predictor(data.attested_trigrams), output
    )
    contexts = materialize(data.held_out_trigrams().select(*CONTEXT_KEYS).distinct())
    known_contexts = (
        filter_positive_probabilities(data.model_for(contexts))
        .select(*CONTEXT_KEYS)
        .distinct()
    )
    return unseen_contexts.predict(
        contexts.join(known_contexts, list(CONTEXT_KEYS), "left_anti"), predictor
    )
