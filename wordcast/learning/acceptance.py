"""Model the probability that the user accepts the top suggestion."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    get,
    length,
    lit,
    log,
    log1p,
)

from wordcast.prediction.completion import complete_from_model


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, using only data available when the suggestion is shown."""
    top_probability = get("probabilities", 0)
    total_probability = aggregate("probabilities", lit(0.0), lambda acc, p: acc + p)
    prefix_length = coalesce(length("typed_prefix"), lit(0))
    return {
        "log_probability": log(top_probability),
        "share_of_listed": top_probability / total_probability,
        "n_listed": array_size("suggestions"),
        "has_prefix": (prefix_length > 0).cast("int"),
        "log_prefix_length": log1p(prefix_length),
    }


def build_suggestion_features(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Return the top `suggestion`, `accepted` label and features of requests with a suggestion."""
    return (
        complete_from_model(requests, model)
        .withColumn("suggestion", get("suggestions", 0))
        .dropna(subset="suggestion")
        .withColumn("accepted", col("suggestion").eqNullSafe(col("chosen_word")))
        .withColumns(_feature_columns())
        .select("request_id", "typed_at", "suggestion", "accepted", *_feature_columns())
    )


def train_acceptance_model(training_data: DataFrame) -> PipelineModel:
    """Fit a lightly regularised logistic regression. `training_data` must not be empty."""
    stages = [
        VectorAssembler(inputCols=list(_feature_columns()), outputCol="features"),
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4),
    ]
    labelled = training_data.withColumn("label", col("accepted").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def score(features: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add `score`, the predicted probability of acceptance."""
    probability = get(vector_to_array(col("probability")), 1)
    return classifier.transform(features).select(
        *features.columns, probability.alias("score")
    )
