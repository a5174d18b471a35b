"""Generate completions from a released model, without its corpus or stop word list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS
from wordcast.operators.model import deduplicate_trigrams
from wordcast.operators.sequences import deduplicate_requests
from wordcast.prediction.completion import complete_from_model
from wordcast.runtime.files import require_new_path, write_table
from wordcast.runtime.scratch import materialize
from wordcast.sources.lines import Paths
from wordcast.sources.model_files import read_model


def answers(model: DataFrame, requests: DataFrame, k: int = 3) -> DataFrame:
    """Return up to `k` completions for each request (`request_id, left_text, typed_prefix`).

    Duplicate trigrams keep their highest probability. Requests with an unknown context are dropped.
    """
    requests = materialize(
        deduplicate_requests(requests, *CONTEXT_KEYS, "typed_prefix")
    )
    filtered_model = skew_safe_join(
        model, requests.select(*CONTEXT_KEYS).distinct(), CONTEXT_KEYS, "left_semi"
    )
    completions = complete_from_model(requests, deduplicate_trigrams(filtered_model), k)
    return completions.select(
        "*", posexplode("suggestions").alias("place", "word")
    ).select(
        "request_id",
        (col("place") + 1).alias("rank_no"),
        "word",
        get("probabilities", "place").alias("probability"),
    )


def write_suggestions(
    model_paths: Paths, requests: DataFrame, output: str, k: int = 3
) -> DataFrame:
    """Write completions from sorted or unsorted model files to a new table and return it."""
    spark = requests.sparkSession
    require_new_path(spark, output)
    return write_table(answers(read_model(spark, model_paths), requests, k), output)
