"""Compact model encodings for serving: word ids, context offsets and quantized probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, floor, lit, log, try_divide

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.ranking import with_preceding_sums, with_global_index

ID_COLUMNS = ("id1", "id2", "id3")


def assign_vocabulary_ids(unigrams: DataFrame) -> DataFrame:
    """Add ids by descending frequency and cumulative coverage to materialized unigram counts."""
    count = col("unigram_count")
    indexed = with_preceding_sums(
        unigrams, [], [count.desc(), "word"], {"word_id": lit(1), "count_before": count}
    )
    running_count = col("count_before") + count
    return indexed.select(
        "word_id",
        "word",
        count,
        running_count.alias("running_count"),
        try_divide(running_count, unigrams.agg(F.sum(count)).scalar()).alias(
            "coverage"
        ),
    )


def encode(model: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace words with ids, and add each row's index and its context's start offset and size."""
    encoded = model
    for word_col, id_col in zip(TRIGRAM_KEYS, ID_COLUMNS, strict=True):
        word_ids = vocabulary.select("word", col("word_id").alias(id_col))
        encoded = skew_safe_join(encoded, word_ids, {word_col: "word"})
    indexed = with_global_index(
        encoded.select(*ID_COLUMNS, "probability"),
        ["id1", "id2", desc("probability"), "id3"],
    )
    context_offsets = indexed.groupBy("id1", "id2").agg(
        F.min("pos").alias("context_start"), F.count("*").alias("context_size")
    )
    return skew_safe_join(indexed, context_offsets, ["id1", "id2"])


def quantize(model: DataFrame, levels: int = 256) -> tuple[DataFrame, DataFrame]:
    """Quantize a materialized model's positive probabilities uniformly in log space.

    Returns the model with a `code` column, and a code book of `levels` rows mapping `code` to
    `decoded`. The quantization error is at most half a step in log space.
    """
    log_probability = log("probability")
    log_min, log_max = (
        model.agg(F.min(log_probability), F.max(log_probability)).fillna(0).first()
    )
    step = (log_max - log_min) / (levels - 1)
    code = floor((log_probability - log_min) / step + 0.5) if step else lit(0)
    code_book = model.sparkSession.range(levels, numPartitions=1).select(
        col("id").cast("int").alias("code"),
        exp(log_min + step * col("id")).alias("decoded"),
    )
    return model.withColumn("code", code.cast("int")), code_book
