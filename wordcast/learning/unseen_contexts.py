"""Next-word prediction for two-word contexts that do not occur in the corpus.

The predictor conditions on a single cue: the last word, backing off to the one before it. Words
are scored by the number of distinct trigrams in which they follow the cue, which generalises to
new contexts better than raw counts, and are interpolated with a unigram prior. The interpolation
weight for each bucket of cue counts is fitted by leave-one-out likelihood (Jelinek and Mercer, 1980).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    log2,
    map_from_entries,
    max_by,
    struct,
)

from wordcast.operators.counts import total_count, count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS
from wordcast.operators.ranking import collect_top_k
from wordcast.runtime.scratch import materialize

_CUE_KEYS = ("distance", "cue")
_NO_CUE = 0
_INTERPOLATION_WEIGHT_GRID = [step / 20 for step in range(1, 20)]
_DEFAULT_INTERPOLATION_WEIGHT = 0.5


def train_predictor(trigrams: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` `suggestions` per `cue` at `distance` 1 and 2, plus a fallback at 0.

    A word that never follows a cue is scored by its prior alone, so the only candidates are the
    words observed after the cue and the `k` words with the highest prior.
    """
    type_counts = trigrams.withColumn("n3", lit(1))
    prior = col("unigram_count") / total_count(type_counts).scalar()
    priors = materialize(
        count_unigrams(type_counts).select("word", prior.alias("prior"))
    )
    top_words = priors.orderBy(desc("prior"), "word").limit(k)
    top_words = top_words.agg(collect_list(struct("word", "prior"))).scalar()

    cooccurrences = materialize(_count_cooccurrences(trigrams))
    cues = cooccurrences.groupBy(*_CUE_KEYS).agg(F.sum("n").alias("evidence"))
    observed = materialize(
        skew_safe_join(skew_safe_join(cooccurrences, cues, _CUE_KEYS), priors, ["word"])
    )
    no_cue = trigrams.sparkSession.range(1).select(lit(_NO_CUE), lit(""), lit(1))
    prior_candidates = cues.union(no_cue).select(
        "*", inline(top_words), lit(0).alias("n")
    )

    weight = coalesce(
        _fit_bucket_weights(observed)[_evidence_bucket(col("evidence"))],
        lit(_DEFAULT_INTERPOLATION_WEIGHT),
    )
    score = weight * col("n") / col("evidence") + (1 - weight) * col("prior")
    scored = (
        observed.unionByName(prior_candidates)
        .withColumn("score", score)
        .groupBy(*_CUE_KEYS, "word")
        .agg(F.max("score").alias("score"))
    )
    return collect_top_k(
        scored, _CUE_KEYS, [desc("score"), "word"], k, {"suggestions": "word"}
    )


def predict(contexts: DataFrame, predictor: DataFrame) -> DataFrame:
    """Add `suggestions` to contexts `w1`, `w2`, using the nearest cue found in the predictor."""
    joined = contexts
    for distance, cue_col in enumerate(reversed(CONTEXT_KEYS), start=1):
        lookup = predictor.where(col("distance") == distance).select(
            "cue", "suggestions"
        )
        joined = skew_safe_join(
            joined, lookup.toDF(cue_col, f"after_{cue_col}"), [cue_col], "left"
        )
    fallback = (
        predictor.where(col("distance") == _NO_CUE).select("suggestions").scalar()
    )
    suggestions = coalesce("after_w2", "after_w1", fallback, array())
    return joined.select(*contexts.columns, suggestions.alias("suggestions"))


def _count_cooccurrences(trigrams: DataFrame) -> DataFrame:
    """Count, as `n`, how often `word` occurs at `distance` after `cue` across distinct trigrams."""
    pair_structs = [
        struct(
            lit(distance).alias("distance"),
            col(cue).alias("cue"),
            col(word).alias("word"),
        )
        for distance, cue, word in ((1, "w1", "w2"), (1, "w2", "w3"), (2, "w1", "w3"))
    ]
    pairs = trigrams.select(inline(array(*pair_structs)))
    return pairs.groupBy(*_CUE_KEYS, "word").agg(count("*").alias("n"))


def _evidence_bucket(cue_count: Column) -> Column:
    """Bucket cues by distance and by log2 of their count, giving at most 128 buckets."""
    return 64 * col("distance") + floor(log2(cue_count))


def _fit_bucket_weights(observed: DataFrame) -> Column:
    """Map each bucket to the interpolation weight that maximises leave-one-out likelihood."""
    weight = col("trust")
    remaining_count = col("evidence") - 1
    probability = weight * (col("n") - 1) / remaining_count + (1 - weight) * col(
        "prior"
    )
    return (
        observed.where(remaining_count > 0)
        .withColumn("trust", explode(lit(_INTERPOLATION_WEIGHT_GRID)))
        .groupBy(_evidence_bucket(remaining_count).alias("band"), "trust")
        .agg(F.sum(col("n") * log(probability)).alias("log_likelihood"))
        .groupBy("band")
        .agg(max_by("trust", "log_likelihood").alias("trust"))
        .agg(map_from_entries(collect_list(struct("band", "trust"))))
        .scalar()
    )
