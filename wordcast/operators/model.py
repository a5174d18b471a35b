"""Score, sort and rank a model: a table of `w1`, `w2`, `w3` and `probability`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collate, desc_nulls_last

from wordcast.functions import smoothing
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.operators.ranking import top_k, top_one
from wordcast.operators.stats import compute_trigram_stats

MODEL_COLUMNS = (*TRIGRAM_KEYS, "probability")


def with_weights(stats: DataFrame) -> DataFrame:
    """Add the weights `k2` and `k3` and the three interpolation terms that sum to the probability."""
    weights = {"k2": smoothing.confidence("n2"), "k3": smoothing.confidence("n3")}
    return stats.withColumns({**weights, **smoothing.interpolation_terms()})


def with_probability(stats: DataFrame) -> DataFrame:
    """Add `probability`, which is null where it is undefined for the given counts."""
    return stats.withColumn("probability", smoothing.probability())


def score_trigrams(
    trigrams: DataFrame,
    by: Sequence[str] = (),
    only: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Add `probability` to materialized trigram counts, with one model per `by` group.

    `only` restricts the result to the given contexts or trigrams. `packed` reduces disk usage
    for counts from raw text, which has about as many distinct bigrams as trigrams.
    """
    scored = with_probability(compute_trigram_stats(trigrams, by, only, packed))
    return scored.select(*trigrams.columns, "probability")


def get_next_word_order() -> list[Column]:
    """Return the sort order of next words within a context, with null probabilities last."""
    return [desc_nulls_last("probability"), asc("w3")]


def get_model_order(collation: str | None = None) -> list[Column]:
    """Return a model's sort order: by context, then by descending probability.

    Contexts are sorted by code point, or by an ICU `collation` such as `he`. Rows of a context
    stay contiguous even when distinct contexts compare equal under the collation.
    """
    collated_order = (
        [collate(name, collation).asc() for name in CONTEXT_KEYS] if collation else []
    )
    return [*collated_order, *map(asc, CONTEXT_KEYS), *get_next_word_order()]


def filter_positive_probabilities(model: DataFrame) -> DataFrame:
    """Keep rows with a positive probability, the only ones eligible as suggestions."""
    return model.where(col("probability") > 0)


def deduplicate_trigrams(model: DataFrame) -> DataFrame:
    """Deduplicate trigrams repeated in saved model files, keeping the highest probability."""
    return model.groupBy(*TRIGRAM_KEYS).agg(F.max("probability").alias("probability"))


def top_words(model: DataFrame, k: int) -> DataFrame:
    """Keep each context's top `k` words with a positive probability, ranked in `rank_no`."""
    return top_k(
        filter_positive_probabilities(model), CONTEXT_KEYS, get_next_word_order(), k
    )


def best_words(model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each context's highest positive `probability` and its word as `best_word`."""
    best = top_one(
        filter_positive_probabilities(model),
        [*by, *CONTEXT_KEYS],
        get_next_word_order(),
    )
    return best.select(*by, *CONTEXT_KEYS, col("w3").alias("best_word"), "probability")
