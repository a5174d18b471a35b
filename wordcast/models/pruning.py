"""Model pruning. Retained trigrams keep their original probabilities, without renormalization."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, desc, expr, log

from wordcast.functions.smoothing import fallback_probability
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.model import score_trigrams, with_probability
from wordcast.operators.ranking import with_global_index
from wordcast.operators.stats import compute_trigram_stats
from wordcast.runtime.scratch import materialize


def prune_by_support(records: DataFrame, min_count: int, min_years: int) -> DataFrame:
    """Keep trigrams seen at least `min_count` times and in at least `min_years` distinct years.

    Years are aggregated into bitmaps, 64 years per row. A distinct count would shuffle one row
    per trigram and year, which is nearly the whole corpus.
    """
    year_bit = expr("if(match_count > 0, shiftleft(1L, pub_year % 64), 0)")
    trigrams = (
        records.groupBy(*TRIGRAM_KEYS, expr("pub_year div 64"))
        .agg(
            F.sum("match_count").alias("n3"),
            bit_count(bit_or(year_bit)).alias("n_years"),
        )
        .fillna({"n_years": 0})
        .groupBy(*TRIGRAM_KEYS)
        .agg(F.sum("n3").alias("n3"), F.sum("n_years").cast("int").alias("n_years"))
    )
    model = score_trigrams(materialize(trigrams))
    return model.where((col("n3") >= min_count) & (col("n_years") >= min_years))


def prune_by_weighted_difference(trigrams: DataFrame, share: float) -> DataFrame:
    """Keep the `share` of trigrams whose removal would reduce log-likelihood the most.

    Uses the weighted difference method of Seymore and Rosenfeld (1996). Counts must be positive.
    """
    loss = col("n3") * log(col("probability") / fallback_probability())
    scored = with_probability(compute_trigram_stats(trigrams))
    scored = scored.select(*TRIGRAM_KEYS, "probability", loss.alias("loss"))
    ranked = with_global_index(scored, [desc("loss"), *TRIGRAM_KEYS])
    return ranked.where(col("pos") < math.ceil(share * trigrams.count())).drop("pos")
