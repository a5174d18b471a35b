"""Approximate percentiles of model probabilities by trigram frequency band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def estimate_probability_percentiles(
    scored_trigrams: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate probability percentiles for trigrams seen once, 2 to 9 times, and 10 or more times.

    Each estimate is an actual value from its band, with a relative rank error of at most
    1/`accuracy`.
    """
    band = when(col("n3") == 1, "once").when(col("n3") < 10, "few").otherwise("many")
    estimates = percentile_approx(
        "probability", [p / 100 for p in percentiles], accuracy
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        scored_trigrams.where(col("probability").isNotNull() & (col("n3") > 0))
        .groupBy(band.alias("band"))
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .select(
            "band", "n_rows", explode(percentile_map).alias("percentile", "probability")
        )
        .select("band", "percentile", "n_rows", "probability")
    )
