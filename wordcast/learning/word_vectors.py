"""Word vectors from a randomised factorisation of the word-by-neighbour matrix.

The method is subspace iteration (Halko, Martinsson and Tropp, 2011). Each matrix product is a
join and a partially aggregated sum, so no task ever holds all the neighbours of a frequent word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    sqrt,
    transform,
    xxhash64,
)

from wordcast.operators.counts import count_unigrams
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.neighbours import NEIGHBOUR_KEYS, count_neighbours
from wordcast.runtime.scratch import materialize

_NEGLIGIBLE_VARIANCE = 1e-13


def train_word_vectors(
    trigrams: DataFrame, size: int, min_count: int = 5, iterations: int = 2
) -> DataFrame:
    """Return `word`, `unigram_count` and a unit `vector` for words seen at least `min_count` times."""
    words = count_unigrams(trigrams).where(col("unigram_count") >= min_count)
    matrix = materialize(_weighted_matrix(trigrams, words))
    random_init = (expr(f"xxhash64({axis}, word) / pow(2, 63)") for axis in range(size))
    vectors = words.select("word", array(*random_init).alias("vector"))
    for _ in range(iterations):
        features = _weighted_sums(
            skew_safe_join(matrix, vectors, ["word"]), "feature", size
        )
        vectors = _weighted_sums(
            skew_safe_join(matrix, features, ["feature"]), "word", size
        )
        vectors = _whiten(materialize(vectors), size)
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    return (
        words.join(vectors.withColumn("length", norm), "word")
        .withColumn("vector", transform("vector", lambda x: x / col("length")))
        .drop("length")
    )


def _weighted_matrix(trigrams: DataFrame, words: DataFrame) -> DataFrame:
    """Scale counts by both marginals and take the square root, to down-weight frequent words."""
    feature = xxhash64(*NEIGHBOUR_KEYS).alias("feature")
    counts = materialize(count_neighbours(trigrams).select("word", feature, "n"))
    entries = skew_safe_join(counts, words, ["word"], "left_semi")
    for key in ("word", "feature"):
        entries = skew_safe_join(
            entries, counts.groupBy(key).agg(F.sum("n").alias(f"{key}_total")), [key]
        )
    weight = sqrt(col("n") / sqrt("word_total") / sqrt("feature_total"))
    return entries.select("word", "feature", weight.alias("weight"))


def _weighted_sums(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sum `weight` times `vector` per key."""
    sums = (expr(f"sum(weight * vector[{axis}])") for axis in range(size))
    return df.groupBy(key).agg(array(*sums).alias("vector"))


def _whiten(vectors: DataFrame, size: int) -> DataFrame:
    """Decorrelate and rescale the dimensions, using their `size` by `size` Gram matrix."""
    entries = vectors.select(
        "word", "vector", posexplode("vector").alias("axis", "weight")
    )
    gram = np.zeros((size, size))
    for axis, row in _weighted_sums(entries, "axis", size).collect():
        gram[axis] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > _NEGLIGIBLE_VARIANCE * eigenvalues.max()
    whitening_matrix = eigenvectors / np.sqrt(
        np.where(is_significant, eigenvalues, np.inf)
    )
    whitening_df = vectors.sparkSession.createDataFrame(
        pa.table(
            {
                "axis": np.arange(size, dtype=np.int32),
                "vector": whitening_matrix.tolist(),
            }
        )
    )
    return _weighted_sums(
        entries.drop("vector").join(broadcast(whitening_df), "axis"), "word", size
    )
