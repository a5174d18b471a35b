"""Cluster words to maximise the mutual information between the classes of adjacent words.

This is the exchange algorithm with all words reassigned in parallel (Uszkoreit and Brants, ACL 2008).
Class assignments stay distributed; only the class bigram matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    desc,
    expr,
)

from wordcast.operators.counts import count_unigrams
from wordcast.operators.joins import repeated_lookup
from wordcast.operators.neighbours import count_neighbours
from wordcast.operators.ranking import with_global_index
from wordcast.runtime.scratch import materialize, release

_UNSEEN_PSEUDOCOUNT = 0.01


def cluster_words(
    trigrams: DataFrame,
    n_classes: int,
    max_iterations: int = 10,
    min_gain: float = 0.05,
) -> DataFrame:
    """Return each `word` with its `unigram_count` and a `class_id` below `n_classes`.

    Classes are initialised round-robin in frequency order. Words are reassigned until the relative
    gain in mutual information between adjacent classes is at most `min_gain`.
    """
    neighbours = materialize(count_neighbours(trigrams))
    words = with_global_index(count_unigrams(trigrams), [desc("unigram_count"), "word"])
    classes = materialize(
        words.select("word", (col("pos") % n_classes).cast("int").alias("class_id"))
    )
    with repeated_lookup(neighbours, "neighbour") as join_neighbours:
        profiles, joint_counts = _class_statistics(join_neighbours, classes, n_classes)
        for _ in range(max_iterations if joint_counts.any() else 0):
            previous_mi = mutual_information(joint_counts)
            new_classes = materialize(_assign_best_classes(profiles, joint_counts))
            release(profiles)
            profiles, joint_counts = _class_statistics(
                join_neighbours, new_classes, n_classes
            )
            gain = mutual_information(joint_counts) - previous_mi
            classes, discarded = (
                (new_classes, classes) if gain > 0 else (classes, new_classes)
            )
            release(discarded)
            if gain <= min_gain * previous_mi:
                break
    release(neighbours, profiles)
    return words.drop("pos").join(classes, "word")


def mutual_information(joint_counts: np.ndarray) -> float:
    """Return the mutual information, in nats, of a matrix of counts."""
    joint_probs = joint_counts / joint_counts.sum()
    independent_probs = np.outer(joint_probs.sum(axis=1), joint_probs.sum(axis=0))
    nonzero = joint_probs > 0
    return float(
        np.sum(
            joint_probs[nonzero]
            * np.log(joint_probs[nonzero] / independent_probs[nonzero])
        )
    )


def _class_statistics(
    join_neighbours: Callable[[DataFrame], DataFrame],
    classes: DataFrame,
    n_classes: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return each word's neighbour counts by class, and the matrix of class bigram counts."""
    profiles = materialize(
        join_neighbours(classes.toDF("neighbour", "neighbour_class"))
        .groupBy("word", "on_left", "neighbour_class")
        .agg(F.sum("n").alias("n"))
    )
    class_bigrams = (
        profiles.where(~col("on_left"))
        .join(classes, "word")
        .groupBy("class_id", "neighbour_class")
        .agg(F.sum("n"))
        .toArrow()
    )
    left, right, counts = (column.to_numpy() for column in class_bigrams.columns)
    joint_counts = np.zeros((n_classes, n_classes))
    joint_counts[left, right] = counts
    return profiles, joint_counts


def _assign_best_classes(profiles: DataFrame, joint_counts: np.ndarray) -> DataFrame:
    """Assign each word to the class that maximises the likelihood of its neighbours' classes."""
    n_classes = len(joint_counts)
    joint_probs = (
        1 - _UNSEEN_PSEUDOCOUNT
    ) * joint_counts / joint_counts.sum() + _UNSEEN_PSEUDOCOUNT / joint_counts.size
    pmi = np.log(
        joint_probs / np.outer(joint_probs.sum(axis=1), joint_probs.sum(axis=0))
    )
    pmi_lookup = profiles.sparkSession.createDataFrame(
        pa.table(
            {
                "on_left": np.repeat([True, False], n_classes),
                "neighbour_class": np.tile(np.arange(n_classes, dtype=np.int32), 2),
                "affinity": np.vstack([pmi, pmi.T]).tolist(),
            }
        )
    )
    scores = array(*(expr(f"sum(n * affinity[{i}])") for i in range(n_classes)))
    best_class = array_position("scores", array_max("scores")) - 1
    return (
        profiles.join(
            broadcast(pmi_lookup), ["on_left", "neighbour_class"]
        )  # 2 rows per class
        .groupBy("word")
        .agg(scores.alias("scores"))
        .select("word", best_class.cast("int").alias("class_id"))
    )
