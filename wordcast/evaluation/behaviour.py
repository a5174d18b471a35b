"""Model diagnostics that need no test data: branching factors, PageRank and greedy walks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    split,
    struct,
    when,
)

from wordcast.operators.counts import count_bigrams
from wordcast.operators.joins import skew_safe_join, repeated_lookup
from wordcast.operators.keys import CONTEXT_KEYS, BIGRAM_KEYS
from wordcast.operators.model import best_words, filter_positive_probabilities
from wordcast.runtime.scratch import materialize, materialize_with_totals, release


def context_profiles(model: DataFrame) -> DataFrame:
    """Return each context's next-word count, probability mass and effective branching factor."""
    p = col("probability")
    mass = F.sum("probability")
    n_next = count("*")
    branching_factor = exp(log(mass) - F.sum(p * log(p)) / mass)
    return (
        filter_positive_probabilities(model)
        .groupBy(*CONTEXT_KEYS)
        .agg(
            n_next.alias("n_next"),
            mass.alias("mass"),
            (F.max(p) / mass).alias("best_share"),
            greatest(least(branching_factor, n_next), lit(1.0)).alias("branching"),
        )
    )


def compute_word_pagerank(
    trigrams: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Return each word's PageRank in the bigram graph, with edges weighted by count.

    Ranks always sum to 1, so any mass not propagated along an edge (teleportation and dangling
    nodes) is redistributed uniformly. Each iteration needs only that scalar besides its join.
    """
    bigrams = materialize(count_bigrams(trigrams))
    outgoing_totals = bigrams.groupBy("left_word").agg(
        F.sum("bigram_count").alias("outgoing")
    )
    weight = damping * col("bigram_count") / col("outgoing")
    words = materialize(
        bigrams.select(explode(array(*BIGRAM_KEYS)).alias("word")).distinct()
    )
    # Zero-weight self-loops keep words with no incoming edges in the result.
    edges = materialize(
        skew_safe_join(bigrams, outgoing_totals, ["left_word"])
        .select(*BIGRAM_KEYS, weight)
        .union(words.select("word", "word", lit(0.0)))
        .toDF("word", "target", "weight")
    )
    n_words = max(words.count(), 1)
    ranks = words.withColumn("share", lit(1 / n_words))
    last_materialized = words
    with repeated_lookup(edges, "word") as join_edges:
        for _ in range(iterations):
            contributions, (propagated_mass,) = materialize_with_totals(
                join_edges(ranks)
                .groupBy(col("target").alias("word"))
                .agg(F.sum(col("share") * col("weight")).alias("share")),
                F.sum("share"),
            )
            ranks = contributions.withColumn(
                "share", col("share") + (1 - propagated_mass) / n_words
            )
            release(last_materialized)
            last_materialized = contributions
    release(bigrams, edges)
    return ranks


def classify_greedy_walks(model: DataFrame) -> DataFrame:
    """Classify each context's greedy walk as terminating or cycling, and count its steps.

    Walks have no length limit. Each iteration self-joins the walks to double their length
    (pointer jumping), so the number of iterations is logarithmic in the longest walk.
    """
    edges = materialize(
        best_words(model).select(
            concat_ws(" ", "w1", "w2").alias("start"),
            concat_ws(" ", "w2", "best_word").alias("end"),
        )
    )
    walks = _count_steps_to_end_or_cycle(edges, _find_cycles(edges))
    context = split("start", " ")
    return walks.select(
        *(get(context, index).alias(name) for index, name in enumerate(CONTEXT_KEYS)),
        when(col("loop_length").isNull(), "dead_end").otherwise("loop").alias("fate"),
        (col("n_steps") + coalesce("loop_length", lit(0))).alias("n_steps"),
        "loop_length",
    )


def _join_next_walk(walks: DataFrame, successors: DataFrame, how: str) -> DataFrame:
    """Join each walk to the successor that starts at its `end`, as the struct column `next`."""
    next_walks = successors.select(
        "start", struct(*successors.drop("start").columns).alias("next")
    )
    return skew_safe_join(walks, next_walks, {"end": "start"}, how)


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Return each context that lies on a cycle as `start`, with the cycle's `loop_length`.

    Walks with no successor or no predecessor are pruned until only cycles remain. Each walk also
    propagates the minimum context that it visits, which converges to a label for its cycle.
    """
    walks = edges.withColumn("lowest", col("start"))
    n_walks = walks.count()
    while True:
        reachable = walks.join(
            walks.select(col("end").alias("start")).distinct(), "start", "semi"
        )
        doubled = _join_next_walk(reachable, walks, "inner").select(
            "start",
            "next.end",
            least("lowest", "next.lowest").alias("lowest"),
            (col("next.lowest") < col("lowest")).alias("renamed"),
        )
        previous_walks = walks
        walks, (n_remaining, n_label_changes) = materialize_with_totals(
            doubled, count("*"), count_if("renamed")
        )
        release(previous_walks)
        if n_remaining == n_walks and not n_label_changes:
            break
        n_walks = n_remaining
    cycle_lengths = walks.groupBy("lowest").agg(count("*").alias("loop_length"))
    return skew_safe_join(walks, cycle_lengths, ["lowest"]).select(
        "start", "loop_length"
    )


def _count_steps_to_end_or_cycle(edges: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return each context's `n_steps` to a terminal context or to a cycle of `loop_length`."""

    def null_if_on_cycle(value: Column) -> Column:
        return when(col("loop_length").isNull(), value)

    walks = materialize(
        edges.join(cycles, "start", "left").select(
            "start",
            null_if_on_cycle(col("end")).alias("end"),
            col("loop_length").isNull().cast("bigint").alias("n_steps"),
            "loop_length",
        )
    )
    is_finished = col("end").isNull()
    while not (active_walks := walks.where(~is_finished)).isEmpty():
        n_steps = (col("n_steps") + coalesce("next.n_steps", lit(0))).alias("n_steps")
        doubled = _join_next_walk(active_walks, walks, "left")
        doubled = doubled.select("start", "next.end", n_steps, "next.loop_length")
        previous_walks = walks
        walks = materialize(walks.where(is_finished).union(doubled))
        release(previous_walks)
    return walks
