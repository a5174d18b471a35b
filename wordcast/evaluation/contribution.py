"""Leave-one-group-out ablation that measures each corpus group's contribution to the model.

The reduced models are never built. Their counts are the full counts minus the excluded group's, so
each test trigram looks up both once and is then scored for every group in place. Groups are batched
into fixed-size blocks to bound row size, and scores are partially aggregated before the shuffle.
Test trigrams that differ only in words that cannot affect their score are merged before scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exp,
    explode,
    expr,
    log,
    map_from_entries,
    map_keys,
    size,
    struct,
    when,
)

from wordcast.functions import smoothing
from wordcast.operators.counts import count_bigrams, total_count, count_unigrams
from wordcast.operators.joins import skew_safe_join, disable_broadcast
from wordcast.operators.keys import (
    CONTEXT_KEYS,
    LAST_BIGRAM_KEYS,
    BIGRAM_KEYS,
    TRIGRAM_KEYS,
)
from wordcast.operators.ranking import with_global_index
from wordcast.operators.stats import ALL_COUNT_COLUMNS
from wordcast.runtime.scratch import materialize

_GROUPS_PER_BLOCK = 32


def leave_one_out(counts: DataFrame, by: str, test_trigrams: DataFrame) -> DataFrame:
    """For each value of `by`, compare the full model with the model that excludes that group.

    `counts` must be materialized, with a positive `n3` per group and trigram. `n_lost_trigrams`
    counts the trigrams unique to the group, and `n_lost_tests` the test occurrences that end in a
    word unique to it. Both perplexities are computed over the remaining `n_scored` occurrences,
    and are null if there are none.
    """
    groups = materialize(with_global_index(total_count(counts, [by]), [by], "part"))
    group_counts = skew_safe_join(counts, groups.drop("c0"), [by]).drop(by)
    # Both sides are unique per trigram, so the join can reuse their aggregations' partitioning.
    trigrams = materialize(
        _aggregate_group_counts(group_counts, TRIGRAM_KEYS, "n3").join(
            test_trigrams, list(TRIGRAM_KEYS), "full"
        )
    )

    lost_counts = trigrams.groupBy(col("sole_part").alias("part")).agg(
        count("*").alias("n_lost_trigrams")
    )
    scored = _with_group_counts(
        trigrams.dropna(subset="times").drop("sole_part"), group_counts, groups
    )
    scored = scored.withColumn("full", _log_score())
    paired_scores = _subtract_group_counts(scored).withColumn("reduced", _log_score())
    in_vocabulary = col("n1") > 0
    occurrences = col("times")
    n_scored = F.sum(when(in_vocabulary, occurrences))
    metrics = paired_scores.groupBy("part").agg(
        F.sum(when(~in_vocabulary, occurrences)).alias("n_lost_tests"),
        n_scored.alias("n_scored"),
        *(
            exp(
                -F.sum(when(in_vocabulary, occurrences * col(variant))) / n_scored
            ).alias(f"{variant}_perplexity")
            for variant in ("full", "reduced")
        ),
    )
    report = (
        groups.join(lost_counts, "part", "left")
        .join(metrics, "part", "left")
        .drop("part", "c0")
    )
    return report.fillna(0, ["n_lost_trigrams", "n_lost_tests", "n_scored"])


def _log_score() -> Column:
    return log(smoothing.probability(smoothing.divide_or_zero))


def _with_group_counts(
    test_trigrams: DataFrame, group_counts: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add the six counts and per-block `own_` group counts to trigrams ending in a known word.

    `test_trigrams` must already be joined to the trigram-level `_aggregate_group_counts` output.
    The score of an unseen trigram does not use the context count, so those rows skip that lookup
    and are aggregated by their last bigram. Unigrams have the largest count maps and are joined
    last.
    """
    bigrams = _aggregate_group_counts(
        count_bigrams(group_counts, ["part"]), BIGRAM_KEYS, "bigram_count"
    )
    unigrams = _aggregate_group_counts(
        count_unigrams(group_counts, ["part"]), ["word"], "unigram_count"
    )
    last_block = max(groups.count() - 1, 0) // _GROUPS_PER_BLOCK
    block_ids = explode(expr(f"sequence(0L, {last_block}L)"))

    def join_counts(
        df: DataFrame, count_col: str, lookup: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        lookup = disable_broadcast(
            lookup.drop("sole_part").toDF(*keys, "total", "by_block")
        )
        return _extract_block_counts(
            skew_safe_join(df, lookup, keys, "left"), count_col
        )

    seen = _extract_block_counts(
        test_trigrams.dropna(subset="total").withColumn("block", block_ids), "n3"
    )
    unseen = (
        test_trigrams.where("total IS NULL")
        .groupBy(*LAST_BIGRAM_KEYS)
        .agg(F.sum("times").alias("times"))
    )
    df = join_counts(seen, "c2", bigrams, CONTEXT_KEYS).drop("w1")
    df = df.unionByName(unseen.withColumn("block", block_ids), allowMissingColumns=True)
    df = join_counts(df, "n2", bigrams, LAST_BIGRAM_KEYS)
    df = join_counts(df, "c1", unigrams, ["w2"]).drop("w2")
    df = join_counts(df, "n1", unigrams, ["w3"]).drop("w3")
    totals = materialize(
        _aggregate_group_counts(groups, [], "c0").select("total", explode("by_block"))
    )
    df = skew_safe_join(df, broadcast(totals.toDF("c0", "block", "own_c0")), ["block"])
    return df.fillna(0, list(ALL_COUNT_COLUMNS)).where("n1 > 0")


def _extract_block_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Rename `total` to `count_col` and extract the group counts for each row's block."""
    df = df.withColumn(f"own_{count_col}", expr("by_block[block]"))
    return df.withColumnRenamed("total", count_col).drop("by_block")


def _subtract_group_counts(test_trigrams: DataFrame) -> DataFrame:
    """Explode each row to one per group (`part`) in its block and subtract that group's counts."""
    reduced_counts = {
        name: expr(f"{name} - coalesce(own_{name}[part], 0)")
        for name in ALL_COUNT_COLUMNS
    }
    return test_trigrams.withColumn("part", explode(map_keys("own_c0"))).withColumns(
        reduced_counts
    )


def _aggregate_group_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return each key's `total`, its `sole_part` if any, and a `by_block` map of group counts.

    `counts` has one row per key and group, so there are no hot keys and both aggregations share
    one shuffle.
    """
    block = expr(f"part div {_GROUPS_PER_BLOCK}").alias("block")
    partitioned = counts.repartition(*keys) if keys else counts
    block_counts = partitioned.groupBy(block, *keys).agg(
        map_from_entries(collect_list(struct("part", count_col))).alias("by_part"),
        F.sum(count_col).alias("total"),
        F.min("part").alias("part"),
    )
    return block_counts.groupBy(*keys).agg(
        F.sum("total").alias("total"),
        map_from_entries(collect_list(struct("block", "by_part"))).alias("by_block"),
        when(F.sum(size("by_part")) == 1, F.min("part")).alias("sole_part"),
    )
