"""Generate candidate pairs for a Jaccard similarity join using prefix filtering.

All sets use the same global ordering, rarest shingle first. For two sets to be similar, their first
common shingle must appear early in both: at a threshold of 0.8, in the first fifth of the larger
set (its probe prefix) and in the first ninth of the smaller (its index prefix). Boilerplate shared
by many documents sorts last, so it only produces candidates if the documents contain little else.
Every filter uses an upper bound on the similarity, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from wordcast.llm.batches import Columns, list_array, map_batches, map_groups
from wordcast.llm.words import find_sorted
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]
_BLOCK_SHINGLES = 1 << 19
_SHINGLE_COUNTS_SCHEMA = "shingles array<long>, counts array<long>"


def meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
):
    """Check the Jaccard threshold in integer arithmetic, given the overlap and summed set sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def build_prefix_index(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the shingles that could be a set's first common shingle with a similar set.

    `sets_df` is a materialized table of `node, size, shingles`. In the result, `rest` is the suffix
    length including this shingle, and `indexed` flags the index prefix. `host` is the node with the
    largest `slack` for this shingle, which makes it the most likely match among the indexed sets.
    """
    probes_df = _compute_probe_prefixes(sets_df, threshold)
    suffix_len, size = col("rest"), col("size")
    slack = (
        suffix_len * threshold.denominator - (size - suffix_len) * threshold.numerator
    )
    hosts_df = (
        probes_df.where("indexed")
        .groupBy("shingle")
        .agg(
            F.min(size).alias("least_size"),
            F.max(struct(slack.alias("slack"), col("node").alias("host"))).alias(
                "best"
            ),
        )
        .select("shingle", "least_size", "best.*")
    )
    prefixes_df = materialize(
        skew_safe_join(probes_df, hosts_df, ["shingle"])
        .where(meets_jaccard_threshold(suffix_len, size + col("least_size"), threshold))
        .where(col("slack") >= size * threshold.numerator)
        .drop("least_size")
    )
    release(probes_df)
    return prefixes_df


def count_candidate_pairs(prefixes_df: DataFrame, key_col: str) -> DataFrame:
    """Return `n_pairs`, the number of cross-group join candidates, for each value of `key_col`."""
    return (
        prefixes_df.groupBy(key_col, "shingle", "group")
        .agg(
            count_if("indexed").alias("n_indexed"), count("*").cast("double").alias("n")
        )
        .groupBy(key_col, "shingle")
        .agg(expr("sum(n_indexed) * sum(n) - sum(n_indexed * n)").alias("n_pairs"))
        .groupBy(key_col)
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )


def find_cross_group_pairs(
    prefixes_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
    sets_per_salt: int = 1000,
) -> DataFrame:
    """Materialize the node pairs `a, b` from different groups that may reach `threshold`.

    `prefixes_df` is the output of `build_prefix_index` for `sets_df`, plus each node's `group`. For
    each shingle, the largest group gets dedicated salts that its own index prefixes are not
    replicated to. This avoids joining a large group with itself.
    """
    n_inner = F.max("count")
    n_outer = F.sum("count") - F.max("count")
    salt_counts_df = (
        prefixes_df.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "group"))["group"].alias("largest"),
            ceil(n_inner / sets_per_salt).alias("inner_salts"),
            ceil(n_outer / sets_per_salt).alias("outer_salts"),
        )
        .where("outer_salts > 0")
    )
    prefixes_df = skew_safe_join(
        prefixes_df.drop("host", "slack"), salt_counts_df, ["shingle"]
    )
    prefixes_df = materialize(
        skew_safe_join(prefixes_df, _compute_parity_bitmaps(sets_df), ["node"])
    )
    probe_salt = (
        "if(group = largest, -1 - pmod(node, inner_salts), pmod(node, outer_salts))"
    )
    index_salts = (
        "explode(sequence(if(group = largest, 0, -inner_salts), outer_salts - 1))"
    )
    index_df = prefixes_df.where("indexed").withColumn("salt", expr(index_salts))
    size_sum = expr("x.size + y.size")
    hamming_distance = sum(
        expr(f"bit_count(x.{name} ^ y.{name})") for name in _PARITY_COLUMNS
    )
    max_overlap = least("x.rest", "y.rest", shiftright(size_sum - hamming_distance, 1))
    pairs_df = materialize(
        index_df.alias("x")
        .join(
            prefixes_df.withColumn("salt", expr(probe_salt)).alias("y"),
            ["shingle", "salt"],
        )
        .where("x.group != y.group AND (x.size, x.node) < (y.size, y.node)")
        .where(meets_jaccard_threshold(max_overlap, size_sum, threshold))
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
        .distinct()
    )
    release(prefixes_df)
    return pairs_df


def _compute_probe_prefixes(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize `node, size, shingle, rest, indexed` for the probe prefix of every set.

    Sets are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and shuffles
    them as arrays to buckets, which return the global counts. Shingles shared by many near
    duplicates are thus shuffled once per block, not once per set, and both blocks and buckets have
    a bounded size.
    """
    n_shingles = sets_df.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(sets_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_shingles // _BLOCK_SHINGLES, n_partitions)
    block = pmod(xxhash64("node"), lit(n_blocks)).alias("block")
    blocked_df = sets_df.select(block, "node", "size", "shingles")

    count_shingles = partial(_count_block_shingles, n_blocks)
    local_counts_df = map_groups(
        blocked_df,
        ["block"],
        f"bucket long, {_SHINGLE_COUNTS_SCHEMA}, block long",
        count_shingles,
    )
    global_counts_df = map_groups(
        local_counts_df,
        ["bucket"],
        f"block long, {_SHINGLE_COUNTS_SCHEMA}",
        _sum_bucket_counts,
    )
    combined_df = blocked_df.unionByName(global_counts_df, allowMissingColumns=True)
    schema = "node long, size long, shingle long, rest long, indexed boolean"
    return materialize(
        map_groups(
            combined_df, ["block"], schema, partial(_extract_prefixes, threshold)
        )
    )


def _count_block_shingles(n_buckets: int, block: pa.Table) -> Columns:
    shingles, counts = np.unique(
        _flatten_to_numpy(block["shingles"]), return_counts=True
    )
    buckets, *lists = _group_by_key(shingles % n_buckets, shingles, counts)
    return buckets, *lists, np.full(len(buckets), block["block"][0].as_py())


def _sum_bucket_counts(bucket: pa.Table) -> Columns:
    """Return, per block, the global counts of its shingles that occur in more than one set."""
    shingles = _flatten_to_numpy(bucket["shingles"])
    shingle_idx = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(shingle_idx, _flatten_to_numpy(bucket["counts"])).astype(
        np.int64
    )[shingle_idx]
    blocks = np.repeat(bucket["block"], pc.list_value_length(bucket["shingles"]))
    return _group_by_key(*(column[totals > 1] for column in (blocks, shingles, totals)))


def _extract_prefixes(threshold: Fraction, block: pa.Table) -> Columns:
    """Sort each set's repeated shingles by descending frequency and keep the rarest as its prefix.

    Shingles unique to one set would sort last, so omitting them does not affect `rest`.
    """
    sets = block.select(["node", "size", "shingles"]).drop_null().combine_chunks()
    shingles, counts = map(
        _flatten_to_numpy, block.select(["shingles", "counts"]).drop_null().columns
    )
    order = np.argsort(shingles)
    shingles, counts = shingles[order], counts[order]
    shingle_idx = find_sorted(shingles, _flatten_to_numpy(sets["shingles"]))
    set_idx = pc.list_parent_indices(sets["shingles"]).to_numpy()[shingle_idx >= 0]
    shingle_idx = shingle_idx[shingle_idx >= 0]
    shingle_idx = shingle_idx[np.lexsort((shingle_idx, -counts[shingle_idx], set_idx))]
    suffix_len = np.arange(len(shingle_idx)) - np.searchsorted(set_idx, set_idx) + 1
    node, size = (sets[name].to_numpy()[set_idx] for name in ("node", "size"))
    columns = (
        node,
        size,
        shingles[shingle_idx],
        suffix_len,
        meets_jaccard_threshold(suffix_len, 2 * size, threshold),
    )
    in_probe_prefix = meets_jaccard_threshold(suffix_len, size + suffix_len, threshold)
    return [column[in_probe_prefix] for column in columns]


def _compute_parity_bitmaps(sets_df: DataFrame) -> DataFrame:
    """Build a bitmap for each set by toggling one bit per shingle.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """

    def build_bitmaps(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in partition:
            shingles = _flatten_to_numpy(batch["shingles"])
            set_idx = pc.list_parent_indices(batch["shingles"]).to_numpy()
            words = np.zeros((len(_PARITY_COLUMNS), len(batch)), np.int64)
            np.bitwise_xor.at(
                words, ((shingles >> 6) % len(words), set_idx), 1 << (shingles & 63)
            )
            yield batch["node"], *words

    schema = ", ".join(f"{name} long" for name in ("node", *_PARITY_COLUMNS))
    return map_batches(sets_df.select("node", "shingles"), schema, build_bitmaps)


def _flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _group_by_key(keys: np.ndarray, *columns: np.ndarray) -> Columns:
    """Return the distinct keys and, for each column, a list array of its values grouped by key."""
    order = np.argsort(keys)
    distinct_keys, starts = np.unique(keys[order], return_index=True)
    offsets = np.append(starts, len(keys))
    return distinct_keys, *(list_array(offsets, column[order]) for column in columns)
