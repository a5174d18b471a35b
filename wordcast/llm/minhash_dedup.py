"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further
   work.
2. An LSH forest generates candidate pairs. Each connected component of those pairs is a candidate
   cluster (the `family` column).
3. Each node's full shingle set is compared with its nearest neighbour in the forest, its cluster's
   centre and the most likely match on its rarest shingles. This resolves a group of near-duplicates
   of any size in linear time.
4. In large clusters, the remaining groups go through a prefix-filter join on their rarest shingles.
   Pages built from one template differ in exactly those shingles, so their full sets are not
   shuffled again. Small clusters, and those where the join would cost more, are compared tile by
   tile. Both strategies are exact.
5. The forest tries only some of the pairs under an oversized root (the `crowded` column). All such
   nodes go through the same exact join, which finds the edges between their clusters.

Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from wordcast.llm import batches, components, family_tiles, prefix_filter
from wordcast.llm.batches import Columns
from wordcast.llm.key_filter import broadcast_bloom_filter, drop_listed_documents
from wordcast.llm.lsh_forest import SIGNATURE_SCHEMA, LSHForest
from wordcast.llm.prefix_filter import meets_jaccard_threshold
from wordcast.llm.words import TokenizedTexts
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

DEFAULT_FOREST = LSHForest()
# Per-set overhead in a tile, measured in shingles. This also caps the number of sets per tile.
_SET_OVERHEAD = 512
# Approximate cost of joining two full sets, relative to one comparison in a tile product.
_PAIR_COST = 4000


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    forest: LSHForest = DEFAULT_FOREST,
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `similarity`.

    Returns one row per input row, with `id_col`, the text's `row_key`, `n_shingles`, `component_id`
    (the smallest id in the document's connected component) and `kept` (true for the document with
    that id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle. Null or blank texts have no shingles and match nothing.

    Null ids sort last. If different texts tie for the smallest id, only one is kept; rows with the
    same id and text get the same result. Text is shingled without truncation. Other columns are
    ignored, and empty input returns an empty result.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = batches.select_keyed_texts(docs, id_col, text_col)
    signature_fn = partial(_compute_signatures, forest, shingle_words)
    with_signatures = batches.with_text_columns(
        texts,
        "text",
        f"digest binary, n_shingles long, {SIGNATURE_SCHEMA}",
        signature_fn,
    )
    signatures = materialize(with_signatures.drop("text"))
    sort_key = struct(col("id").isNull().alias("no_id"), "id", "row_key")
    signature_aggs = [first(name).alias(name) for name in ("roots", "paths", "sketch")]
    nodes = materialize(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(sort_key).alias("head"), *signature_aggs)
        .withColumn("node", components.new_node_ids())
    )

    candidates = _build_candidate_clusters(forest.neighbours(nodes, similarity))
    members = _attach_shingle_sets(candidates, nodes, texts, shingle_words)
    edges = _find_similarity_edges(members, threshold, tile_shingles)
    groups = components.with_component_min(
        nodes.select("node", "digest", "head"), edges, "head"
    )
    release(candidates, members)

    representative = coalesce("head", sort_key)
    return skew_safe_join(signatures, groups, ["digest"], "left").select(
        col("id").alias(id_col),
        "row_key",
        "n_shingles",
        representative["id"].alias("component_id"),
        (representative == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **kwargs: object
) -> DataFrame:
    """Keep one row per group found by `find_near_duplicate_groups`, preserving all columns."""
    groups = find_near_duplicate_groups(docs, id_col, text_col, **kwargs)
    duplicate_keys = materialize(
        groups.groupBy(col(id_col).alias("id"), "row_key", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    unique_docs = drop_listed_documents(docs, duplicate_keys, id_col, text_col)
    kept_duplicate_keys = duplicate_keys.where("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    tmp_id_col = batches.unique_column_name()
    tmp_key_col = batches.unique_column_name()
    row_key = batches.row_key(id_col, text_col)
    join_condition = col(id_col).eqNullSafe(col(tmp_id_col)) & (
        row_key == col(tmp_key_col)
    )
    exact_duplicates = docs.join(
        kept_duplicate_keys.select("id", "row_key").toDF(tmp_id_col, tmp_key_col),
        join_condition,
    )
    return unique_docs.union(
        exact_duplicates.dropDuplicates([tmp_id_col, tmp_key_col]).drop(
            tmp_id_col, tmp_key_col
        )
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = TokenizedTexts.of(texts)
    shingle_starts = np.flatnonzero((words.remaining >= width) | (words.position == 0))
    shingles = words.shingles(width)[shingle_starts]
    offsets = np.searchsorted(shingle_starts, words.offsets)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = words.position[shingle_starts] == 0
    is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _compute_signatures(forest: LSHForest, width: int, texts: pa.Array) -> Columns:
    shingles, offsets = _compute_shingle_sets(texts, width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return digests, np.diff(offsets), *forest.sign(shingles, offsets)


def _build_candidate_clusters(neighbours: DataFrame) -> DataFrame:
    """Materialize `node, nearest, centrality, crowded, family` for each LSH candidate node."""
    neighbours = materialize(neighbours)
    pairs = (
        neighbours.where("node != anchor")
        .selectExpr("node AS a", "anchor AS b")
        .distinct()
    )
    clusters = components.connected_components(pairs)
    node_stats = neighbours.groupBy("node").agg(
        max_by("nearest", "closeness").alias("nearest"),
        F.sum("closeness").alias("centrality"),
        bool_or("crowded").alias("crowded"),
    )
    clustered = skew_safe_join(
        node_stats, clusters.toDF("node", "family"), ["node"], "left"
    )
    candidates = materialize(clustered.withColumn("family", coalesce("family", "node")))
    release(neighbours, clusters)
    return candidates


def _attach_shingle_sets(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Materialize the candidates with their `shingles`.

    A Bloom filter avoids re-shingling and shuffling non-candidate texts.
    """
    representatives = nodes.select("node", "head.id", "head.row_key")
    keyed_candidates = materialize(
        skew_safe_join(candidates, representatives, ["node"])
    )
    bloom_filter = broadcast_bloom_filter(keyed_candidates, "row_key")

    def shingle_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in partition:
            keys, first_indices = np.unique(
                batch["row_key"].to_numpy(), return_index=True
            )
            remaining = batch.take(first_indices[bloom_filter.value.may_hold(keys)])
            for text_slice in batches.iter_text_slices(remaining["text"]):
                shingles, offsets = _compute_shingle_sets(text_slice, width)
                rows = remaining[: len(text_slice)]
                remaining = remaining[len(text_slice) :]
                yield rows["id"], rows["row_key"], batches.list_array(offsets, shingles)

    schema = f"id {texts.schema['id'].dataType.simpleString()}, row_key long, shingles array<long>"
    shingle_sets = batches.map_batches(texts, schema, shingle_partition).dropDuplicates(
        ["id", "row_key"]
    )
    members = skew_safe_join(shingle_sets, keyed_candidates, ["id", "row_key"]).drop(
        "id", "row_key"
    )
    members = materialize(members.withColumn("size", size("shingles").cast("long")))
    release(keyed_candidates)
    return members


def _find_similarity_edges(
    members: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return enough edges `a, b` to connect all similar nodes in a cluster or an oversized root."""
    cluster_stats = members.groupBy("family").agg(
        max_by("node", "centrality").alias("centre"),
        (F.sum(col("size") + _SET_OVERHEAD) > tile_shingles).alias("large"),
    )
    member_metadata = materialize(
        skew_safe_join(members.drop("shingles"), cluster_stats, ["family"])
    )
    large_cluster_nodes = member_metadata.where("large AND NOT crowded").select("node")
    indexed_members = members.where("crowded")
    if not large_cluster_nodes.isEmpty():
        indexed_members = indexed_members.union(
            skew_safe_join(members.where("NOT crowded"), large_cluster_nodes, ["node"])
        )
    prefix_index = prefix_filter.build_prefix_index(indexed_members, threshold)

    initial_edges = materialize(
        _verify_pairs(
            _generate_candidate_pairs(member_metadata, prefix_index), members, threshold
        )
    )
    node_components = materialize(
        components.with_component(member_metadata, initial_edges)
    )
    tiled_clusters = materialize(
        _select_clusters_for_tiling(node_components, prefix_index, tile_shingles)
    )
    with_tiling = skew_safe_join(node_components, tiled_clusters, ["family"], "left")

    uses_prefix_join = col("large") & col("largest").isNull()
    group_key = xxhash64("family", when(uses_prefix_join, col("component"))).alias(
        "group"
    )
    prefix_index = materialize(
        skew_safe_join(prefix_index, with_tiling.select("node", group_key), ["node"])
    )
    cross_group_pairs = prefix_filter.find_cross_group_pairs(
        prefix_index, indexed_members, threshold
    )
    edges = (
        initial_edges
        if cross_group_pairs.isEmpty()
        else initial_edges.union(
            _verify_pairs(cross_group_pairs, indexed_members, threshold)
        )
    )

    tiling_strategies = {
        False: family_tiles.links_in_one_tile,
        True: family_tiles.links_across_tiles,
    }
    for (is_multi_tile,) in tiled_clusters.select("several_tiles").distinct().collect():
        selected_nodes = with_tiling.where(
            col("several_tiles") == is_multi_tile
        ).selectExpr(
            "node",
            "family",
            "component = largest AS inner",
            "inner_tiles",
            "outer_tiles",
        )
        shingle_sets = skew_safe_join(
            members.select("node", "shingles"), materialize(selected_nodes), ["node"]
        )
        edges = edges.union(tiling_strategies[is_multi_tile](shingle_sets, threshold))
    return edges


def _generate_candidate_pairs(
    member_metadata: DataFrame, prefix_index: DataFrame
) -> DataFrame:
    """Pair each member with its nearest neighbour, cluster centre and best prefix-index match."""
    best_matches = (
        prefix_index.where("host != node")
        .groupBy("node")
        .agg(expr("max_by(host, slack) AS host"))
    )
    return (
        skew_safe_join(member_metadata, best_matches, ["node"], "left")
        .selectExpr(
            "node AS a", "explode(array_distinct(array(nearest, centre, host))) AS b"
        )
        .where("a != b")
    )


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the pairs `a, b` whose exact Jaccard similarity meets the threshold."""
    for side in "ab":
        shingle_sets = members.select("node", "shingles", "size").toDF(
            side, f"set_{side}", f"size_{side}"
        )
        pairs = skew_safe_join(pairs, shingle_sets, [side])
    intersection_size = size(array_intersect("set_a", "set_b")).cast("long")
    return pairs.where(
        meets_jaccard_threshold(intersection_size, expr("size_a + size_b"), threshold)
    ).select("a", "b")


def _select_clusters_for_tiling(
    node_components: DataFrame, prefix_index: DataFrame, tile_shingles: int
) -> DataFrame:
    """Return the multi-component clusters that fit one tile or are too dense for a prefix join."""
    large_cluster_nodes = node_components.where("large").selectExpr(
        "node", "family", "component AS group"
    )
    pair_counts = prefix_filter.count_candidate_pairs(
        skew_safe_join(prefix_index, large_cluster_nodes, ["node"]), "family"
    )
    unresolved_clusters = (
        node_components.groupBy("family", "large", "component")
        .agg(F.sum(col("size") + _SET_OVERHEAD).alias("room"), count("*").alias("n"))
        .groupBy("family", col("large").alias("several_tiles"))
        .agg(
            F.max(struct("room", "component"))["component"].alias("largest"),
            ceil(F.max("room") / tile_shingles).alias("inner_tiles"),
            ceil((F.sum("room") - F.max("room")) / tile_shingles).alias("outer_tiles"),
            F.sum("n").alias("n_nodes"),
            (F.sum("n") - F.max("n")).alias("n_outer"),
        )
        .where("outer_tiles > 0 AND n_nodes > 2")
    )
    max_join_pairs = col("n_nodes") * greatest(col("n_outer") / _PAIR_COST, lit(1))
    too_dense = col("n_pairs") > max_join_pairs
    return skew_safe_join(unresolved_clusters, pair_counts, ["family"], "left").where(
        ~col("several_tiles") | too_dense
    )
