"""Mine hard negatives for contrastive training: other-label rows that score close to a positive.

The search is exact and makes two passes over one materialized index. The first pass finds each
anchor's positives. Each positive defines a score window just below its own score, and the second
pass finds the top-scoring rows with other labels in that window. Blocks of anchors are compared
with index shards, and `score_windows` uses angular bounds to prune rows outside every window.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    rint,
    size,
    struct,
    transform,
)

from wordcast.llm import score_windows
from wordcast.llm.directions import is_finite, pack_tiles, shard_by_direction
from wordcast.llm.shelves import map_shard_pairs, write_tile_shards
from wordcast.operators.ranking import top_k
from wordcast.runtime.scratch import materialize, release

_FULL_SCORE_RANGE = (1 - 2**63, 2**63 - 1)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: float = 256,
    n_positives: int = 5,
    n_negatives: int = 5,
    score_ratios: tuple[float, float] = (0.8, 1.0),
    tile_rows: int = 1024,
    block_anchors: int = 4096,
) -> DataFrame:
    """Return `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    Each element `x` is quantized to `floor(scale * x)`, and a row's score is its integer inner
    product with the anchor. Rows are ranked by descending score, then ascending id. An anchor's
    positives are the top `n_positives` other rows with the same label. A positive's negatives are
    the top `n_negatives` rows with a different label and a score between the two `score_ratios`
    times the positive's score, inclusive; `rank` starts at 1. Positives without negatives are
    omitted.

    Ids and labels must be integers. Rows with a null id, label or vector, or a null or non-finite
    element, are excluded, and vectors of different dimensions are never compared. Duplicate rows
    are treated as separate rows, so they can be each other's positives. Other columns are ignored,
    and empty input gives an empty result. The job fails rather than let a score overflow 64 bits.
    `tile_rows` and `block_anchors` limit per-task memory and do not affect the results.
    """
    vector = col(vector_col).cast("array<double>")
    quantized_df = materialize(
        vectors.where(is_finite(vector))
        .select(
            col(id_col).cast("long").alias("id"),
            col(label_col).cast("long").alias("label"),
            transform(vector, lambda x: _floor_as_double(x * scale)).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .dropna(subset=["id", "label"])
        .withColumn("row", monotonically_increasing_id())
    )
    index = shard_by_direction(
        quantized_df, tile_rows, score_windows.ROW_TILE_SCHEMA, score_windows.pack_rows
    )
    search_top_k = partial(_top_k_per_window, index, block_anchors)
    anchors = quantized_df.where("is_anchor")

    positive_queries = anchors.withColumn(
        "windows", array(array(*map(lit, _FULL_SCORE_RANGE)))
    )
    positives = search_top_k(
        positive_queries, same_label=True, k=n_positives
    ).selectExpr(
        "anchor",
        "rank_no - 1 AS window_no",
        "id AS positive_id",
        "score AS positive_score",
    )
    negative_queries = anchors.join(
        _negative_score_ranges(positives, score_ratios), "row"
    )
    negatives = search_top_k(negative_queries, same_label=False, k=n_negatives)
    release(index)

    return (
        negatives.join(positives, ["anchor", "window_no"])
        .join(anchors.selectExpr("row AS anchor", "id AS anchor_id"), "anchor")
        .select(
            "anchor_id",
            "positive_id",
            col("rank_no").alias("rank"),
            col("id").alias("negative_id"),
            "positive_score",
            col("score").alias("negative_score"),
        )
    )


def _floor_as_double(x: Column) -> Column:
    """Return the floor as a double, since Spark's `floor` saturates at the maximum long value."""
    return rint(x) - (rint(x) > x).cast("int")


def _negative_score_ranges(
    positives: DataFrame, ratios: tuple[float, float]
) -> DataFrame:
    """Collect the inclusive score range for each positive's negatives, grouped by anchor `row`."""
    low, high = (col("positive_score") * lit(Decimal(str(ratio))) for ratio in ratios)
    window = array(ceil(low).cast("long"), floor(high).cast("long"))
    sorted_windows = array_sort(
        collect_list(struct("window_no", window.alias("window")))
    )
    return positives.groupBy(col("anchor").alias("row")).agg(
        sorted_windows["window"].alias("windows")
    )


def _top_k_per_window(
    index: DataFrame, block_anchors: int, anchors: DataFrame, same_label: bool, k: int
) -> DataFrame:
    """Materialize `anchor, window_no, id, score, rank_no` for the top `k` rows per score window."""
    anchors = materialize(anchors.withColumns({"dim": size("vector"), "cell": lit(0)}))
    partitioned_df = anchors.repartition(
        anchors.count() // block_anchors + 1
    ).sortWithinPartitions("dim")
    tiles = pack_tiles(
        partitioned_df,
        block_anchors,
        score_windows.ANCHOR_TILE_SCHEMA,
        score_windows.pack_anchors,
    )
    anchor_shards = write_tile_shards(tiles, tiles_per_shelf=1)
    search_fn = partial(score_windows.search, same_label, k)
    matches = map_shard_pairs(
        anchor_shards, index, score_windows.MATCH_SCHEMA, search_fn
    )
    top_matches = materialize(
        top_k(matches, ["anchor", "window_no"], [desc("score"), "id"], k)
    )
    release(anchors, anchor_shards)
    return top_matches
