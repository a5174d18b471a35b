"""Ranks, row indexes and running aggregates that avoid processing a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Keep the first `k` rows of each group, with a 1-based rank in `rank_no`.

    Spark pushes a window group limit of up to 1,000 below the shuffle, so even the largest group
    sends at most `k` rows per map task. For larger `k`, ranks are computed over range partitions.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_preceding_sums(df, keys, order, {"rank_no": lit(1)}).where(
            col("rank_no") < k
        )
        return ranked.withColumn("rank_no", (col("rank_no") + 1).cast("int"))
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank).where(col("rank_no") <= k)


def top_one(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Keep the first row of each group."""
    return top_k(df, keys, order, 1).drop("rank_no")


def collect_top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    array_cols: Mapping[str, str],
) -> DataFrame:
    """Collect each group's top `k` rows into arrays; `array_cols` maps output to input columns."""
    group_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    array_exprs = {
        name: collect_list(column).over(group_window)
        for name, column in array_cols.items()
    }
    ranked = top_k(df, keys, order, k).withColumns(array_exprs)
    return ranked.where(col("rank_no") == 1).select(*keys, *array_cols)


def with_global_index(
    df: DataFrame, order: SortOrder, index_col: str = "pos"
) -> DataFrame:
    """Add a 0-based global row index in the given order, using a distributed sort.

    The input is materialized first; otherwise sampling the range boundaries would recompute it.
    """
    materialized = materialize(df)
    ordered = materialized.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = with_index_by_block(
        ordered.withColumn("_slice", spark_partition_id()), ["_slice"], index_col
    )
    release(materialized)
    return indexed


def with_index_by_block(
    df: DataFrame, block_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add a 0-based row index, ordered by block key and then by position within the block.

    A block is a run of rows that one task reads in order: a sorted partition or a file split.
    `block_cols` are dropped. Row ids are materialized before reuse, so a task retry cannot
    change them. Only one row per block is moved to a single partition and broadcast.
    """
    materialized = materialize(df.withColumn(index_col, monotonically_increasing_id()))
    block_stats = materialized.groupBy(*block_cols).agg(
        count("*").alias("_rows"), F.min(index_col).alias("_first")
    )
    rows_before = coalesce(
        F.sum("_rows").over(_preceding_rows_window([], block_cols)), lit(0)
    )
    offsets = block_stats.select(
        *block_cols, (rows_before - col("_first")).alias("_shift")
    )
    return (
        materialized.join(broadcast(offsets), list(block_cols))
        .withColumn(index_col, col(index_col) + col("_shift"))
        .drop(*block_cols, "_shift")
    )


def with_preceding_sums(
    df: DataFrame, keys: Sequence[str], order: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add the sum of each value over the group's preceding rows; 0 for the first row."""

    def add(carry: Column, local: Column) -> Column:
        return coalesce(carry, lit(0)) + coalesce(local, lit(0))

    return _with_preceding_aggregates(df, keys, order, values, F.sum, add)


def with_preceding_minima(
    df: DataFrame, keys: Sequence[str], order: SortOrder, values: Mapping[str, Column]
) -> DataFrame:
    """Add the minimum of each value over the group's preceding rows; null for the first row."""
    return _with_preceding_aggregates(df, keys, order, values, F.min, least)


def _with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate over preceding rows in groups of any size; `order` must be unique within a group.

    Rows are range-partitioned evenly, so a hot group spans many partitions. Each partition
    computes a local window aggregate and combines it with the group's carry-over from earlier
    partitions. Only the first group in a partition can have a carry-over, so only those groups
    are pre-aggregated, and the broadcasts hold at most one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    local_keys = ["_slice", *keys]
    preceding_partitions = _preceding_rows_window(keys, ["_slice"])
    boundary_groups = partitioned
    if keys:
        first_keys = (
            partitioned.groupBy("_slice")
            .agg(F.min(struct(*keys)).alias("key"))
            .select("key.*")
        )
        boundary_groups = skew_safe_join(
            partitioned, broadcast(first_keys), keys, "left_semi"
        )
    carry_over = (
        boundary_groups.groupBy(*local_keys)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *local_keys,
            count("*").over(preceding_partitions).alias("_earlier_slices"),
            *(
                aggregate(name).over(preceding_partitions).alias(name)
                for name in values
            ),
        )
        .where(col("_earlier_slices") > 0)
        .drop("_earlier_slices")
    )
    running_aggregates = {
        name: combine(
            col(name), aggregate(value).over(_preceding_rows_window(local_keys, order))
        )
        for name, value in values.items()
    }
    return (
        skew_safe_join(partitioned, broadcast(carry_over), local_keys, "left")
        .withColumns(running_aggregates)
        .drop("_slice")
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
