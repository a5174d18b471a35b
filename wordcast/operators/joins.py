"""Many-to-one joins for tables with heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wordcast.runtime.scratch import materialize, release

ROWS_PER_SALT = 20_000
_MIN_ROWS_PER_PARTITION = 25_000


def skew_safe_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table with few rows per key, splitting hot keys across tasks.

    `on` lists shared column names or maps columns of `rows` to columns of `lookup`; the latter
    are dropped. Key comparison is null-safe. `condition` is an optional extra join predicate.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small at runtime, and otherwise
    splits skewed partitions of `rows`. However, it skips the split when the join shares its
    partitioning with the previous or next step, as in "count by word, then join by word". To
    avoid that, the join also matches on a hash of the key, seeded with the names of the added
    columns. This gives the join its own partitioning and also avoids most string comparisons
    in the sort-merge join.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    for left_key, right_key in keys.items():
        if rows.schema[left_key].dataType != lookup.schema[right_key].dataType:
            raise TypeError(
                f"join keys {left_key} and {right_key} must have one type to hash alike"
            )
    aliases = {right_key: f"_key_{right_key}" for right_key in keys.values()}
    seed = crc32(
        " ".join(name for name in lookup.columns if name not in aliases).encode()
    )
    left_keys, right_keys = (
        [f"`{name}`" for name in side] for side in (keys, aliases.values())
    )
    predicates = [
        f"xxhash64({seed}, {', '.join(left_keys)}) = xxhash64({seed}, {', '.join(right_keys)})",
        *(
            f"{left_key} <=> {right_key}"
            for left_key, right_key in zip(left_keys, right_keys, strict=True)
        ),
    ]
    join_condition = expr(" AND ".join(predicates))
    if condition is not None:
        join_condition &= condition
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for the next join of `df`, regardless of size estimates.

    Spark estimates a materialized table's size from its compressed files, even after an explode,
    so an automatic broadcast can exhaust the heap. Skewed partitions are still split.
    """
    return df.hint("merge")


@contextmanager
def held_in_place(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache a materialized table, partitioned and sorted by `keys`, for reuse across iterations.

    Partitions lost to an executor failure are recomputed from the materialized table. AQE does
    not coalesce cached partitions, so small tables are given fewer partitions up front.
    """
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(max_partitions, rows.count() // _MIN_ROWS_PER_PARTITION + 1)
    cached = rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Shuffle a materialized table once and yield a function that joins it to lookups on `key`.

    `rows` is not reshuffled, so hot keys are salted up front: each is split into groups of about
    `rows_per_salt` rows, and the matching lookup row is replicated for every salt value.
    """
    n_salts = coalesce("_salts", lit(1))
    hot_keys = materialize(
        rows.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .where(col("_salts") > 1)
    )
    has_hot_keys = not hot_keys.isEmpty()

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        if not has_hot_keys:
            return df
        return (
            skew_safe_join(df, hot_keys, [key], "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    join_keys = [key, "_salt"] if has_hot_keys else [key]
    row_salt = pmod(xxhash64(*rows.columns), n_salts)
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    with held_in_place(with_salt(rows, row_salt), join_keys) as cached:
        yield lambda lookup: cached.join(
            with_salt(lookup, exploded_salts), join_keys
        ).drop("_salt")
    release(hot_keys)
