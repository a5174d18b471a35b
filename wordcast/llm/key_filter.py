"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, expr

from wordcast.llm.batches import row_key, unique_column_name
from wordcast.runtime.shipping import ship_package

MAX_BLOCKS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter with 64-bit blocks.

    A key's low bits select the block, and its high bits select four bits within that block.
    """

    blocks: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask that is true for every inserted key and for occasional false positives."""
        blocks = self.blocks[keys & (len(self.blocks) - 1)]
        present = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            present &= blocks >> ((keys >> shift) & 63)
        return present.astype(bool)


def broadcast_bloom_filter(df: DataFrame, hash_col: str) -> Broadcast[KeyBloomFilter]:
    """Build and broadcast a Bloom filter over a column of 64-bit hashes.

    The filter is capped at 32 MB. Very large key sets raise the false positive rate, but there are
    never false negatives.
    """
    n_blocks = min(MAX_BLOCKS, 8 << df.count().bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {n}) & 63))" for n in _BIT_SHIFTS
    )
    nonzero_blocks = (
        df.groupBy(col(hash_col).bitwiseAND(n_blocks - 1).alias("block"))
        .agg(bit_or(expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(KeyBloomFilter(blocks))


def drop_listed_documents(
    docs: DataFrame, drop_list: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop documents that match the stored `drop_list` on `id, row_key`, preserving all columns.

    Only documents that hit the Bloom filter enter the anti join, so the rest of the corpus is
    never shuffled, regardless of the size of the list.
    """
    ship_package(docs.sparkSession)
    bloom_filter = broadcast_bloom_filter(drop_list, "row_key")

    @arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.value.may_hold(keys.to_numpy()))

    key = row_key(id_col, text_col)
    drop_id_col = unique_column_name()
    drop_key_col = unique_column_name()
    join_condition = col(id_col).eqNullSafe(col(drop_id_col)) & (
        key == col(drop_key_col)
    )
    drop_keys = drop_list.select("id", "row_key").toDF(drop_id_col, drop_key_col)
    false_positives = docs.where(might_contain(key)).join(
        drop_keys, join_condition, "left_anti"
    )
    return docs.where(~might_contain(key)).union(false_positives)
