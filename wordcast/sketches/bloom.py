"""A blocked Bloom filter of trigrams (Putze, Sanders and Singler, 2007), stored as a table.

Each trigram sets eight bits within one 256-bit block, and each block is one row. The filter is
built with an aggregation and probed with a join, so it never has to fit on one machine. At 16
trigrams per 40-byte row, it uses 2.5 bytes per trigram with a false positive rate of about 0.15%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.runtime.versions import VersionedFolder

TRIGRAMS_PER_BLOCK = 16
_LANES = ("lane0", "lane1", "lane2", "lane3")


def write_bloom_filter(trigrams: DataFrame, folder: str) -> None:
    """Build and publish a Bloom filter from a materialized table of distinct trigrams."""
    n_blocks = trigrams.count() // TRIGRAMS_PER_BLOCK + 1
    blocks = (
        _add_hash_columns(trigrams, n_blocks)
        .groupBy("block")
        .agg(*(bit_or(_lane_bitmask(lane)).alias(lane) for lane in _LANES))
    )
    VersionedFolder(trigrams.sparkSession, folder).publish_table(
        blocks, n_blocks=n_blocks
    )


def probe_bloom_filter(trigrams: DataFrame, folder: str) -> DataFrame:
    """Add `maybe_known`, which is false only for trigrams that are definitely not in the filter."""
    filter_folder = VersionedFolder(trigrams.sparkSession, folder)
    probes = _add_hash_columns(trigrams, filter_folder.current().notes["n_blocks"])
    all_bits_set = least(
        *(
            col(lane).bitwiseAND(_lane_bitmask(lane)) == _lane_bitmask(lane)
            for lane in _LANES
        )
    )
    return skew_safe_join(probes, filter_folder.read_table(), ["block"], "left").select(
        *trigrams.columns, coalesce(all_bits_set, lit(False)).alias("maybe_known")
    )


def _add_hash_columns(trigrams: DataFrame, n_blocks: int) -> DataFrame:
    return trigrams.withColumns(
        {
            "block": pmod(xxhash64(*TRIGRAM_KEYS), lit(n_blocks)),
            "pattern": xxhash64(lit("pattern"), *TRIGRAM_KEYS),
        }
    )


def _lane_bitmask(lane: str) -> Column:
    """Return a mask of the two bits a trigram sets in a 64-bit lane, using 12 bits of its hash."""
    offset = 12 * _LANES.index(lane)
    first_bit, second_bit = (
        f"shiftleft(1L, int(shiftright(pattern, {offset + i}) & 63))" for i in (0, 6)
    )
    return expr(f"{first_bit} | {second_bit}")
