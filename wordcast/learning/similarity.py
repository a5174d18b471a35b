"""Find all word pairs with similar neighbour sets, without an all-pairs comparison.

This is a prefix-filtered similarity join (Xiao et al., WWW 2008). With every set sorted by
ascending member frequency, two sufficiently similar sets must share a member in their prefixes.
Very common neighbours sort last and therefore never generate candidate pairs. The result is
exact: no qualifying pair is missed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.neighbours import NEIGHBOUR_KEYS, count_neighbours
from wordcast.operators.ranking import with_preceding_sums
from wordcast.runtime.scratch import materialize

WORDS_PER_SALT = 1000
_BITMAP_LANES = 4


def find_similar_pairs(
    trigrams: DataFrame,
    threshold: Fraction = Fraction(3, 10),
    min_size: int = 5,
    words_per_salt: int = WORDS_PER_SALT,
) -> DataFrame:
    """Return pairs of words with `min_size` or more neighbours and Jaccard similarity >= `threshold`."""
    members = _order_set_members(
        materialize(count_neighbours(trigrams).drop("n")), min_size
    )
    candidates = _candidates(members, threshold, min_size, words_per_salt)
    sets = members.select("word", *NEIGHBOUR_KEYS)
    small_members = skew_safe_join(candidates, sets, {"small_word": "word"})
    shared_members = skew_safe_join(
        small_members,
        sets.toDF("large_word", *NEIGHBOUR_KEYS),
        ["large_word", *NEIGHBOUR_KEYS],
        "left_semi",
    )
    n_shared = col("n_shared")
    return (
        shared_members.groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .where(n_shared >= _min_overlap(col("both_sizes"), threshold))
        .select(
            least("small_word", "large_word").alias("word_a"),
            greatest("small_word", "large_word").alias("word_b"),
            n_shared,
            (n_shared / (col("both_sizes") - n_shared)).alias("jaccard"),
        )
    )


def _min_overlap(total_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap two sets need to reach the Jaccard threshold."""
    ratio = threshold / (1 + threshold)
    return ceil(total_size * ratio.numerator / ratio.denominator)


def _min_prefix_matches(overlap: Column) -> Column:
    """Return the minimum number of prefix matches a candidate pair needs.

    Larger sets need more, as they share a few rare members by chance (Wang et al., 2012).
    """
    return 1 + floor(overlap / 8)


def _in_prefix(n_remaining: Column, overlap: Column) -> Column:
    """Check whether a member falls within its set's prefix for the required overlap."""
    return n_remaining > overlap - _min_prefix_matches(overlap)


def _order_set_members(neighbours: DataFrame, min_size: int) -> DataFrame:
    """Add each set's `size` and `bitmap`, and `remain`, the suffix length starting at each member."""
    member_hash = f"xxhash64({', '.join(NEIGHBOUR_KEYS)})"
    lane = expr(f"pmod(shiftright({member_hash}, 6), {_BITMAP_LANES})")
    bit = expr(f"shiftleft(1L, int({member_hash} & 63))")
    bitmap = array(
        *(bit_or(when(lane == i, bit).otherwise(0)) for i in range(_BITMAP_LANES))
    )
    sets = (
        neighbours.groupBy("word")
        .agg(count("*").alias("size"), bitmap.alias("bitmap"))
        .where(col("size") >= min_size)
    )
    frequencies = neighbours.groupBy(*NEIGHBOUR_KEYS).agg(
        count("*").alias("popularity")
    )
    members = skew_safe_join(
        skew_safe_join(neighbours, sets, ["word"]), frequencies, NEIGHBOUR_KEYS
    )
    ranked = with_preceding_sums(
        members, ["word"], ["popularity", *NEIGHBOUR_KEYS], {"n_rarer": lit(1)}
    )
    n_remaining = col("size") - col("n_rarer")
    return ranked.select(
        *NEIGHBOUR_KEYS, "word", "size", "bitmap", n_remaining.alias("remain")
    )


def _candidates(
    members: DataFrame, threshold: Fraction, min_size: int, words_per_salt: int
) -> DataFrame:
    """Return the candidate pairs that pass the prefix and bitmap filters, for exact verification."""

    def select_prefixes(side: str, min_other_size: Column) -> DataFrame:
        required_overlap = _min_overlap(col("size") + min_other_size, threshold)
        renames = {
            name: f"{side}_{name}" for name in ("word", "size", "bitmap", "remain")
        }
        return members.where(
            _in_prefix(col("remain"), required_overlap)
        ).withColumnsRenamed(renames)

    small = select_prefixes("small", col("size"))
    large = select_prefixes("large", lit(min_size))

    # Salt neighbours that still occur in many prefixes, so no single task gets all of a hot key.
    salts = small.groupBy(*NEIGHBOUR_KEYS).agg(
        ceil(count("*") / words_per_salt).alias("salt")
    )
    small = skew_safe_join(small, salts, NEIGHBOUR_KEYS).withColumn(
        "salt", pmod(xxhash64("small_word"), col("salt"))
    )
    large = skew_safe_join(large, salts, NEIGHBOUR_KEYS).withColumn(
        "salt", explode(sequence(lit(0), col("salt") - 1))
    )

    # Bitmap filter: a bit set in only one bitmap implies an unshared member (Sandes et al., 2020).
    total_size = col("small_size") + col("large_size")
    hamming_distance = sum(
        bit_count(get("small_bitmap", i).bitwiseXOR(get("large_bitmap", i)))
        for i in range(_BITMAP_LANES)
    )
    required_overlap = _min_overlap(total_size, threshold)
    is_candidate = (
        _in_prefix(least("small_remain", "large_remain"), required_overlap)
        & (total_size - hamming_distance >= 2 * required_overlap)
        & (struct("small_size", "small_word") < struct("large_size", "large_word"))
    )
    return (
        skew_safe_join(large, small, [*NEIGHBOUR_KEYS, "salt"], condition=is_candidate)
        .groupBy("small_word", "large_word", total_size.alias("both_sizes"))
        .count()
        .where(
            col("count")
            >= _min_prefix_matches(_min_overlap(col("both_sizes"), threshold))
        )
        .drop("count")
    )
