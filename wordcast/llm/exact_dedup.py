"""Exact text deduplication by progressive filtering, using only built-in Spark functions.

1. Group texts by length. A text with a unique length cannot be a duplicate.
2. Group the remaining texts by length and prefix hash.
3. Compute the full SHA-256 hash only for the remaining candidates, and group by it.

Each stage records its repeated keys in a bounded-size bitmap that the next stage probes while
scanning, so no text is shuffled just to establish that it is unique. A false positive in a bitmap
costs one extra hash and does not affect the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from wordcast.llm.batches import unique_column_name
from wordcast.llm.key_bitmap import MAX_BYTES, KeyBitmap
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release


def mark_duplicate_candidates(
    docs: DataFrame,
    name: str,
    text_col: str = "text",
    prefix_chars: int = 256,
    bitmap_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add a boolean column `name` that is false if a text's length or prefix proves it unique."""
    text = _text_or_empty(text_col)
    length_hash = xxhash64(octet_length(text))
    prefix_hash = xxhash64(octet_length(text), substring(text, 1, prefix_chars))
    keys_df = materialize(
        docs.select(length_hash.alias("length"), prefix_hash.alias("prefix"))
    )

    length_bitmap = KeyBitmap.of_repeated(keys_df, col("length"), bitmap_bytes)
    same_length_df = length_bitmap.mark(keys_df, col("length"), "shared").where(
        "shared"
    )
    prefix_bitmap = KeyBitmap.of_repeated(same_length_df, col("prefix"), bitmap_bytes)
    release(keys_df, length_bitmap.pages)
    return prefix_bitmap.mark(docs, prefix_hash, name)


def exact_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Return every row with its text column replaced by `keep_id`, `group_size` and `kept`.

    Texts are duplicates if they are byte-identical over their full length; null is treated as
    empty. `keep_id` is the largest id in the group, and is null only if all its ids are null. Rows
    tied for that id are all `kept`, and duplicate rows each count towards `group_size`. Other
    columns pass through, but any named like the three output columns are overwritten. Empty input
    gives an empty result. `options` are passed to `mark_duplicate_candidates` and do not affect
    the results.
    """
    candidate_col = unique_column_name()
    digest_col = unique_column_name()
    group_col = unique_column_name()
    marked_df = materialize(
        mark_duplicate_candidates(docs, candidate_col, text_col, **options)
        .withColumn(digest_col, when(col(candidate_col), _full_hash(text_col)))
        .drop(candidate_col, text_col)
    )
    hashed_df = marked_df.where(col(digest_col).isNotNull())
    unique_df = marked_df.where(col(digest_col).isNull())
    group_stats = struct(F.max(id_col).alias("keep_id"), count("*").alias("size"))
    groups_df = (
        hashed_df.groupBy(digest_col)
        .agg(group_stats.alias(group_col))
        .where(col(group_col)["size"] > 1)
    )
    joined_df = skew_safe_join(hashed_df, groups_df, [digest_col], "left").unionByName(
        unique_df, allowMissingColumns=True
    )

    keep_id = coalesce(col(group_col)["keep_id"], col(id_col))
    output_columns = {
        "keep_id": keep_id,
        "group_size": coalesce(col(group_col)["size"], lit(1)),
        "kept": keep_id.eqNullSafe(col(id_col)),
    }
    return joined_df.withColumns(output_columns).drop(digest_col, group_col)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id and all its columns.

    Null text is treated as empty, and empty input gives an empty result. Only duplicate candidates
    are shuffled, and each task sends at most one row per group.
    """
    candidate_col = unique_column_name()
    digest_col = unique_column_name()
    rank_col = unique_column_name()
    marked_df = mark_duplicate_candidates(docs, candidate_col, text_col, **options)
    dedup_window = Window.partitionBy(digest_col).orderBy(desc(id_col))
    deduped_df = (
        marked_df.where(candidate_col)
        .withColumn(digest_col, _full_hash(text_col))
        .withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(digest_col, rank_col)
    )
    return marked_df.where(~col(candidate_col)).union(deduped_df).drop(candidate_col)


def _text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def _full_hash(text_col: str) -> Column:
    return unhex(sha2(_text_or_empty(text_col), 256))
