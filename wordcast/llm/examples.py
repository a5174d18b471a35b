"""Fold assignment and sampling of labelled training examples for text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the id string's CRC-32 modulo `n_folds` equals `fold`; false for null ids."""
    checksum = crc32(col(id_col).cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `text, label` for at most `max_examples` labelled ids, sampled by id hash.

    Rows with a null id, label or text are dropped. An id with several labels or texts yields one
    example, using the maximum of each. Only the sampled ids are broadcast, and only their texts
    are shuffled.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.max("label") > 0).alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    return (
        texts.dropna()
        .join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
