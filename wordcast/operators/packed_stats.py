"""Bigram and unigram counts for raw-text trigrams, using two shuffles of compressed `blocks`.

Each trigram is exploded into one contribution row per word, which also records the preceding
word. Grouping contributions by word gives its unigram count and the counts of the bigrams that
end in it. The full trigram is attached to its middle word's row in the first shuffle and to its
last word's row in the second, which avoids joining a bigram table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, struct, when

from wordcast.operators import blocks
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.runtime.scratch import materialize

_SAMPLES_PER_BUCKET = 60


def with_pooled_counts(
    trigrams: DataFrame, by: Sequence[str], n_contributions: int
) -> DataFrame:
    """Add `c1`, `c2`, `n1` and `n2` to a materialized table of `by`, three non-null words and `n3`.

    Hot words and bigrams, those that would fill half a bucket, are pre-aggregated and broadcast
    so their contributions can be spread across buckets; there are at most about two per bucket.
    Sampling is only used to detect hot keys and does not affect any count.
    """
    count_keys = {"word_count": [*by, "word"], "pair_count": [*by, "word", "left_word"]}
    sample = trigrams.sample(
        min(_SAMPLES_PER_BUCKET / blocks.ROWS_PER_BUCKET, 1.0), seed=0
    )
    sampled_contributions = materialize(_explode_contributions(sample, "w2", "w3"))
    hot_key_counts = {
        count_col: _count_hot_keys(
            _explode_contributions(trigrams, "w2", "w3"),
            sampled_contributions,
            keys,
            count_col,
        )
        for count_col, keys in count_keys.items()
    }
    is_hot_word, is_hot_bigram = (
        col(count_col).isNotNull() for count_col in count_keys
    )
    bucket_key = [
        *map(col, count_keys["word_count"]),
        when(is_hot_word, col("left_word")),
        when(is_hot_word & is_hot_bigram, col("third_word")),
    ]

    def with_counts(
        df: DataFrame, word_cols: Sequence[str], count_cols: Sequence[str]
    ) -> DataFrame:
        contributions = _explode_contributions(df, *word_cols[1:])
        for count_col, keys in count_keys.items():
            contributions = skew_safe_join(
                contributions, broadcast(hot_key_counts[count_col]), keys, "left"
            )
        counted = blocks.per_bucket(
            contributions,
            bucket_key,
            n_contributions,
            partial(_compute_bucket_counts, by=by),
        )
        renames = zip(
            ("left_word", "word", "third_word", *count_keys),
            (*word_cols, *count_cols),
            strict=True,
        )
        return counted.withColumnsRenamed(dict(renames))

    with_context_counts = with_counts(trigrams, ("w1", "w2", "w3"), ("c1", "c2"))
    return with_counts(with_context_counts, ("w2", "w3", "w1"), ("n1", "n2"))


def _explode_contributions(
    trigrams: DataFrame, anchor_col: str, third_word_col: str
) -> DataFrame:
    """Return one row per word. Only the `anchor_col` row has `third_word` and any earlier counts."""
    payload_cols = {
        "third_word": third_word_col,
        **{name: name for name in ("c1", "c2") if name in trigrams.columns},
    }
    contributions = [
        struct(
            (col(left_col) if left_col else lit(None).cast("string")).alias(
                "left_word"
            ),
            col(word_col).alias("word"),
            *(
                when(lit(word_col == anchor_col), col(source)).alias(name)
                for name, source in payload_cols.items()
            ),
        )
        for left_col, word_col in zip((None, *TRIGRAM_KEYS), TRIGRAM_KEYS, strict=False)
    ]
    passthrough_cols = [
        name for name in trigrams.columns if name not in (*TRIGRAM_KEYS, *payload_cols)
    ]
    return trigrams.select(*passthrough_cols, inline(array(*contributions)))


def _count_hot_keys(
    credits: DataFrame, sample: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    hot_keys = (
        sample.groupBy(*keys).count().where(2 * col("count") >= _SAMPLES_PER_BUCKET)
    )
    hot_contributions = skew_safe_join(
        credits, broadcast(hot_keys.drop("count")), keys, "left_semi"
    )
    return materialize(
        hot_contributions.groupBy(*keys).agg(F.sum("n3").alias(count_col))
    )


def _compute_bucket_counts(credits: pa.Table, by: Sequence[str]) -> pa.Table:
    """Return the contribution rows that hold a full trigram, with their null counts filled in."""
    has_trigram = pc.is_valid(credits["third_word"]).to_numpy()
    trigram_rows = credits.filter(has_trigram)
    n3_values = credits["n3"].to_numpy()
    group_ids = np.zeros(len(credits), np.int64)
    for count_col, columns in (
        ("word_count", [*by, "word"]),
        ("pair_count", ["left_word"]),
    ):
        for column in columns:
            group_ids = _factorize(
                pa.array(group_ids << 32 | _factorize(credits[column].combine_chunks()))
            )
        sums = np.zeros(len(credits), np.int64)
        np.add.at(sums, group_ids, n3_values)
        counts = pc.coalesce(
            trigram_rows[count_col], pa.array(sums[group_ids[has_trigram]])
        )
        trigram_rows = trigram_rows.set_column(
            trigram_rows.column_names.index(count_col), count_col, counts
        )
    return trigram_rows


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode each distinct value, including null, as an integer id."""
    return (
        values.dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
