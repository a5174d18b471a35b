"""A prefix-indexed model that keeps lookups small, however many words follow a context.

Each context's words are indexed by a word prefix (the `head` column), as in a burst trie (Heinz,
Zobel and Williams, 2002). A prefix shared by too many words is burst: it stores only their
precomputed top k, and all of its words move down to prefixes that are one character longer. A
word's shortest prefix that is not burst is a leaf, which stores all of its words.

A request looks up every prefix of its `typed_prefix`. Either `typed_prefix` itself is burst and
stores the answer, or one of those prefixes is a leaf that stores every possible completion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    left,
    lit,
    sequence,
    transform,
)

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import get_next_word_order, filter_positive_probabilities
from wordcast.operators.ranking import top_k
from wordcast.prediction.completion import complete_from_model
from wordcast.runtime.files import join_path
from wordcast.runtime.scratch import materialize
from wordcast.streaming.base import DataFrameFactory
from wordcast.streaming.lookup_table import LookupTable

# Prefixes of this length are never burst, which bounds the number of prefixes for long words.
MAX_INDEXED_PREFIX_LENGTH = 16
_LOOKUP_KEY = (*CONTEXT_KEYS, "head")


class CompletionTable:
    """Lookup table of top-`k` completions. `model` is called only if `folder` lacks the table.

    A prefix is burst when it has more than `head_words` words. This does not affect the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: DataFrameFactory,
        k: int = 3,
        head_words: int = 256,
    ) -> None:
        self._k = k
        self._filed = LookupTable(
            spark,
            join_path(folder, f"top{k}"),
            _LOOKUP_KEY,
            lambda: _index_by_prefix(model(), k, head_words),
        )

    def candidates_for(self, requests: DataFrame) -> DataFrame:
        """Return a subset of the model that contains the top completions for every request."""
        typed_prefix = coalesce("typed_prefix", lit(""))
        lookup_keys = requests.select(
            *CONTEXT_KEYS, _explode_prefixes(typed_prefix).alias("head")
        )
        return self._filed.rows_for(lookup_keys).drop("head").distinct()

    def complete(self, requests: DataFrame) -> DataFrame:
        """Return completions for (`w1`, `w2`, `typed_prefix`) requests via `complete_from_model`."""
        return complete_from_model(requests, self.candidates_for(requests), self._k)


def _index_by_prefix(model: DataFrame, k: int, head_words: int) -> DataFrame:
    def find_oversized_groups(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        group_sizes = df.groupBy(*keys).count()
        return materialize(group_sizes.where(col("count") > head_words).drop("count"))

    trigrams = materialize(
        filter_positive_probabilities(model).select(*TRIGRAM_KEYS, "probability")
    )
    large_contexts = find_oversized_groups(trigrams, CONTEXT_KEYS)
    small_context_rows = skew_safe_join(
        trigrams, large_contexts, CONTEXT_KEYS, "left_anti"
    ).withColumn("head", lit(""))
    prefix_rows = skew_safe_join(
        trigrams, large_contexts, CONTEXT_KEYS, "left_semi"
    ).withColumn("head", _explode_prefixes(col("w3")))
    burst_prefixes = find_oversized_groups(
        prefix_rows.where(F.length("head") < MAX_INDEXED_PREFIX_LENGTH), _LOOKUP_KEY
    )
    top_k_rows = top_k(
        skew_safe_join(prefix_rows, burst_prefixes, _LOOKUP_KEY, "left_semi"),
        _LOOKUP_KEY,
        get_next_word_order(),
        k,
    )
    leaf_rows = (
        skew_safe_join(prefix_rows, burst_prefixes, _LOOKUP_KEY, "left_anti")
        .groupBy(*trigrams.columns)
        .agg(F.min("head").alias("head"))
    )
    return small_context_rows.unionByName(top_k_rows.drop("rank_no")).unionByName(
        leaf_rows
    )


def _explode_prefixes(text: Column) -> Column:
    lengths = sequence(lit(0), least(F.length(text), lit(MAX_INDEXED_PREFIX_LENGTH)))
    return explode(transform(lengths, lambda length: left(text, length)))
