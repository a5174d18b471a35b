"""Structured Streaming jobs that process keyboard suggestion requests.

Each stream uses a lookup table derived from the corpus. The table is supplied as a factory that
is called only on the first start, then persisted so that restarts use the same data.
Each micro-batch reads only the part of the table needed for its requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    count_if,
    get,
    lit,
)

from wordcast.functions.periods import utc_hour
from wordcast.functions.text import words
from wordcast.operators.counts import filter_positive_counts
from wordcast.operators.joins import skew_safe_join
from wordcast.operators.keys import CONTEXT_KEYS, TRIGRAM_KEYS
from wordcast.operators.model import get_next_word_order, filter_positive_probabilities
from wordcast.operators.ranking import collect_top_k
from wordcast.operators.sequences import with_context
from wordcast.operators.wordlist import WordList
from wordcast.runtime.files import join_path
from wordcast.runtime.versions import IncrementalAggregate, VersionedFolder
from wordcast.streaming.base import (
    DataFrameFactory,
    PersistentStream,
    deduplicate_stream,
)
from wordcast.streaming.completion_table import CompletionTable
from wordcast.streaming.lookup_table import LookupTable


def _deduplicate_requests(requests_df: DataFrame, *columns: str) -> DataFrame:
    return requests_df.select("request_id", *columns).dropDuplicates(["request_id"])


class SuggestionStream(PersistentStream):
    """Answers each request once from a persisted model, writing one `answers` version per batch."""

    def __init__(
        self, spark: SparkSession, base_dir: str, model: DataFrameFactory
    ) -> None:
        super().__init__(spark, base_dir)
        self._completions = CompletionTable(spark, join_path(base_dir, "model"), model)
        self._answers = VersionedFolder(spark, join_path(base_dir, "answers"))

    def events(self, source_df: DataFrame) -> DataFrame:
        return _deduplicate_requests(
            with_context(source_df), *CONTEXT_KEYS, "typed_prefix"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_version = self._answers.latest()
        if latest_version is None or latest_version.notes["batch_no"] < batch_id:
            suggestions_df = self._completions.complete(batch_df).select(
                "request_id",
                "suggestions",
                get("probabilities", 0).alias("best_probability"),
            )
            self._answers.publish_table(suggestions_df, batch_no=batch_id)

    def result(self) -> DataFrame:
        paths = [version.path for version in self._answers.finished()]
        return self.spark.read.schema(self._answers.current().schema).parquet(*paths)


class HitRateStream(PersistentStream):
    """Tracks context coverage and top-1/top-5 hits per UTC hour of `typed_at`."""

    _FIGURES = ("n_requests", "n_answered", "n_top1", "n_top5")

    def __init__(
        self, spark: SparkSession, base_dir: str, model: DataFrameFactory
    ) -> None:
        super().__init__(spark, base_dir)
        self._shown = LookupTable(
            spark,
            join_path(base_dir, "top_words"),
            CONTEXT_KEYS,
            lambda: collect_top_k(
                filter_positive_probabilities(model()),
                CONTEXT_KEYS,
                get_next_word_order(),
                5,
                {"shown": "w3"},
            ),
        )
        self._hours = IncrementalAggregate(
            spark, join_path(base_dir, "hours"), self._fold
        )

    @classmethod
    def _fold(cls, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(metric).alias(metric) for metric in cls._FIGURES)
        )

    def events(self, source_df: DataFrame) -> DataFrame:
        completed_df = source_df.dropna(subset=["typed_at", "chosen_word"])
        return _deduplicate_requests(
            with_context(completed_df), "typed_at", *CONTEXT_KEYS, "chosen_word"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        chosen_word = col("chosen_word")
        hourly_counts_df = (
            skew_safe_join(
                batch_df, self._shown.rows_for(batch_df), CONTEXT_KEYS, "left"
            )
            .groupBy(utc_hour("typed_at").alias("hour_start"))
            .agg(
                count("*").alias("n_requests"),
                count("shown").alias("n_answered"),
                count_if(get("shown", 0) == chosen_word).alias("n_top1"),
                count_if(array_contains("shown", chosen_word)).alias("n_top5"),
            )
        )
        self._hours.add(hourly_counts_df, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read().withColumn(
            "hit_rate", col("n_top1") / col("n_requests")
        )


class NewTrigramStream(PersistentStream):
    """Collects trigrams absent from the corpus and entered by at least `min_users` distinct users.

    Requests are deduplicated by request ID, and users by trigram and user ID. Both counts then
    reduce to sums, so user lists are never collected or stored in the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        stop_words: WordList,
        trigrams_factory: DataFrameFactory,
        min_users: int = 2,
    ) -> None:
        super().__init__(spark, base_dir)
        self._stop_words = stop_words
        self._min_users = min_users
        self._known = LookupTable(
            spark,
            join_path(base_dir, "known"),
            TRIGRAM_KEYS,
            lambda: filter_positive_counts(trigrams_factory()).select(*TRIGRAM_KEYS),
        )
        self._new = IncrementalAggregate(
            spark, join_path(base_dir, "new_trigrams"), self._fold
        )

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*TRIGRAM_KEYS).agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_users").alias("n_users"),
            F.min("first_typed_at").alias("first_typed_at"),
        )

    def events(self, source_df: DataFrame) -> DataFrame:
        chosen_tokens = words("chosen_word")
        trigrams_df = with_context(source_df).withColumn("w3", get(chosen_tokens, 0))
        trigrams_df = trigrams_df.where(
            col("w1").isNotNull() & (array_size(chosen_tokens) == 1)
        )
        trigrams_df = self._stop_words.exclude(trigrams_df, TRIGRAM_KEYS)
        requests_df = _deduplicate_requests(
            trigrams_df, *TRIGRAM_KEYS, "typed_at"
        ).select(
            *TRIGRAM_KEYS,
            lit(1).alias("n_requests"),
            col("typed_at").alias("first_typed_at"),
        )
        trigram_users_df = deduplicate_stream(
            trigrams_df.select(*TRIGRAM_KEYS, "user_id").dropna(),
            [*TRIGRAM_KEYS, "user_id"],
        )
        return requests_df.unionByName(
            trigram_users_df.select(*TRIGRAM_KEYS, lit(1).alias("n_users")),
            allowMissingColumns=True,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        known_trigrams_df = self._known.rows_for(batch_df)
        self._new.add(
            self._fold(batch_df).join(
                known_trigrams_df, list(TRIGRAM_KEYS), "left_anti"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._new.read().where(col("n_users") >= self._min_users)
