"""Streams that process corpus lines delivered after the initial build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wordcast.operators.keys import TRIGRAM_KEYS
from wordcast.operators.model import score_trigrams
from wordcast.operators.records import parse_valid_records
from wordcast.operators.wordlist import WordList
from wordcast.runtime.files import join_path
from wordcast.runtime.scratch import materialize, release
from wordcast.runtime.versions import IncrementalAggregate, VersionedFolder
from wordcast.streaming.base import DataFrameFactory, PersistentStream


def _prepare_records(additions: DataFrame, stop_words: WordList) -> DataFrame:
    records = parse_valid_records(additions, stop_words)
    projected = records.select(
        "line_id", *TRIGRAM_KEYS, col("match_count").alias("n3"), "arrived_at"
    )
    return projected.dropDuplicates(["line_id"])


class TrigramCountStream(PersistentStream):
    """Incrementally aggregates `n3`, `n_lines` and `last_arrived_at` per delivered trigram."""

    def __init__(self, spark: SparkSession, folder: str, stop_words: WordList) -> None:
        super().__init__(spark, folder)
        self._stop_words = stop_words
        self._counts = IncrementalAggregate(
            spark, join_path(folder, "counts"), self._fold
        )

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*TRIGRAM_KEYS).agg(
            F.sum("n3").alias("n3"),
            F.sum("n_lines").alias("n_lines"),
            F.max("last_arrived_at").alias("last_arrived_at"),
        )

    def events(self, source: DataFrame) -> DataFrame:
        return _prepare_records(source, self._stop_words).select(
            *TRIGRAM_KEYS,
            "n3",
            lit(1).alias("n_lines"),
            col("arrived_at").alias("last_arrived_at"),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self._counts.add(batch, batch_no)

    def result(self) -> DataFrame:
        return self._counts.read()


class ModelRefreshStream(PersistentStream):
    """Publishes a full model under `model`, first for the base corpus and then after every batch.

    `base_trigrams_factory` is called only on the first start. A non-empty batch rescores all
    trigrams, because it changes the word and total counts that every probability depends on. An
    empty batch publishes a version that points to the previous files. If `keep_models` is set,
    only that many of the models written by this run are retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: WordList,
        base_trigrams_factory: DataFrameFactory,
        keep_models: int | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._stop_words = stop_words
        self._keep_models = keep_models
        self._models = VersionedFolder(spark, join_path(folder, "model"))
        self._counts = IncrementalAggregate(
            spark, join_path(folder, "counts"), self._fold
        )
        if not self._counts.exists():
            self._counts.create(base_trigrams_factory())
        if self._models.latest() is None:
            self._publish_model(batch_no=-1)

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*TRIGRAM_KEYS).agg(F.sum("n3").alias("n3"))

    def events(self, source: DataFrame) -> DataFrame:
        return _prepare_records(source, self._stop_words).select(*TRIGRAM_KEYS, "n3")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        if batch_no <= self._models.current().notes["batch_no"]:
            return
        if batch.isEmpty():
            self._models.publish_unchanged(batch_no=batch_no)
        else:
            self._counts.add(batch, batch_no)
            self._publish_model(batch_no)

    def result(self) -> DataFrame:
        return self._models.read_table()

    def _publish_model(self, batch_no: int) -> None:
        counts = materialize(self._counts.read())
        self._models.publish_table(score_trigrams(counts), batch_no=batch_no)
        release(counts)
        if self._keep_models is not None:
            self._models.retire(self._keep_models)
