"""Shared streaming support: deduplication, checkpointing, triggers and micro-batch handling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordcast.runtime.files import join_path
from wordcast.runtime.scratch import new_scratch_path, scratch_scope

# Lazily builds a corpus-derived table. Called only if the stream has not persisted it yet.
DataFrameFactory = Callable[[], DataFrame]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def deduplicate_stream(events: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on `keys` over the lifetime of a stream.

    Spark's stateful deduplication has no map-side step and would shuffle all duplicates of a key
    to one task. This function deduplicates locally in Python first, so use it for keys that repeat
    often, such as phrases. IDs repeat only on redelivery, so plain `dropDuplicates` is enough.
    """
    return deduplicate_within_batches(events, keys).dropDuplicates(keys)


def deduplicate_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key within each Arrow batch, without a shuffle."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {key: batch[key] for key in keys} | {"_row": np.arange(len(batch))}
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(keep_first_per_key, df.schema)


class PersistentStream(ABC):
    """Base class for streaming queries whose micro-batches update a result stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def events(self, source: DataFrame) -> DataFrame:
        """Filter and deduplicate the source stream into the events to process."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Merge a micro-batch of events into the result. Must be idempotent on replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        source: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as "1 minute", or else `availableNow`.

        Every micro-batch checkpoints all `state_partitions`, and their number cannot change after
        the first start. It defaults to the session's shuffle partitions, which may be tuned for a
        batch build.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.events(source)
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", join_path(self.folder, "progress"))
            .trigger(**trigger)
        )
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def _handle(self, batch: DataFrame, batch_no: int) -> None:
        """Stage the micro-batch as Parquet, reload it in the caller's session and call `store`.

        Staging evaluates the stateful operators exactly once, even on replay. It also avoids the
        stream's own session, where adaptive query execution is disabled and joins would not
        handle skewed keys.
        """
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch.write.parquet(path)
            self.store(self.spark.read.schema(batch.schema).parquet(path), batch_no)
