"""Registry of named streams, initialized from the corpus and stop words of a data directory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from wordcast.plans.dataset import Dataset
from wordcast.sources.tables import read_table_stream
from wordcast.streaming.base import PersistentStream
from wordcast.streaming.deliveries import ModelRefreshStream, TrigramCountStream
from wordcast.streaming.requests import (
    HitRateStream,
    NewTrigramStream,
    SuggestionStream,
)


class StreamSpec(NamedTuple):
    """A stream's source table name and a factory that opens the stream on a directory."""

    table: str
    open: Callable[..., PersistentStream]


STREAMS = {
    "trigram_counts": StreamSpec(
        "corpus_additions",
        lambda data, folder: TrigramCountStream(data.spark, folder, data.stop_words),
    ),
    "model_refresh": StreamSpec(
        "corpus_additions",
        lambda data, folder, keep_models=None: ModelRefreshStream(
            data.spark, folder, data.stop_words, data.count_trigrams, keep_models
        ),
    ),
    "suggestions": StreamSpec(
        "typing_log",
        lambda data, folder: SuggestionStream(data.spark, folder, lambda: data.model),
    ),
    "hourly_hit_rate": StreamSpec(
        "typing_log",
        lambda data, folder: HitRateStream(data.spark, folder, lambda: data.model),
    ),
    "counts_from_typing": StreamSpec(
        "typing_log",
        lambda data, folder: NewTrigramStream(
            data.spark, folder, data.stop_words, data.count_trigrams
        ),
    ),
}


def run_stream(
    name: str,
    data: Dataset,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
    **options: int,
) -> PersistentStream:
    """Run the named stream over the Parquet files in `inbox` and block until it terminates.

    With an `interval` it runs indefinitely; otherwise it stops after processing the available files.
    """
    spec = STREAMS[name]
    stream = spec.open(data, folder, **options)
    source = read_table_stream(data.spark, inbox, spec.table, files_per_batch)
    stream.start(source, interval, state_partitions).awaitTermination()
    return stream
