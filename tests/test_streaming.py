"""Test that streams match batch results regardless of batching, duplicates, restarts or crashes."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import ask, assert_same_rows, collect_rows
from tests.made_up_data import START_TIME, make_arrow_table
from wordcast.plans.dataset import Dataset
from wordcast.runtime.versions import VersionedFolder
from wordcast.sources.tables import SCHEMAS, read_table_stream
from wordcast.sql import read_query_file
from wordcast.streaming import catalog
from wordcast.streaming.catalog import STREAMS, run_stream


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crash_and_deduplicates_late_events(
    spark, data_dirs, tmp_path, name
):
    dataset = Dataset(spark, data_dirs["odd"])
    table_name = STREAMS[name].table
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "stream")
    rows = pq.read_table(f"{dataset.data_dir}/{table_name}.parquet")
    rows = rows.take(random.Random(5).sample(range(len(rows)), len(rows)))
    batch_size = len(rows) // 3
    input_dir.mkdir()
    pq.write_table(rows[:batch_size], input_dir / "0.parquet")
    pq.write_table(rows[batch_size : 2 * batch_size], input_dir / "1.parquet")

    # Fail after the second micro-batch is written but before it is committed to the checkpoint.
    failing_stream = STREAMS[name].open(dataset, output_dir)
    original_store = failing_stream.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("made-up failure")

    failing_stream.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        failing_stream.start(
            read_table_stream(spark, str(input_dir), table_name, 1)
        ).awaitTermination()

    # The last file duplicates many earlier rows. Restart without a corpus so it cannot be reread.
    pq.write_table(rows[batch_size // 2 :], input_dir / "2.parquet")
    dataset_without_corpus = Dataset(spark, str(tmp_path / "nothing"))
    dataset_without_corpus.stop_words = dataset.stop_words
    stream = run_stream(
        name, dataset_without_corpus, str(input_dir), output_dir, files_per_batch=1
    )

    expected = ask(dataset.data_dir, read_query_file(catalog, f"stream_{name}"))
    assert expected
    assert_same_rows(collect_rows(stream.result()), expected)


def test_running_stream_picks_up_new_files(spark, table, data_dirs, tmp_path):
    def append_line(line_id, count):
        row = (line_id, 1, START_TIME, None, f"a b c\t2010\t{count}\t1")
        table(SCHEMAS["corpus_additions"], [row]).write.mode("append").parquet(
            input_dir
        )

    input_dir = str(tmp_path / "inbox")
    stream_spec = STREAMS["trigram_counts"]
    stream = stream_spec.open(
        Dataset(spark, data_dirs["odd"]), str(tmp_path / "stream")
    )
    append_line(line_id=1, count=5)
    query = stream.start(
        read_table_stream(spark, input_dir, stream_spec.table), "100 milliseconds", 2
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        query.processAllAvailable()
        assert stream.result().first().n3 == 5
        append_line(line_id=2, count=-7)
        query.processAllAvailable()
        assert stream.result().first().n3 == -2
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("name", "stored", "answer"),
    [
        ("suggestions", "model", {"suggestions": ["r"]}),
        ("hourly_hit_rate", "top_words", {"n_top1": 2}),
        ("counts_from_typing", "known", None),
    ],
)
def test_small_batch_prunes_partitions_of_stored_table(
    spark, data_dirs, tmp_path, name, stored, answer
):
    dataset = Dataset(spark, data_dirs["odd"])
    output_dir = tmp_path / "stream"
    STREAMS[name].open(dataset, str(output_dir))
    part_files = list((output_dir / stored).rglob("*.parquet"))
    context_filters = [("w1", "=", "p"), ("w2", "=", "q")]
    matching_partitions = {
        file.parent
        for file in part_files
        if len(pq.read_table(file, filters=context_filters))
    }
    other_files = [
        file for file in part_files if file.parent not in matching_partitions
    ]
    assert len(matching_partitions) == 1 and len(other_files) >= 7
    for file in other_files:
        file.write_text("unreadable, a fault made up for the test")

    (tmp_path / "inbox").mkdir()
    requests = [(n, n, START_TIME, START_TIME, "p q", "", "r") for n in (1, 2)]
    pq.write_table(
        make_arrow_table(SCHEMAS["typing_log"], requests), tmp_path / "inbox/0.parquet"
    )
    first_row = (
        run_stream(name, dataset, str(tmp_path / "inbox"), str(output_dir))
        .result()
        .first()
    )
    assert (
        first_row is None
        if answer is None
        else answer.items() <= first_row.asDict().items()
    )


def test_model_refresh_skips_empty_batches_and_expires_old_models(
    spark, table, data_dirs, tmp_path
):
    def list_model_versions() -> list[str]:
        return sorted(
            {file.parent.name for file in Path(model_store.root).rglob("*.parquet")}
        )

    dataset = Dataset(spark, data_dirs["odd"])
    stream_spec = STREAMS["model_refresh"]
    model_store = VersionedFolder(spark, str(tmp_path / "model"))
    initial_rows = collect_rows(stream_spec.open(dataset, str(tmp_path)).result())
    assert_same_rows(
        initial_rows,
        ask(dataset.data_dir, "SELECT w1, w2, w3, n3, probability FROM model"),
    )

    stream = stream_spec.open(dataset, str(tmp_path), keep_models=1)
    batch_df = table(
        "w1 string, w2 string, w3 string, n3 bigint", [("new", "new", "new", 1)]
    )
    for batch_id, n_rows in enumerate([0, 1, 0, 1, 0, 0]):
        stream.store(batch_df.limit(n_rows), batch_id)
    # Retention only applies to this run's models, so the first one, from an earlier run, remains.
    assert list_model_versions() == ["v00000001", "v00000005"]
    assert model_store.current().name == "v00000007"
    assert stream.result().where("w1 = 'new'").first().n3 == 2
