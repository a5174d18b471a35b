"""Tests for scratch storage, versioned outputs and incremental aggregates."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.folders import snapshot_mtimes, write_text
from wordcast.runtime.files import list_names
from wordcast.runtime.scratch import (
    materialize,
    resolve_output_path,
    release,
    scratch_scope,
    get_scratch_root,
)
from wordcast.runtime.versions import IncrementalAggregate, VersionedFolder


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_are_written_under_scratch_root(spark):
    assert get_first_input_file(materialize(spark.range(3))).is_relative_to(
        urlparse(get_scratch_root(spark)).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(outer_df))
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = materialize(source_df)
    release(source_df, scratch_df.where("id > 0"))
    assert scratch_df.count() == 3
    release(scratch_df, scratch_df)
    assert not get_first_input_file(scratch_df).exists() and source_df.count() == 3


def test_rejects_existing_output_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        resolve_output_path(spark, str(tmp_path))


def test_lists_directories_with_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b} 100%"
    assert list_names(spark, str(folder)) == list_names(spark, str(tmp_path)) == []
    for name in ("z}", "x,y"):
        write_text(folder / name, [])
    assert list_names(spark, f"{folder}/") == ["x,y", "z}"]


def test_readers_never_see_uncommitted_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        folder.read_table()
    folder.publish_table(spark.range(1))

    def write_partial_file_and_fail(path):
        write_text(
            Path(path) / "part-00000.parquet", ["half a file, made up for the test"]
        )
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up"):
        folder.publish(write_partial_file_and_fail)
    assert folder.read_table().count() == 1
    mtimes_before = snapshot_mtimes(tmp_path)
    folder.publish_table(spark.range(3))
    assert folder.read_table().count() == 3
    assert mtimes_before.items() <= snapshot_mtimes(tmp_path).items()


def test_incremental_aggregate_applies_each_batch_exactly_once_in_any_order(
    spark, table, tmp_path
):
    def open_aggregate():
        return IncrementalAggregate(
            spark,
            str(tmp_path),
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            3,
        )

    def make_batch(n):
        return table("key string, n bigint", [("all", n), (f"only {n}", 1)])

    open_aggregate().create(make_batch(1000))
    with pytest.raises(FileExistsError):
        open_aggregate().create(make_batch(1000))
    batch_ids = [5, 1, 5, 3, 2, 1, 4, 3, 0, 5]
    applied_ids = [n for n in batch_ids if open_aggregate().add(make_batch(n), n)]
    assert applied_ids == [5, 1, 3, 2, 4, 0]
    totals_df = open_aggregate().read()
    assert dict(collect_rows(totals_df)) == {
        "all": 1015,
        **{f"only {n}": 1 for n in (*applied_ids, 1000)},
    }
    assert len({Path(file).parent for file in totals_df.inputFiles()}) <= 3
