"""Tests for the output that table jobs persist and for their behaviour on reruns."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.ml import PipelineModel

from tests import made_up_data
from tests.compare import ask, assert_matches_sql, assert_same_rows, collect_rows
from tests.folders import snapshot_mtimes
from wordcast.catalog import discover_table_jobs
from wordcast.corpus import jobs as corpus
from wordcast.learning import jobs as learning
from wordcast.maintenance import deliveries
from wordcast.maintenance import jobs as maintenance
from wordcast.maintenance.best_word_table import apply_changes
from wordcast.models import jobs as models
from wordcast.runtime.scratch import new_scratch_path, scratch_scope
from wordcast.runtime.versions import VersionedFolder
from wordcast.sources.model_files import read_model_in_order
from wordcast.sql import get_job_sql


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def list_subdirs(directory) -> set[str]:
    return {path.name for path in Path(directory).iterdir() if path.is_dir()}


def test_quarantine_is_partitioned_by_reason(spark, data_dirs, out):
    corpus.quarantine_corpus_lines(spark, data_dirs["odd"], out)
    reasons = ("null_line", "few_fields", "bad_count", "not_trigram", "stop_word")
    assert list_subdirs(out) == {f"reason={reason}" for reason in reasons}


def test_reloading_corpus_does_not_duplicate_rows(spark, data_dirs, out):
    corpus.load_corpus_table(spark, data_dirs["small"], out)
    reloaded_df = corpus.load_corpus_table(spark, data_dirs["odd"], out)
    assert_matches_sql(
        reloaded_df, get_job_sql(corpus.load_corpus_table), data_dirs["odd"]
    )
    partitions = list_subdirs(VersionedFolder(spark, out).current().path)
    assert {"decade=1990", "decade=2000", "decade=unknown"} <= partitions


def test_incremental_merge_resumes_without_corpus(spark, data_dirs, tmp_path, out):
    partial_df = maintenance.merge_count_deliveries(
        spark, data_dirs["odd"], out, through=2
    )
    assert {n for (n,) in collect_rows(partial_df.select("last_delivery"))} == {
        None,
        1,
        2,
    }

    tables = {**made_up_data.make_edge_case_tables(), "corpus_lines": []}
    empty_corpus_dir = made_up_data.write_tables(tmp_path, tables)
    merged_df = maintenance.merge_count_deliveries(spark, empty_corpus_dir, out)
    assert_matches_sql(
        merged_df, get_job_sql(maintenance.merge_count_deliveries), data_dirs["odd"]
    )
    mtimes_before = snapshot_mtimes(out)
    maintenance.merge_count_deliveries(spark, empty_corpus_dir, out)
    assert snapshot_mtimes(out) == mtimes_before


def test_best_word_refresh_applies_changes_idempotently(spark, data_dirs, out):
    changes_df = maintenance.refresh_best_words(spark, data_dirs["odd"], out)
    assert {action for (action,) in collect_rows(changes_df.select("action"))} == {
        "insert",
        "update",
        "delete",
    }
    expected = ask(
        data_dirs["odd"],
        "SELECT w1, w2, first(w3 ORDER BY probability DESC, w3)"
        " FROM model_with_additions WHERE probability > 0 GROUP BY ALL",
    )
    best_words_df = VersionedFolder(spark, f"{out}/best_words").read_table()
    assert_same_rows(collect_rows(best_words_df), expected)
    assert_same_rows(collect_rows(apply_changes(best_words_df, changes_df)), expected)
    mtimes_before = snapshot_mtimes(out)
    rerun_df = maintenance.refresh_best_words(spark, data_dirs["odd"], out)
    assert_same_rows(collect_rows(rerun_df), collect_rows(changes_df))
    assert snapshot_mtimes(out) == mtimes_before
    metadata = VersionedFolder(spark, f"{out}/changes").current().notes
    assert (metadata["from_revision"], metadata["to_revision"]) == (0, 1)


def test_late_line_is_counted_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, out
):
    def run_merge(*lines):
        rows = [
            (
                line_id,
                delivery_no,
                made_up_data.START_TIME,
                None,
                f"a b c\t2010\t{count}\t1",
            )
            for line_id, delivery_no, count in lines
        ]
        data_dir = made_up_data.write_tables(tmp_path, {"corpus_additions": rows})
        return collect_rows(maintenance.merge_count_deliveries(spark, data_dir, out))

    def parse_spy(lines, stop_words):
        parsed_ids.extend(row.line_id for row in lines.collect())
        return original_parse(lines, stop_words)

    def raise_error(*_):
        raise OSError("made-up failure")

    on_time_lines = [(1, 1, 10), (2, 2, 1), (3, 2, "bad")]
    late_lines = [(4, 1, 100)] * 2
    assert run_merge(*on_time_lines) == [("a", "b", "c", 11, 2)]
    parsed_ids = []
    original_parse = deliveries.added_records
    monkeypatch.setattr(deliveries, "added_records", parse_spy)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(deliveries, "_fold_counts", raise_error)
        run_merge(*on_time_lines, *late_lines)
    assert (
        run_merge(*on_time_lines, *late_lines)
        == run_merge(*late_lines)
        == [("a", "b", "c", 111, 2)]
    )
    assert parsed_ids == [4, 4]


@pytest.mark.parametrize(
    "name",
    ["word_stationary_distribution", "greedy_generation_fate", "learn_word_classes"],
)
def test_iterative_jobs_clean_up_intermediate_results(spark, data_dirs, name):
    with scratch_scope(spark):
        assert not discover_table_jobs()[name](spark, data_dirs["odd"]).isEmpty()
        assert (
            len(
                list_subdirs(Path(urlparse(new_scratch_path(spark, "any")).path).parent)
            )
            <= 4
        )


@pytest.mark.parametrize(
    "job",
    [maintenance.blend_models, models.prune_model_by_count, models.prune_model_by_loss],
)
def test_derived_models_are_written_as_sorted_text(spark, data_dirs, out, job):
    result_rows = collect_rows(
        job(spark, data_dirs["odd"], out).select("w1", "w2", "w3", "probability")
    )
    result_rows.sort(key=lambda row: (row[:2], row[3] is None, -(row[3] or 0), row[2]))
    written_rows = collect_rows(read_model_in_order(spark, out))
    assert_same_rows(written_rows, [(*row, pos) for pos, row in enumerate(result_rows)])


def test_models_are_partitioned_by_decade_or_language(spark, data_dirs, tmp_path):
    models.build_models_by_decade(spark, data_dirs["odd"], str(tmp_path / "decades"))
    models.build_models_by_language(
        spark, data_dirs["odd"], str(tmp_path / "languages")
    )
    assert {"decade=1850", "decade=1990"} <= list_subdirs(tmp_path / "decades")
    assert {"language=en", "language=he"} <= list_subdirs(tmp_path / "languages")


def test_encoded_model_round_trip(spark, data_dirs, out):
    models.encode_model(spark, data_dirs["odd"], out)
    id_to_word = dict(
        collect_rows(spark.read.parquet(f"{out}/vocabulary").select("word_id", "word"))
    )
    encoded = collect_rows(spark.read.parquet(f"{out}/model"))
    decoded = [(*map(id_to_word.get, row[:3]), row[3]) for row in encoded]
    assert_same_rows(
        decoded, ask(data_dirs["odd"], "SELECT w1, w2, w3, probability FROM ranked")
    )


def test_quantized_model_decodes_with_codebook(spark, data_dirs, out):
    result_df = models.quantize_model(spark, data_dirs["odd"], out)
    decoded_df = spark.read.parquet(f"{out}/model").join(
        spark.read.parquet(f"{out}/code_book"), "code"
    )
    assert_same_rows(
        collect_rows(decoded_df), collect_rows(result_df.select(*decoded_df.columns))
    )


def test_saved_acceptance_classifier_can_be_loaded(spark, data_dirs, out):
    learning.learn_suggestion_acceptance(spark, data_dirs["small"], out)
    assert PipelineModel.load(out).stages[-1].numClasses == 2
