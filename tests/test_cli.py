"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.compare import ask, assert_same_rows, collect_rows
from tests.folders import read_output_lines, list_part_files, write_text
from tests.made_up_data import START_TIME, write_tables
from wordcast.cli import main
from wordcast.runtime.versions import VersionedFolder
from wordcast.sources.model_files import read_model


@pytest.fixture
def wordcast(spark, tmp_path):
    """Return a CLI runner that expands `@name` arguments to paths under `tmp_path`."""
    corpus_lines = ["a b c\t1990\t3\t2", "a b d\t1990\t4\t1", "a של c\t1990\t9\t9"]
    write_text(tmp_path / "corpus", corpus_lines)
    write_text(tmp_path / "stop", [". של", "", "!"])

    def run_cli(command: str) -> int:
        return main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    return run_cli


def test_individual_steps_match_full_build(wordcast, tmp_path):
    corpus_args = "--corpus @corpus --stop-words @stop"
    for command in [
        f"build {corpus_args} --single-file --output @model",
        f"total {corpus_args} --output @total",
        f"context {corpus_args} --output @context",
        f"target {corpus_args} --total @total --output @target",
        "score --stats @context @target --output @unsorted",
        "sort --model @unsorted --output @sorted",
        "repair --stats @context --output @repaired",
        f"staged {corpus_args} --stage context --output @run",
        f"staged {corpus_args} --output @run",
    ]:
        assert wordcast(command) == 0, command
    model = read_output_lines(tmp_path / "model")
    assert [line[:5] for line in model] == ["a b d", "a b c"]
    assert (
        model
        == read_output_lines(tmp_path / "sorted")
        == read_output_lines(tmp_path / "run/sorted/v00000001")
    )
    assert model == read_output_lines(tmp_path / "repaired/model")


def test_suggest_serves_requests_from_model_files_only(
    spark, wordcast, table, tmp_path
):
    write_text(
        tmp_path / "model", ["a b cot\t0.25\t", "a b dog\t0.9", "a b", "a b cat\t1.5"]
    )
    requests = [(1, "x a b", "c"), (1, "x a b", "c"), (2, "b", None), (3, None, "")]
    schema = "request_id long, left_text string, typed_prefix string"
    table(schema, requests).write.parquet(str(tmp_path / "requests"))
    command = "suggest --model @model --requests @requests --output @answers"
    assert [wordcast(command), wordcast(command)] == [0, 1]
    suggestions = collect_rows(spark.read.parquet(str(tmp_path / "answers")))
    assert_same_rows(suggestions, [(1, 1, "cat", 1.5), (1, 2, "cot", 0.25)])


@pytest.mark.parametrize(
    "command",
    [
        "build --corpus @corpus --stop-words @stop --output @stop",
        "build --corpus @nowhere --stop-words @stop --output @model",
        "build --corpus @nowhere --format sequencefile --stop-words @stop --output @model",
        "staged --corpus @corpus --stop-words @stop --stage sorted --output @run",
        "run trigram_counts --data @nowhere --set colour=red --output @counts",
    ],
)
def test_failure_returns_exit_code_one(wordcast, command):
    assert wordcast(command) == 1


def test_table_jobs_write_results(spark, wordcast, data_dirs, tmp_path):
    data_arg = f"--data {data_dirs['odd']}"
    assert wordcast(f"run trigram_counts {data_arg} --output @counts") == 0
    options = "--set single_file=true --output @a --result @b"
    assert wordcast(f"run write_model_text {data_arg} {options}") == 0
    assert len(list_part_files(tmp_path / "a")) == 1
    row_counts = {
        spark.read.parquet(str(tmp_path / name)).count() for name in ("counts", "b")
    }
    assert row_counts == {len(ask(data_dirs["odd"], "FROM trigrams"))}


def test_settings_are_passed_to_job(spark, wordcast, data_dirs, tmp_path):
    assert (
        wordcast(
            f"run top_next_words --data {data_dirs['odd']} --set k=2 --output @top"
        )
        == 0
    )
    query = "SELECT w1, w2, rank_no, w3, probability FROM ranked WHERE rank_no <= 2"
    output_df = spark.read.parquet(str(tmp_path / "top"))
    assert_same_rows(collect_rows(output_df), ask(data_dirs["odd"], query))


def test_stream_processes_available_input_and_stops(
    spark, wordcast, data_dirs, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{data_dirs['odd']}/corpus_additions.parquet", tmp_path / "inbox")
    path_args = f"--data {data_dirs['odd']} --inbox @inbox --output @s"
    assert wordcast(f"stream trigram_counts {path_args}") == 0
    assert not VersionedFolder(spark, str(tmp_path / "s/counts")).read_table().isEmpty()


def test_jobs_are_listed_with_descriptions_and_documented_in_readme(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert listed_jobs and all(f"`{name}`" in readme for name, _ in listed_jobs)


def test_build_from_table_filters_by_decade(spark, wordcast, data_dirs, tmp_path):
    assert (
        wordcast(f"run load_corpus_table --data {data_dirs['odd']} --output @table")
        == 0
    )
    assert (
        wordcast("build-from-table --table @table --decades 1980 1990 --output @model")
        == 0
    )
    expected = ask(
        data_dirs["odd"],
        "WITH counts AS (SELECT 0 AS grp, w1, w2, w3, sum(match_count)::BIGINT AS n3 FROM kept"
        " WHERE pub_year BETWEEN 1980 AND 1999 GROUP BY ALL)"
        " SELECT w1, w2, w3, probability FROM $scored",
    )
    assert_same_rows(collect_rows(read_model(spark, str(tmp_path / "model"))), expected)


def test_no_words_are_filtered_without_stop_list(wordcast, tmp_path):
    assert wordcast("total --corpus @corpus --output @total") == 0
    assert read_output_lines(tmp_path / "total") == ["total words:\t48"]


def test_saved_counts_are_used_only_when_requested(spark, table, wordcast, tmp_path):
    write_tables(tmp_path, {"corpus_lines": [(1, None, "x y z\t1990\t1\t1")]})
    stale_counts_df = table(
        "w1 string, w2 string, w3 string, n3 bigint", [("a", "b", "c", 1)]
    )
    stale_counts_df.write.parquet(str(tmp_path / "trigram_counts.parquet"))
    for job in ("trigram_counts", "top_next_words"):
        assert wordcast(f"run {job} --data @ --output @{job}") == 0
        assert collect_rows(spark.read.parquet(str(tmp_path / job)).select("w3")) == [
            ("z",)
        ]

    (tmp_path / "inbox").mkdir()
    for word, option in (("z", ""), ("c", "--saved-counts @trigram_counts.parquet")):
        path_args = f"--data @ --inbox @inbox --output @{word}"
        assert wordcast(f"stream model_refresh {path_args} {option}") == 0
        published_df = VersionedFolder(
            spark, str(tmp_path / word / "model")
        ).read_table()
        assert collect_rows(published_df.select("w3")) == [(word,)]


def test_saved_model_serves_requests_without_corpus(spark, wordcast, tmp_path):
    write_tables(
        tmp_path, {"typing_log": [(7, 1, START_TIME, START_TIME, "so a b", None, None)]}
    )
    assert wordcast("build --corpus @corpus --output @model") == 0
    assert (
        wordcast(
            "run suggest_from_saved_model --data @ --set model=@model --output @out"
        )
        == 0
    )
    suggestions = collect_rows(
        spark.read.parquet(str(tmp_path / "out")).drop("probability")
    )
    assert sorted(suggestions) == [(7, 1, "d"), (7, 2, "c")]


def test_backoff_model_exports_to_single_file(
    wordcast, data_dirs, tmp_path, as_on_a_cluster
):
    options = "--set single_file=true --output @arpa"
    assert (
        wordcast(f"run export_backoff_model --data {data_dirs['odd']} {options}") == 0
    )
    lines = read_output_lines(tmp_path / "arpa")
    assert (len(list_part_files(tmp_path / "arpa")), lines[0], lines[-1]) == (
        1,
        "\\data\\",
        "\\end\\",
    )
