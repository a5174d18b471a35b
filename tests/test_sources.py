"""Tests for saved statistics, model files and ARPA output. The corrupt lines are synthetic."""

from __future__ import annotations

import random

import pytest

from tests.compare import ask, assert_same_rows, collect_rows
from tests.folders import read_output_lines, write_text
from wordcast.corpus.jobs import count_corpus_from_passages
from wordcast.models.jobs import export_backoff_model
from wordcast.plans import steps
from wordcast.sources import model_files, stage_files
from wordcast.sources.corpus import read_corpus
from wordcast.sources.lines import read_lines
from wordcast.sources.tables import read_table


@pytest.mark.parametrize("data", ["odd", "small"])
def test_parsed_stats_and_model_match_reference_sql(spark, data_dirs, data):
    data_dir = data_dirs[data]
    lines_df = read_table(spark, data_dir, "stage_lines")
    model_df = model_files.parse_model_lines(read_table(spark, data_dir, "model_lines"))
    for result_df, query in [
        (
            stage_files.load_stats(lines_df),
            "SELECT * EXCLUDE (n_variants) FROM saved_stats",
        ),
        (stage_files.load_joined_stats(lines_df), "FROM joined_saved_stats"),
        (model_df, "FROM saved_rows"),
    ]:
        assert_same_rows(collect_rows(result_df), ask(data_dir, query))


def test_stats_round_trip(spark, table, tmp_path):
    rows = [('"a', "\x01b,", "c\\\u2028", -1, 0, 2**63 - 1, -(2**63))]
    schema = (
        "w1 string, w2 string, w3 string, c0 bigint, n1 bigint, n2 bigint, n3 bigint"
    )
    stage_files.write_stats(table(schema, rows), "target", str(tmp_path / "out"))
    lines_df = read_lines(spark, str(tmp_path / "out"))
    assert collect_rows(stage_files.load_side(lines_df, "target")) == rows


def test_scoring_joins_context_and_target_stats_from_any_directory(spark, tmp_path):
    stats_paths = [
        write_text(
            tmp_path / "x", ["a b c\t42, 11, 9, 999", "a b d\t14, 10, 1", "no tab here"]
        ),
        write_text(
            tmp_path / "y",
            ["a b c\t14, 10, 5", "a b c\t9, 99, 99", "b c d\t42, 5, 4, 4"],
        ),
    ]
    steps.score_saved_stats(spark, stats_paths, str(tmp_path / "out"))
    model_rows = collect_rows(model_files.read_model(spark, str(tmp_path / "out")))
    assert model_rows == [("a", "b", "c", pytest.approx(0.514324958))]


def test_sort_preserves_ties_and_is_idempotent(spark, tmp_path, as_on_a_cluster):
    lines = [
        "b a x\t0.9",
        "a b z\t0.25\t",
        "a b q\t1.0E-5",
        "a b n NaN",
        "a b y 0.25",
        "B a x\t.1",
    ]
    sorted_path = str(tmp_path / "once")
    resorted_path = str(tmp_path / "twice")
    steps.sort_saved_model(
        spark, write_text(tmp_path / "model", [*lines, lines[0], "a b"]), sorted_path
    )
    steps.sort_saved_model(spark, sorted_path, resorted_path)
    assert read_output_lines(sorted_path) == read_output_lines(resorted_path)
    assert read_output_lines(sorted_path) == [
        *("B a x\t0.1", "a b y\t0.25", "a b z\t0.25", "a b q\t1.0E-5", "a b n\tNaN"),
        *("b a x\t0.9", "b a x\t0.9"),
    ]


def test_hebrew_collation_ignores_diacritics_and_final_forms(
    spark, tmp_path, as_on_a_cluster
):
    # In code point order, the word with niqqud would sort first and final mem before regular mem.
    words = ["אב", "אָח", "אמא", "אםב", "בית", "בית\u200f", "apple", "Banana"]
    lines = [
        f"{word} x {w3}\t{p}" for word in words for w3, p in (("z", 0.5), ("y", 0.25))
    ]
    model_path = write_text(tmp_path / "model", sorted(lines))
    steps.sort_saved_model(spark, model_path, str(tmp_path / "out"), collation="he")
    assert read_output_lines(tmp_path / "out") == lines


def test_row_positions_follow_file_and_split_order(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    boundaries = [0, 0, *sorted(random.Random(1).sample(range(600), 6)), 600]
    for file_index, (start, end) in enumerate(
        zip(boundaries, boundaries[1:], strict=False)
    ):
        write_text(
            tmp_path / f"part-{file_index:05}",
            (f"a b {i}\t0.5" for i in range(start, end)),
        )
    indexed_df = model_files.read_model_in_order(spark, str(tmp_path)).select(
        "w3", "pos"
    )
    assert_same_rows(collect_rows(indexed_df), [(str(i), i) for i in range(600)])


def test_read_corpus_rejects_unknown_format(spark):
    with pytest.raises(ValueError, match="sequencefile"):
        read_corpus(spark, "anywhere", "csv")


def test_corpus_counted_from_passages_is_valid_build_input(
    spark, table, data_dirs, tmp_path
):
    count_corpus_from_passages(spark, data_dirs["small"], str(tmp_path / "corpus"))
    corpus = steps.CorpusFiles(
        spark, str(tmp_path / "corpus"), table("word string", [])
    )
    expected_sql = (
        "SELECT w1, w2, w3, count(*) FROM tokens WHERE w1 IS NOT NULL GROUP BY ALL"
    )
    assert_same_rows(
        collect_rows(corpus.trigrams), ask(data_dirs["small"], expected_sql)
    )


def test_arpa_export_is_well_formed_and_normalised(
    spark, data_dirs, tmp_path, as_on_a_cluster
):
    entries = collect_rows(
        export_backoff_model(spark, data_dirs["odd"], str(tmp_path / "arpa"))
    )
    ngram_counts = {n: sum(row[0] == n for row in entries) for n in (1, 2, 3)}
    header, *sections, footer = "\n".join(read_output_lines(tmp_path / "arpa")).split(
        "\n\n"
    )
    assert header.split("\n") == [
        "\\data\\",
        *(f"ngram {n}={count}" for n, count in ngram_counts.items()),
    ]
    assert footer == "\\end\\"
    for n, section in zip(ngram_counts, sections, strict=True):
        title, *lines = section.split("\n")
        assert title == f"\\{n}-grams:"
        assert [line.count(" ") for line in lines] == [n - 1] * ngram_counts[n]

    model = {
        tuple(ngram.split(" ")): (p, backoff or 0) for _, ngram, p, backoff in entries
    }

    def log_probability(ngram):
        if ngram in model:
            return model[ngram][0]
        return model[ngram[:-1]][1] + log_probability(ngram[1:])

    vocabulary = [ngram for ngram in model if len(ngram) == 1]
    for history in (ngram for ngram in model if len(ngram) < 3):
        assert sum(
            10 ** log_probability(history + word) for word in vocabulary
        ) == pytest.approx(1)
