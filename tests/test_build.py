"""Tests for building model files from corpus files: end to end, in stages, and with restarts."""

from __future__ import annotations

import gzip
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tests.compare import ask, assert_same_rows, collect_rows
from tests.folders import (
    read_output_lines,
    list_part_files,
    snapshot_mtimes,
    write_text,
)
from wordcast.plans import steps
from wordcast.plans.staged import STAGES, StagedBuild
from wordcast.sources import lines as line_files
from wordcast.sources.model_files import read_model, read_model_in_order

# Covers summing across years, a bigram in both positions, a tie, a stop word and a two-word line.
CORPUS = [
    "a b c\t1990\t3\t2",
    "a b c\t1991\t2\t1",
    "a b d\t1990\t1\t1",
    "a b f\t1990\t1\t1",
    "a b e\t1990\t1\t1",
    "b c d\t1990\t4\t3",
    "c a b\t1992\t2\t2",
    "a . c\t1990\t9\t9",
    "a b\t1990\t9\t9",
]
EXPECTED_MODEL = [
    ("a b c", 0.514324958),
    ("a b d", 0.095956453),
    ("a b e", 0.082825673),
    ("a b f", 0.082825673),
    ("b c d", 0.403282427),
    ("c a b", 0.951078854),
]


@pytest.fixture
def corpus_of(spark, table, tmp_path):
    stop_words = table("word string", [(".",), ("של",)])

    def make_corpus(lines, name="corpus.txt"):
        return steps.CorpusFiles(spark, write_text(tmp_path / name, lines), stop_words)

    return make_corpus


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_model_output(output_dir):
    fields = [line.split("\t") for line in read_output_lines(output_dir)]
    return [
        (trigram, pytest.approx(float(p), abs=1e-9, nan_ok=True))
        for trigram, p in fields
    ]


def test_build_writes_sorted_model(corpus_of, out, as_on_a_cluster):
    steps.build_model(corpus_of(CORPUS), out)
    assert len(list_part_files(out)) > 1
    assert read_model_output(out) == EXPECTED_MODEL


def test_single_file_option_writes_one_part_file(corpus_of, out, as_on_a_cluster):
    steps.build_model(corpus_of(CORPUS[::-1]), out, single_file=True)
    assert len(list_part_files(out)) == 1
    assert read_model_output(out) == EXPECTED_MODEL


def test_preserves_hebrew_words_and_quotes(corpus_of, out):
    counts = {
        "ילד קטן רץ": 4,
        "ילד קטן שר": 2,
        "קטן רץ מהר": 3,
        "ילד של אבא": 7,
        'ד"ר כהן רץ': 1,
    }
    steps.build_model(
        corpus_of(f"{trigram}\t1990\t{n}\t1" for trigram, n in counts.items()), out
    )
    assert read_model_output(out) == [
        ('ד"ר כהן רץ', 0.898892994),
        ("ילד קטן רץ", 0.662738529),
        ("ילד קטן שר", 0.281273643),
        ("קטן רץ מהר", 0.388769471),
    ]


def test_undefined_probabilities_are_written_as_nan_and_sort_last(
    spark, corpus_of, out
):
    steps.build_model(
        corpus_of(["a b a\t1\t-5\t1", "a b z\t1\t9\t1", "x y z\t1\t0\t1"]), out
    )
    assert [line.endswith("\tNaN") for line in read_output_lines(out)] == [
        False,
        True,
        True,
    ]
    assert read_model(spark, out).where("probability IS NULL").count() == 2


@pytest.mark.parametrize("data", ["odd", "small"])
def test_output_order_matches_sql(
    spark, table, data_dirs, data, tmp_path, out, as_on_a_cluster
):
    lines = [
        line or "" for (line,) in ask(data_dirs[data], "SELECT line FROM corpus_lines")
    ]
    paths = [write_text(tmp_path / f"corpus{i}.txt", lines[i::3]) for i in range(3)]
    stop_words = table("word string", ask(data_dirs[data], "FROM stop_words"))
    steps.build_model(steps.CorpusFiles(spark, paths, stop_words), out)
    expected = ask(
        data_dirs[data], "SELECT w1, w2, w3, probability, pos FROM sorted_model"
    )
    assert_same_rows(collect_rows(read_model_in_order(spark, out)), expected)


@pytest.mark.parametrize("codec", [None, "org.apache.hadoop.io.compress.DefaultCodec"])
def test_sequence_file_input_produces_same_model(
    spark, corpus_of, tmp_path, out, codec
):
    # A long line comes first, because the reader reuses its buffer for the shorter ones.
    records = enumerate(["ילד " * 50, "", *CORPUS])
    corpus = corpus_of([])
    corpus.paths, corpus.corpus_format = str(tmp_path / "sequence"), "sequencefile"
    spark.sparkContext.parallelize(list(records), 2).saveAsSequenceFile(
        corpus.paths, codec
    )
    steps.build_model(corpus, out)
    assert read_model_output(out) == EXPECTED_MODEL


def test_reads_gzip_input_with_crlf_line_endings(corpus_of, tmp_path, out):
    (tmp_path / "corpus.gz").write_bytes(gzip.compress("\r\n".join(CORPUS).encode()))
    corpus = corpus_of([])
    corpus.paths = str(tmp_path / "corpus.gz")
    steps.build_model(corpus, out)
    assert read_model_output(out) == EXPECTED_MODEL


def test_each_stage_writes_expected_format(corpus_of, out):
    build = StagedBuild(corpus_of(CORPUS), out)
    assert build.run() == list(STAGES)
    assert read_output_lines(build.output("total")) == ["total words:\t42"]
    assert "a b c\t14, 10, 5" in read_output_lines(build.output("context"))
    assert "a b c\t42, 11, 9, 5" in read_output_lines(build.output("target"))
    assert sorted(read_output_lines(build.output("unsorted"))) == read_output_lines(
        build.output("sorted")
    )
    assert read_model_output(build.output("sorted")) == EXPECTED_MODEL


def test_counts_sum_across_positions_without_32_bit_overflow(corpus_of, out):
    lines = ["a a a\t1\t2\t1", *["x y z\t1\t2147483647\t1"] * 2, "\"q y 'r\t1\t1\t1"]
    steps.save_context_stats(corpus_of(lines), out)
    assert sorted(read_output_lines(out)) == [
        "\"q y 'r\t4294967295, 1, 1",
        "a a a\t6, 4, 2",
        "x y z\t4294967295, 4294967294, 4294967294",
    ]


def test_word_with_leading_bom_is_preserved_across_stages(spark, corpus_of, out):
    word = "\N{BYTE ORDER MARK}a"
    build = StagedBuild(corpus_of(["", f"{word} b c\t1990\t1\t1"]), out)
    build.run()
    assert collect_rows(read_model(spark, build.output("sorted")).select("w1")) == [
        (word,)
    ]


def test_corpus_without_valid_records_produces_empty_stages(corpus_of, out):
    build = StagedBuild(corpus_of(["a . c\t1990\t9\t9"]), out)
    build.run()
    assert [read_output_lines(build.output(stage)) for stage in STAGES] == [[]] * 5


def test_every_job_rejects_existing_output_dir(spark, corpus_of, tmp_path):
    corpus = corpus_of(CORPUS)
    existing_dir = str(tmp_path)
    mtimes_before = snapshot_mtimes(existing_dir)
    for job, inputs in [
        (steps.build_model, [corpus]),
        (steps.save_total, [corpus]),
        (steps.save_context_stats, [corpus]),
        (steps.save_target_stats, [corpus, corpus.paths]),
        (steps.score_saved_stats, [spark, corpus.paths]),
        (steps.sort_saved_model, [spark, corpus.paths]),
    ]:
        with pytest.raises(FileExistsError):
            job(*inputs, existing_dir)
    assert snapshot_mtimes(existing_dir) == mtimes_before


# Deliberately malformed contents for the total file.
@pytest.mark.parametrize(
    "lines",
    [
        [],
        ["oops"],
        ["total words:\tnull"],
        ["total words:\t4"] * 2,
        [f"total words:\t{2**63}"],
    ],
)
def test_target_stats_fail_on_malformed_total(corpus_of, tmp_path, out, lines):
    with pytest.raises(ValueError, match="total"):
        steps.save_target_stats(
            corpus_of(CORPUS), write_text(tmp_path / "total", lines), out
        )
    assert not list_part_files(out)


def test_target_stats_fail_on_missing_total(corpus_of, tmp_path, out):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        steps.save_target_stats(corpus_of(CORPUS), str(tmp_path / "nowhere"), out)


def test_target_stats_use_saved_total(corpus_of, tmp_path, out):
    total_path = write_text(tmp_path / "total", ["total words:\t5000000000"])
    steps.save_target_stats(corpus_of(CORPUS), total_path, out)
    assert "a b c\t5000000000, 11, 9, 5" in read_output_lines(out)


@pytest.mark.parametrize("failing", ["total", "target", "unsorted", "sorted"])
def test_restart_reruns_only_incomplete_stages(corpus_of, out, failing):
    corpus = corpus_of(CORPUS)
    failed_build = StagedBuild(corpus, out)
    original_write_stage = failed_build.write_stage

    def write_corrupt_output_and_fail(stage, path, **options):
        original_write_stage(stage, path, **options)
        if stage == failing:
            write_text(
                list_part_files(path)[0].with_name("part-99999"),
                ["a b c\t99, 99, 99, 99"],
            )
            raise OSError("made-up failure")

    failed_build.write_stage = write_corrupt_output_and_fail
    with pytest.raises(OSError, match="made-up"):
        failed_build.run()
    mtimes_after_failure = snapshot_mtimes(out)

    resumed_build = StagedBuild(replace(corpus), out)
    assert resumed_build.run() == list(STAGES[STAGES.index(failing) :])
    assert read_model_output(resumed_build.output("sorted")) == EXPECTED_MODEL
    mtimes_after_restart = snapshot_mtimes(out)
    assert mtimes_after_failure.items() <= mtimes_after_restart.items()
    assert StagedBuild(replace(corpus), out).run() == []
    assert snapshot_mtimes(out) == mtimes_after_restart


def test_single_stage_requires_upstream_outputs_and_same_corpus(corpus_of, out):
    build = StagedBuild(corpus_of(CORPUS), out)
    with pytest.raises(FileNotFoundError, match="total"):
        build.run(["target"])
    with pytest.raises(ValueError, match="polish"):
        build.run(["polish"])
    assert build.run(["total"]) == ["total"]
    with pytest.raises(ValueError, match="another corpus"):
        StagedBuild(corpus_of(CORPUS, "other.txt"), out).run()


def test_restart_rejects_changed_inputs(corpus_of, table, out):
    corpus = corpus_of(CORPUS)
    StagedBuild(corpus, out).run(["total", "context"])
    same_stop_words = table("word string", [("של",), (".",), (".",)])
    assert (
        StagedBuild(replace(corpus, stop_words=same_stop_words), out).run(["total"])
        == []
    )
    mtimes_before = snapshot_mtimes(out)
    with pytest.raises(ValueError, match="another stop list"):
        StagedBuild(
            replace(corpus, stop_words=table("word string", [(".",), ("d",)])), out
        ).run()
    with pytest.raises(ValueError, match="another format"):
        StagedBuild(replace(corpus, corpus_format="sequencefile"), out).run()
    with pytest.raises(ValueError, match="another corpus"):
        StagedBuild(corpus_of([line.replace("d", "x") for line in CORPUS]), out).run()
    assert snapshot_mtimes(out) == mtimes_before


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_ordered_file_count_is_capped_regardless_of_spark_config(
    spark, configure, as_on_a_cluster, monkeypatch, out, setting
):
    monkeypatch.setattr(line_files, "MAX_ORDERED_FILES", 10)
    configure(
        {f"spark.sql.{setting}": "150000", "spark.sql.files.maxRecordsPerFile": "1"}
    )
    df = spark.range(3000).selectExpr("format_string('%04d', 2999 - id) AS line")
    line_files.write_lines(df, df.line, out, ["line"])
    assert len(list_part_files(out)) == 10
    assert read_output_lines(out) == [f"{n:04d}" for n in range(3000)]
