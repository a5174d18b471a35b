"""Tests for the table jobs and the corpus pipeline, on the medium dataset and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from wordcast.llm import jobs
from wordcast.llm.tables import get_default_tokenizer_path
from wordcast.sql import read_query_file

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
JOBS = {
    corpus_pipeline.run: None,
    jobs.text_duplicates: "documents",
    jobs.exact_duplicates: "documents",
    jobs.archive_pages: "pages",
    jobs.benchmark_contamination: "documents",
    jobs.embedding_duplicates: "embeddings",
    jobs.toxicity_scores: "documents",
    jobs.token_digests: "documents",
    jobs.language_model_scores: "documents",
    jobs.page_texts: "pages",
    jobs.quality_scores: "documents",
    jobs.document_languages: "documents",
}


@pytest.fixture(scope="module")
def given(data_dirs):
    return {
        name: pq.read_table(f"{data_dirs['medium']}/{name}.parquet") for name in TABLES
    }


@pytest.fixture(scope="module")
def result(spark, data_dirs, given, tmp_path_factory):
    """Run all jobs in a thread pool, since query planning dominates runtime on small tables."""
    input_dirs = {
        "given": data_dirs["medium"],
        "empty": str(tmp_path_factory.mktemp("no_rows")),
    }
    for name, arrow_table in given.items():
        pq.write_table(arrow_table[:0], f"{input_dirs['empty']}/{name}.parquet")
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            (job, dataset): pool.submit(
                lambda job_fn, path: job_fn(spark, path).toArrow(), job, input_dir
            )
            for job in JOBS
            for dataset, input_dir in input_dirs.items()
        }
    return lambda job, dataset="given": futures[job, dataset].result()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_returns_one_row_per_input_row_and_handles_empty_input(result, given, job):
    assert len(result(job, "empty")) == 0
    assert result(job, "empty").schema.types == result(job).schema.types
    if JOBS[job]:
        assert sorted(result(job)[0].to_pylist()) == sorted(
            given[JOBS[job]][0].to_pylist()
        )


@pytest.mark.parametrize(
    "job", [jobs.archive_pages, jobs.benchmark_contamination, jobs.exact_duplicates]
)
def test_job_matches_reference_sql(result, given, job):
    connection = duckdb.connect()
    for name, arrow_table in given.items():
        connection.register(name, arrow_table)
    expected = connection.sql(read_query_file(jobs, job.__name__)).to_arrow_table()
    assert result(job).column_names == expected.column_names
    assert_same_rows(collect_rows(result(job)), collect_rows(expected))


@pytest.mark.parametrize(
    ("job", "label", "floor"),
    [(jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.95)],
)
def test_classifier_accuracy_on_held_out_documents(result, given, job, label, floor):
    rows = result(job).join(given["labels"], "doc_id", join_type="inner").to_pylist()
    assert all(
        row["held_out"] == (crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    is_correct = [row["predicted"] == row[label] for row in rows if row["held_out"]]
    assert sum(is_correct) >= floor * len(is_correct) > 0


def test_language_id_accuracy_on_held_out_documents(result, given):
    rows = (
        result(jobs.document_languages).join(given["documents"], "doc_id").to_pylist()
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_language_model_beats_unigram_baseline_on_held_out_documents(result, given):
    docs = collect_rows(given["documents"].select(["doc_id", "text"]))
    training_texts = [text for doc_id, text in docs if crc32(b"%d" % doc_id) % 7 != 2]
    scores = result(jobs.language_model_scores)
    baseline = scores.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(
        collect_rows(baseline), brute_force.unigram_scores(training_texts, docs)
    )
    beats_baseline = [
        row["score"] > row["base_score"]
        for row in scores.to_pylist()
        if row["held_out"]
    ]
    assert sum(beats_baseline) >= 0.9 * len(beats_baseline) > 0


def test_text_duplicates_match_brute_force_on_word_bigrams(result, given):
    docs = collect_rows(given["documents"].select(["doc_id", "text"]))
    assert_same_rows(
        collect_rows(result(jobs.text_duplicates)),
        brute_force.text_duplicate_groups(docs, 2),
    )


def test_embedding_duplicates_match_brute_force(result, given):
    vectors = collect_rows(given["embeddings"].select(["vec_id", "embedding"]))
    expected = brute_force.vector_duplicate_groups(vectors, 0.95)
    assert_same_rows(collect_rows(result(jobs.embedding_duplicates)), expected)


def test_token_digests_match_tokenizers_library(result, given):
    tokenizer = Tokenizer.from_file(
        get_default_tokenizer_path().removeprefix("file://")
    )
    expected = []
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for doc_id, text in collect_rows(given["documents"].select(["doc_id", "text"])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert_same_rows(collect_rows(result(jobs.token_digests)), expected)


def test_pipeline_output_is_deduplicated_decontaminated_and_quality_filtered(
    result, given
):
    tokenized = result(corpus_pipeline.run)
    assert (
        tokenized.column_names
        == "doc_id lang source n_chars token_ids n_tokens".split()
    )
    retained_ids = set(tokenized["doc_id"].to_pylist())
    docs = [
        row[:2] for row in collect_rows(given["documents"]) if row[0] in retained_ids
    ]
    assert len({text for _, text in docs}) == len(docs)
    assert all(row[-1] for row in brute_force.text_duplicate_groups(docs, 5))
    assert not any(
        row[-1]
        for row in brute_force.contamination(docs, collect_rows(given["benchmark"]))
    )
    for label, min_rate, max_rate in ((0, 0, 0.05), (1, 0.8, 1)):
        is_retained = [
            row[0] in retained_ids
            for row in collect_rows(given["labels"])
            if row[1] == label
        ]
        assert min_rate <= sum(is_retained) / len(is_retained) <= max_rate
