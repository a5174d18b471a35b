"""Edge-case tests for each corpus pipeline stage. The low-quality documents are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import SYLLABLES, replace_random_words, prose, words
from tests.made_up_data import make_arrow_table

SCHEMA = "doc_id bigint, text string, lang string"
CONFLICTING_COLUMNS = (
    "quality language kept id row_key count n_words contaminated n_tokens".split()
)
BENCHMARK_TEXT = " ".join(f"item{n}" for n in range(13))
LONG_TEXT = prose(77, 2000)
GOOD_DOCS = [(n, prose(n, 5, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)]
JUNK_DOCS = [(n, prose(n).upper().replace(" ", "!! "), "aa") for n in range(100, 130)]


def write_data_dir(data_dir, labels: list[tuple], benchmark_items: list[tuple]) -> str:
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id string, text string", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


@pytest.fixture
def taught(tmp_path):
    labels = [(row[0], int(row in GOOD_DOCS)) for row in GOOD_DOCS + JUNK_DOCS] + [
        (None, 1),
        (500, None),
    ]
    return write_data_dir(tmp_path, labels, [("a", BENCHMARK_TEXT), (None, None)])


@pytest.fixture
def assert_keeps(spark, table):
    """Return a helper that asserts which rows a stage retains, adding conflicting input columns."""

    def assert_stage_output(
        stage, data_dir: str, retained_rows: list[tuple], dropped_rows: list[tuple]
    ) -> None:
        docs = table(SCHEMA, dropped_rows + retained_rows).selectExpr(
            "*", *(f"7 AS {name}" for name in CONFLICTING_COLUMNS)
        )
        result_df = stage(spark, docs, data_dir)
        assert result_df.columns == docs.columns
        assert_same_rows(
            collect_rows(result_df),
            [(*row, *[7] * len(CONFLICTING_COLUMNS)) for row in retained_rows],
        )

    return assert_stage_output


def test_quality_filter_drops_junk_and_blank_texts(assert_keeps, taught):
    retained_rows = [
        *GOOD_DOCS,
        GOOD_DOCS[0],
        (None, prose(900), None),
        (500, LONG_TEXT, "aa"),
    ]
    dropped_rows = [
        *JUNK_DOCS,
        JUNK_DOCS[0],
        (501, None, "aa"),
        (502, "", "aa"),
        (None, " \n", None),
    ]
    assert_keeps(corpus_pipeline.keep_good_quality, taught, retained_rows, dropped_rows)


@pytest.mark.parametrize(
    "labels", [[], [(row[0], 0) for row in JUNK_DOCS]], ids=["none", "only bad"]
)
def test_quality_filter_keeps_all_rows_when_labels_are_insufficient(
    assert_keeps, tmp_path, labels
):
    data_dir = write_data_dir(tmp_path, labels, [])
    with pytest.warns(UserWarning, match="all documents stay"):
        assert_keeps(
            corpus_pipeline.keep_good_quality,
            data_dir,
            [*GOOD_DOCS, *JUNK_DOCS, (7, None, None)],
            [],
        )


def test_language_filter_drops_ties_and_texts_without_letters(assert_keeps, taught):
    retained_rows = [
        *GOOD_DOCS,
        GOOD_DOCS[0],
        (None, prose(900, 5, "bb"), None),
        (500, LONG_TEXT, None),
    ]
    dropped_rows = [
        (501, None, "aa"),
        (502, "", "aa"),
        (503, "12 3", "aa"),
        (504, "汉字没有学过", None),
    ]
    assert_keeps(
        corpus_pipeline.keep_clear_language, taught, retained_rows, dropped_rows
    )


def test_language_filter_keeps_all_rows_without_language_labels(assert_keeps, taught):
    unlabeled_rows = [(doc_id, text, None) for doc_id, text, _ in GOOD_DOCS] + [
        (None, None, None)
    ]
    with pytest.warns(UserWarning, match="all documents stay"):
        assert_keeps(corpus_pipeline.keep_clear_language, taught, unlabeled_rows, [])


def test_deduplication_keeps_one_row_per_near_duplicate_group(assert_keeps, taught):
    base_words = words(1, 400)
    retained_rows = [
        (1, replace_random_words(base_words, 1, 2), "aa"),
        (2, LONG_TEXT, None),
        (3, replace_random_words(base_words, 3, 60), "aa"),
    ]
    retained_rows += [
        (4, None, "aa"),
        (5, None, "aa"),
        (6, "", "aa"),
        (None, "alone", None),
    ]
    dropped_rows = [
        (9, replace_random_words(base_words, 2, 2), "bb"),
        (None, replace_random_words(base_words, 4, 1), None),
        (8, f"{LONG_TEXT} x", None),
    ]
    assert_keeps(
        corpus_pipeline.keep_one_copy,
        taught,
        retained_rows,
        [*dropped_rows, retained_rows[0]],
    )


def test_decontamination_drops_rows_at_or_above_five_percent_overlap(
    assert_keeps, taught
):
    def make_overlapping_text(n_clean_words: int) -> str:
        return " ".join([*words(2, n_clean_words), BENCHMARK_TEXT.upper()])

    retained_rows = [
        (1, make_overlapping_text(248), "aa"),
        (2, f"{LONG_TEXT} {BENCHMARK_TEXT}", None),
        (3, None, None),
        (None, "", None),
    ]
    dropped_rows = [
        (1, make_overlapping_text(247), "aa"),
        (None, BENCHMARK_TEXT, None),
        (5, BENCHMARK_TEXT, "aa"),
        (5, BENCHMARK_TEXT, "aa"),
    ]
    assert_keeps(
        corpus_pipeline.keep_uncontaminated,
        taught,
        [*retained_rows, retained_rows[0]],
        dropped_rows,
    )


def test_tokenizes_every_row(spark, table, taught):
    rows = [(1, None, None), (None, "", "aa"), (2, "a b", "aa"), (2, "a b", "aa")]
    docs = table(SCHEMA, [*rows, (3, "a " * 100_000, "aa")]).selectExpr(
        "*", "'x' AS n_tokens"
    )
    tokenized_df = corpus_pipeline.tokenise(spark, docs, taught)
    assert tokenized_df.columns == ["doc_id", "lang", "n_tokens", "token_ids"]
    token_counts = [
        (doc_id, n_tokens, len(ids) // 4)
        for doc_id, _, n_tokens, ids in collect_rows(tokenized_df)
    ]
    assert token_counts == [
        (1, 0, 0),
        (None, 0, 0),
        (2, 2, 2),
        (2, 2, 2),
        (3, 100_000, 100_000),
    ]
