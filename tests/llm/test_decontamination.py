"""Tests for detecting and dropping documents contaminated with benchmark passages."""

from __future__ import annotations

from random import Random

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, words
from wordcast.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_WORDS = [f"q{n}" for n in range(20)]


def test_contamination_matches_brute_force(table, as_on_a_cluster):
    rng = Random(0)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(["la", "LA,", "di"], k=n_words))

    items = [(n, random_text(rng.randint(11, 30))) for n in range(8, 40)]
    items += [
        (1, "B c"),
        (1, "x"),
        (2, None),
        (3, "?"),
        (None, "12, 345"),
        (4, "ÀÉ İstanbul ΟΔΟΣ"),
    ]
    items += [(5, "line " * 14), (5, "line " * 14), (6, "àé"), (7, "c b c b c")]
    docs = [(n, random_text(rng.randint(0, 400))) for n in range(60)] + [
        *enumerate(EDGE_CASE_TEXTS, 100)
    ]
    docs += [(None, "x y"), (None, "y"), (7, "x"), (7, "x")]
    docs_df = table(
        "doc_id bigint, text string, n_hit string", [(*doc, "clash") for doc in docs]
    )
    result = find_contamination(docs_df, table(BENCHMARK_SCHEMA, items)).drop(
        "row_key", "spans"
    )
    assert_same_rows(collect_rows(result), brute_force.contamination(docs, items))


def test_reports_spans_and_drops_at_five_percent_threshold(table):
    texts = {
        1: QUESTION_WORDS[:13] + words(1, 247),
        2: QUESTION_WORDS[:13] + words(2, 248),
        3: QUESTION_WORDS[:12] + ["gap"] + QUESTION_WORDS[8:],
        4: ["a"] + QUESTION_WORDS + ["b"] + QUESTION_WORDS[7:],
    }
    rows = [(key, " ".join(text), key) for key, text in texts.items()] + [
        (None, None, 5)
    ]
    docs = table("doc_id bigint, text string, row_key int", rows)
    benchmark = table(BENCHMARK_SCHEMA, [(9, " ".join(QUESTION_WORDS).upper())])
    spans = {
        row.doc_id: row.spans for row in find_contamination(docs, benchmark).collect()
    }
    assert spans == {
        1: [(0, 13)],
        2: [(0, 13)],
        3: [],
        4: [(1, 21), (22, 35)],
        None: [],
    }
    assert_same_rows(
        collect_rows(drop_contaminated(docs, benchmark)), [rows[1], rows[2], rows[4]]
    )
