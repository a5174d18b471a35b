"""Tests for exact deduplication by length, prefix and full hash."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up_texts import EDGE_CASE_TEXTS, prose
from wordcast.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, kept string, count int"
LONG_TEXT = prose(1, 2000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[5:],
    *(prose(seed % 150) for seed in range(200)),
    *(f"{LONG_TEXT} {suffix}" for suffix in ("a", "b", "a", "A", "a ")),
    *("é", "é", "ab", "-"),
    *["one hot text"] * 300,
]
DOCS = [
    *enumerate(TEXTS),
    (None, "ab"),
    *[(None, "no id")] * 2,
    *[(900, "twice")] * 2,
    (900, "z"),
]
ROWS = [(*doc, "clash", 7) for doc in DOCS]


def group_ids_by_text() -> dict[str, list[int | None]]:
    groups = defaultdict(list)
    for doc_id, text in sorted(DOCS, key=lambda doc: -1 if doc[0] is None else doc[0]):
        groups[text or ""].append(doc_id)
    return groups


@pytest.mark.parametrize("settings", [{}, {"prefix_chars": 1, "bitmap_bytes": 1}])
def test_duplicate_groups_match_grouping_by_full_text(table, as_on_a_cluster, settings):
    result = exact_dedup.exact_duplicate_groups(table(SCHEMA, ROWS), **settings)
    assert result.columns == ["doc_id", "kept", "count", "keep_id", "group_size"]
    groups = group_ids_by_text().values()
    expected = [(i, i == ids[-1], 7, ids[-1], len(ids)) for ids in groups for i in ids]
    assert_same_rows(collect_rows(result), expected)


def test_keeps_one_row_per_text_without_python_udfs(table):
    deduped_df = exact_dedup.drop_exact_duplicates(table(SCHEMA, ROWS))
    expected = [
        (ids[-1], text, "clash", 7) for text, ids in group_ids_by_text().items()
    ]
    assert_same_rows(
        [(i, text or "", *rest) for i, text, *rest in collect_rows(deduped_df)],
        expected,
    )
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan) and "WindowGroupLimit" in plan


def test_texts_with_unique_length_or_prefix_are_not_hashed(table):
    unique_length_texts = ["x" * n for n in range(300, 1300)]
    unique_prefix_texts = [f"{n:04d} and the same rest" for n in range(1000)]
    colliding_texts = ["y" * 2000 + suffix for suffix in "abb"]
    docs = table(
        "text string",
        [
            (text,)
            for text in unique_length_texts + unique_prefix_texts + colliding_texts
        ],
    )
    candidates = collect_rows(
        exact_dedup.mark_duplicate_candidates(docs, "suspect").where("suspect")
    )
    assert sorted(text for text, _ in candidates) == colliding_texts


def test_saturated_bitmap_misses_no_duplicates(spark):
    docs = spark.range(150_000).selectExpr(
        "id AS doc_id", "string(id % 100000) AS text"
    )
    groups = exact_dedup.exact_duplicate_groups(docs, bitmap_bytes=8192)
    size_counts = collect_rows(groups.groupBy("group_size", "kept").count())
    assert_same_rows(
        size_counts, [(1, True, 50_000), (2, True, 50_000), (2, False, 50_000)]
    )


def test_empty_input_returns_no_rows(table):
    assert exact_dedup.exact_duplicate_groups(table(SCHEMA, [])).isEmpty()
    assert exact_dedup.drop_exact_duplicates(table(SCHEMA, [])).isEmpty()
