"""Tests for keystroke counts of very long words and words that are prefixes of other words."""

from __future__ import annotations

from tests.compare import assert_same_rows, collect_rows
from tests.test_skew import get_final_plan
from wordcast.evaluation.replay import count_keystrokes_per_word
from wordcast.runtime.scratch import materialize


def test_counts_keystrokes_without_broadcasting_prefixes(table, capsys):
    long_word = "z" * 400
    scores = {"a": 1, "ab": 2, "abc": 4, "abd": 3, "abe": 5, "b": 9, long_word: 1}
    candidate_rows = [("", word, float(score)) for word, score in scores.items()]
    candidate_rows += [("y", "abd", 1.0), ("x y", "only", 0.5)]
    cases = [
        (None, None, "a", 1),
        (None, None, "ab", 2),
        (None, None, "abc", 1),
        (None, None, "abd", 3),
        (None, "y", "abd", 0),
        (None, None, long_word, 1),
        ("x", "y", "only", 0),
        ("x", "y", "b", 1),
        (None, "y", "only", 4),
        (None, None, "unknown", 7),
    ]
    requests_df = table(
        "request_id bigint, w1 string, w2 string, chosen_word string",
        [(i, *case[:3]) for i, case in enumerate(cases)],
    )
    candidates_df = table("history string, word string, score double", candidate_rows)
    result_df = count_keystrokes_per_word(
        materialize(requests_df), materialize(candidates_df), k=2
    )
    plan = get_final_plan(result_df, capsys).splitlines()
    expected = [
        (i, len(word), n, len(word) - n) for i, (_, _, word, n) in enumerate(cases)
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert not [
        line for line in plan if "BroadcastHashJoin" in line and "history" in line
    ]


def test_word_equal_to_prefix_counts_toward_top_k(table):
    candidate_rows = [("", "ab", 2.0), ("", "abcde", 1.0)]
    candidates_df = table("history string, word string, score double", candidate_rows)
    requests_df = table(
        "request_id bigint, w1 string, w2 string, chosen_word string",
        [(1, None, None, "abcde")],
    )
    assert collect_rows(count_keystrokes_per_word(requests_df, candidates_df, k=1)) == [
        (1, 5, 3, 2)
    ]
