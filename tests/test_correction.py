"""Tests for spelling correction when the stored vocabulary looks small enough to broadcast."""

from __future__ import annotations

from tests.compare import assert_same_rows, collect_rows
from tests.test_skew import get_final_plan
from wordcast.prediction.correction import find_edit_candidates
from wordcast.runtime.scratch import materialize


def test_only_word_lengths_are_broadcast(spark, table, capsys):
    vocabulary_df = materialize(
        spark.range(2000).selectExpr("concat('word', id) AS word")
    )
    typos_df = materialize(
        table("word string", [("wrd17",), ("ward1999",), ("other",)])
    )
    candidates_df = find_edit_candidates(typos_df, vocabulary_df)
    broadcast_joins = [
        line
        for line in get_final_plan(candidates_df, capsys).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert all("length" in join and "LeftSemi" in join for join in broadcast_joins)
    assert_same_rows(
        collect_rows(candidates_df), [("wrd17", "word17"), ("ward1999", "word1999")]
    )
