"""Tests for corpus line parsing and validation. All lines are synthetic, and many are malformed."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from wordcast.operators.counts import count_corpus, trigram_counts
from wordcast.operators.records import parse_valid_records, get_rejected_records
from wordcast.operators.wordlist import WordList

STOP_WORDS = [("*",), ('"',), ("1",)]

# Maps each line to its parsed count if it is valid, or to its rejection reason otherwise.
EXPECTED_BY_LINE = {
    "a b c\t2000\t5\t1": 5,
    "a b c\t2000\t5\t4\t3": 5,
    "\t a b c\t2000\t5\t1 ": 5,
    "\x1fa b c\t2000\t5\t1\x00": 5,
    "a  b   c \t2000\t5\t1": 5,
    "a\x0bb\x0cc\t2000\t5\t1": 5,
    "a b c\t\t5\tx": 5,
    "a b c\t2000\t+5\t1": 5,
    "a b c\t2000\t-5\t1": -5,
    "a b c\t2000\t0\t1": 0,
    "a b c\t2000\t000000000005\t1": 5,
    "a b c\t2000\t2147483647\t1": 2147483647,
    "a b c\t2000\t-2147483648\t1": -2147483648,
    '"a b c\t2000\t5\t1': 5,
    "a 2 c\t2000\t5\t1": 5,
    "a , c\t2000\t5\t1": 5,
    None: "null_line",
    "": "few_fields",
    "a b c\t2000\t5": "few_fields",
    "a b c\t2000\t5\t": "few_fields",
    "\t2000\t5\t1": "few_fields",
    "a b c\t2000\tfive\t1": "bad_count",
    "a b c\t2000\t\t1": "bad_count",
    "a b c\t2000\t 5\t1": "bad_count",
    "a b c\t2000\t5.0\t1": "bad_count",
    "a b c\t2000\t2147483648\t1": "bad_count",
    "a b c\t2000\t\u0665\t1": "bad_count",
    "a *\t2000\tx\t1": "bad_count",
    "a b\t2000\t5\t1": "not_trigram",
    "a * c d\t2000\t5\t1": "not_trigram",
    "a\u00a0b c\t2000\t5\t1": "not_trigram",
    "a * c\t2000\t5\t1": "stop_word",
    "a b 1\t2000\t5\t1": "stop_word",
    '" b c\t2000\t5\t1': "stop_word",
}


@pytest.mark.parametrize(
    "max_inline", [1000, 2], ids=["short stop list", "joined stop list"]
)
def test_each_line_is_either_valid_or_rejected(table, max_inline):
    lines_df = table("line string", [(line,) for line in EXPECTED_BY_LINE])
    stop_words = WordList(
        table("word string", [*STOP_WORDS, ("*",), (None,)]), max_inline
    )
    valid_rows = collect_rows(
        parse_valid_records(lines_df, stop_words).select("line", "match_count")
    )
    rejected_rows = collect_rows(get_rejected_records(lines_df, stop_words))
    assert_same_rows(valid_rows + rejected_rows, EXPECTED_BY_LINE.items())


def test_empty_stop_list_drops_no_records(table):
    lines_df = table("line string", [("a * c\t2000\t5\t1",)])
    assert (
        parse_valid_records(lines_df, WordList(table("word string", []))).count() == 1
    )


def parse_by_hand(line: str) -> tuple | None:
    fields = line.strip("".join(map(chr, range(33)))).split("\t")
    if len(fields) < 4 or not re.fullmatch("[+-]?[0-9]+", fields[2]):
        return None
    words = re.findall(r"\S+", fields[0], re.ASCII)
    if len(words) != 3 or not -(2**31) <= int(fields[2]) < 2**31:
        return None
    year = int(fields[1]) if re.fullmatch("[0-9]{4}", fields[1]) else None
    return None if {*zip(words)} & {*STOP_WORDS} else (*words, year, int(fields[2]))


@st.composite
def damaged_lines(draw) -> str:
    line = draw(
        st.sampled_from(["a ב c\t1999\t7\t1", "a b c\t1999\t2147483647\t1\tmore"])
    )
    for _ in range(draw(st.integers(0, 3))):
        position = draw(st.integers(0, len(line)))
        noise = draw(
            st.text(" \t\x00\x0b\x1f\x85\u00a0\u2028+-.01*א\U0001f600", max_size=2)
        )
        line = line[:position] + noise + line[position + draw(st.integers(0, 1)) :]
    return line


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(damaged_lines(), min_size=150, max_size=200))
def test_fuzzed_lines_match_reference_parser(table, lines):
    stop_words = WordList(table("word string", STOP_WORDS))
    valid_df = parse_valid_records(table("line string", zip(lines)), stop_words)
    actual = collect_rows(valid_df.select("w1", "w2", "w3", "pub_year", "match_count"))
    assert_same_rows(actual, filter(None, map(parse_by_hand, lines)))
    preaggregated_df = count_corpus(table("line string", zip(lines)), stop_words)
    assert_same_rows(
        collect_rows(preaggregated_df), collect_rows(trigram_counts(valid_df))
    )
