"""Tests for keypad decoding against a brute-force search. All words are synthetic."""

from __future__ import annotations

import random
from functools import partial
from itertools import product

import pytest

from tests import expectations
from tests.compare import ask, collect_rows
from tests.made_up_data import write_tables
from wordcast.prediction.jobs import decode_keypad_text
from wordcast.prediction.keypad import encode_keypad_text
from wordcast.prediction.lattice import find_best_path


def test_sparse_search_matches_brute_force():
    rng = random.Random(1)

    def score_path(lattice: list[dict], path: tuple) -> float:
        steps = zip(lattice, [None, None, *path], [None, *path], path, strict=False)
        return sum(
            arcs.get((w1, w2, w3), arcs.get((None, w2, w3), arcs[None, None, w3]))
            for arcs, w1, w2, w3 in steps
        )

    for _ in range(300):
        trigrams = rng.sample(list(product("abc", repeat=3)), rng.randrange(12))
        bigrams = [(None, *trigram[n : n + 2]) for trigram in trigrams for n in (0, 1)]
        arcs_by_order = [[(None, None, word) for word in "abc"], bigrams, trigrams]
        lattice = [
            {
                arc: -float(rng.randrange(9))
                for arcs in arcs_by_order[: position + 1]
                for arc in arcs
            }
            for position in range(rng.randrange(1, 6))
        ]
        words, log_score = find_best_path(lattice)
        all_paths = product("abc", repeat=len(lattice))
        assert (
            log_score
            == score_path(lattice, words)
            == max(score_path(lattice, p) for p in all_paths)
        )


def test_long_lattice_is_searched_without_truncation():
    arcs = {(None, None, "a"): -2.0, (None, None, "b"): -1.0}
    assert find_best_path([arcs] * 50_000) == (["b"] * 50_000, -50_000)


def test_highly_ambiguous_passages_are_decoded_exactly(
    spark, as_on_a_cluster, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(2)
    words = [*map("".join, product("אבג", "דה")), *"רשת2", "א\U0001f600", "ב\U0001f600"]

    def generate_text(n_words: int, extra_words: tuple[str, ...] = ()) -> str:
        return " ".join(rng.choices([*words, *extra_words], k=n_words))

    lines = [
        f"{generate_text(3)}\t1990\t{rng.choice([-1, 1, 2, 40, 900])}\t1"
        for _ in range(70)
    ]
    bodies = [generate_text(30, ("או",)) for _ in range(20)]
    bodies += [generate_text(1500), None, "", *["ר ש ת"] * 9, "ת ת ת"]
    tables = {
        "corpus_lines": [(n, None, line) for n, line in enumerate(lines)],
        "passages": [(n, None, None, None, body) for n, body in enumerate(bodies)],
    }
    data_dir = write_tables(tmp_path, tables)
    rows = collect_rows(decode_keypad_text(spark, data_dir))
    expectations.decode_keypad_text(rows, partial(ask, data_dir))
    assert any(row[-1] for row in rows)


def test_rejects_letter_mapped_to_multiple_keys():
    with pytest.raises(ValueError, match="one key"):
        encode_keypad_text("text", ["abc", "cde"])
