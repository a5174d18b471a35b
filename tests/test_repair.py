"""Tests for repairing a saved run, using synthetic incorrect and malformed lines."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.expectations import reference_model
from tests.folders import read_output_lines, write_text
from wordcast.maintenance.repair import repair_run

LARGE_COUNT = 2**33
SAVED_STAGE_LINES = [
    *["a b c\t10, 10, 5"] * 2,
    *("a b c\t9, 99, 99", "a b c\t10, 5, 5, 77"),
    *(
        f"a b d\t1, 1, 1, {LARGE_COUNT}",
        "b c d\t1, 1, -2",
        "a b e\t0, 0, 0",
        "a b e\t1, 1, 1, 0",
    ),
    *("a b\t1, 2, 3", "x y z\tnull, 2, 3", "total words:\t7", ""),
]


def test_repair_recomputes_from_trigram_counts_and_is_idempotent(spark, tmp_path):
    first_output = tmp_path / "once"
    second_output = tmp_path / "twice"
    rows = collect_rows(
        repair_run(
            spark, write_text(tmp_path / "saved", SAVED_STAGE_LINES), str(first_output)
        )
    )
    model = reference_model(
        {(*"abc",): 5, (*"abd",): LARGE_COUNT, (*"abe",): 0, (*"bcd",): -2}
    )
    c0 = 3 * (LARGE_COUNT + 3)
    b_count = LARGE_COUNT + 3
    ab_count = LARGE_COUNT + 5
    expected = [
        (
            *"abd",
            c0,
            b_count,
            ab_count,
            LARGE_COUNT - 2,
            LARGE_COUNT,
            LARGE_COUNT,
            model[*"abd"],
            0,
            None,
        ),
        (*"abc", c0, b_count, ab_count, 3, 3, 5, model[*"abc"], 1, 0.5),
        (*"abe", c0, b_count, ab_count, 0, 0, 0, 0.0, 2, None),
        (*"bcd", c0, 3, 3, LARGE_COUNT - 2, -2, -2, None, 3, None),
    ]
    assert_same_rows(rows, expected)
    assert read_output_lines(first_output / "total") == [f"total words:\t{c0}"]
    assert "b c d\t3, 3, -2" in read_output_lines(first_output / "context")
    assert f"a b c\t{c0}, 3, 3, 5" in read_output_lines(first_output / "target")
    assert read_output_lines(first_output / "model")[-1] == "b c d\tNaN"

    rerun_df = repair_run(
        spark,
        [str(first_output / "context"), str(first_output / "target")],
        str(second_output),
    )
    assert_same_rows(collect_rows(rerun_df), [(*row[:-1], row[-3]) for row in rows])


def test_repair_rejects_existing_output_and_64_bit_overflow(spark, tmp_path):
    stats_path = write_text(tmp_path / "saved", [f"a b c\t1, 1, {2**62}"])
    with pytest.raises(FileExistsError):
        repair_run(spark, stats_path, str(tmp_path))
    with pytest.raises(ValueError, match="64 bits"):
        repair_run(spark, stats_path, str(tmp_path / "repaired"))
    assert not (tmp_path / "repaired").exists()


def test_large_offsetting_counts_are_summed_exactly(spark, tmp_path):
    max_long = 2**63 - 1
    counts = {"a b a": max_long, "b a b": -max_long, "a a a": -5}
    stats_path = write_text(
        tmp_path / "saved", [f"{trigram}\t1, 1, {n}" for trigram, n in counts.items()]
    )
    repaired_df = repair_run(spark, stats_path, str(tmp_path / "repaired"))
    expected = [
        (*"aaa", -15, max_long - 15, -10, max_long - 15, -10, -5),
        (*"aba", -15, -max_long, 0, max_long - 15, 0, max_long),
        (*"bab", -15, max_long - 15, 0, -max_long, 0, -max_long),
    ]
    assert_same_rows([row[:9] for row in collect_rows(repaired_df)], expected)
