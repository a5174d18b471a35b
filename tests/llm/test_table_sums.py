"""Tests that per-task tables sum to the same result regardless of task count and merge order."""

from __future__ import annotations

import numpy as np
import pytest

from wordcast.llm.language_model import tasks_for_round
from wordcast.llm.table_sums import sum_over_texts


@pytest.mark.parametrize(
    "n_tasks, rounded", [(None, False), (2, False), (2, True), (300, True)]
)
def test_sums_match_bincount(spark, n_tasks, rounded):
    def add_counts(counts, texts):
        np.add.at(counts, [int(text) for text in texts.to_pylist()], 1)

    docs = spark.range(0, 30_011, 1, 5).selectExpr("string(id % 37 * 1000) AS text")
    total = sum_over_texts(
        docs, "text", (40_000,), add_counts, rounded=rounded, n_tasks=n_tasks
    )
    expected = np.bincount(np.arange(30_011) % 37 * 1000, minlength=40_000)
    np.testing.assert_allclose(total, expected, rtol=0.012 if rounded else 0)


def test_training_task_count_scales_with_corpus_size_not_cluster_size():
    assert tasks_for_round(0, n_cores=4000) == 2
    assert tasks_for_round(10**7, n_cores=8) == tasks_for_round(10**7, n_cores=4000)
    assert tasks_for_round(2**30, n_cores=4000) == 8 * tasks_for_round(
        2**27, n_cores=4000
    )
    assert tasks_for_round(10**12, n_cores=4000) > 4000
