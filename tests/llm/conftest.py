"""Fixtures for the training-data operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    """Use few partitions, since test tables are tiny and each Python task has startup overhead."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
