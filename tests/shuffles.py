"""Measure the disk usage of shuffle files in a local Spark session."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.compare import collect_rows


def _shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def run_with_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Run a job and return its rows and the total bytes of new shuffle files left on disk."""
    existing_files = _shuffle_file_sizes(spark)
    result_df = job()
    rows = collect_rows(result_df)
    return rows, sum(
        size
        for file, size in _shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
