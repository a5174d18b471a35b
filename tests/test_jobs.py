"""Tests that validate each table job against its reference SQL or its check in `expectations`."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests import expectations
from tests.compare import ask, assert_matches_sql, collect_rows
from wordcast.catalog import discover_table_jobs
from wordcast.runtime import files
from wordcast.sql import get_job_sql

JOBS = discover_table_jobs()
# The quality or error of these jobs is only measurable on a larger dataset.
JOBS_NEEDING_MORE_DATA = [
    "date_passages",
    "learn_suggestion_acceptance",
    "learn_word_vectors",
    "similar_words",
]
CASES = [(name, data) for name in JOBS for data in ("odd", "small", "empty")]
CASES += [(name, "medium") for name in JOBS_NEEDING_MORE_DATA]


def check_job(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    if sql := get_job_sql(JOBS[name]):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        getattr(expectations, name)(collect_rows(result_df), partial(ask, data_dir))


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs):
    """Run the selected cases in a thread pool, since query planning dominates on tiny tables."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, data): pool.submit(check_job, spark, name, data_dirs[data])
        for name, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", ["encode_model", "fit_subcorpus_mixture", "learn_word_classes"]
)
def test_job_tolerates_executor_loss_between_steps(spark, data_dirs, monkeypatch, name):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write_table = files.write_table
    written_tables = []

    def write_and_simulate_executor_loss(df, path, *args, **options):
        table = original_write_table(df, path, *args, **options)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        written_tables.append(table)
        return table

    monkeypatch.setattr(files, "write_table", write_and_simulate_executor_loss)
    check_job(spark, name, data_dirs["odd"])
    assert len(written_tables) > 2
