"""Intermediate tables in the shared folder that `spark.checkpoint.dir` names.

A table written there outlives any executor, cuts the lineage of iterative jobs and gives the
optimiser a true size to plan with. Each application works in a folder of its own, which is
removed when the application ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, lit

from wordcast.runtime import files
from wordcast.runtime.session import get_local_checkpoint_folder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return root or get_local_checkpoint_folder(spark.sparkContext.master)


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_folder := _scope_folder.get():
        return scope_folder
    root = get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = files.create_temp_folder(spark, root, "wordcast")
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch space."""
    return files.join_path(_get_scratch_folder(spark), f"{prefix}-{uuid4().hex}")


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return `output`, raising if it already exists, or a new scratch path if it is not set."""
    return (
        files.require_new_path(spark, output)
        if output
        else new_scratch_path(spark, "output")
    )


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` to a scratch table with the given Parquet `options` and return that table."""
    folder = new_scratch_path(df.sparkSession, "table")
    table = files.write_table(df, folder, options=options)
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`, which must no longer be in use; ignore others."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            files.remove_folder(table.sparkSession, folder)


def materialize_with_totals(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Row]:
    """Materialize `df` and return the table with its `aggregates`, which are 0 if it is empty."""
    table = materialize(df)
    return (
        table,
        table.agg(*(coalesce(aggregate, lit(0)) for aggregate in aggregates)).first(),
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Intended for long-running jobs."""
    with files.temporary_folder(spark, _get_scratch_folder(spark), "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)
