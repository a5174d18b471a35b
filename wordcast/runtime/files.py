"""File and folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, name: str) -> str:
    """Return the path or URI of `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, using the default file system if it has no scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_new_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise if it already exists, so that a job fails fast."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    return path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the content of a small text file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = join_path(parent, f"{prefix}-{uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named folder in `parent` and delete it when the context exits."""
    folder = join_path(parent, f"{prefix}-{uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on new folders that the caller created in this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.delete(hadoop_path, True)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` as a new Parquet table and return that table."""
    writer = rows.write.mode("errorifexists").options(**options or {})
    writer.parquet(path, partitionBy=list(partition_by) or None)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table.select(*rows.columns) if partition_by else table
