"""The `warc` Spark data source for reading and writing web archives.

Each row is one record. Common header fields have their own columns; the rest are stored in the
`headers` map, keyed by lowercase name. The block of an HTTP record is split into `http_headers`
and `payload`; any other block goes entirely into `payload`.

Header predicates are pushed down through the `where` option and evaluated before a block is read.
They apply to that load only. Filters on the resulting DataFrame are not pushed down, because Spark
shares a single set of pushed filters among all scans of a Python data source, which would give
incorrect results for a self-union or self-join.
"""

from __future__ import annotations

import io
import json
import operator
import posixpath
import zlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordcast.llm import warc_format
from wordcast.llm.stores import resolve_filesystem
from wordcast.runtime.files import qualify_path
from wordcast.runtime.shipping import ship_package

# Standard WARC header fields that have a dedicated column, keyed by column name.
FIELD_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HEADER_COLUMNS = dict.fromkeys(FIELD_COLUMNS, "string") | {
    "block_bytes": "long",
    "file": "string",
}
_BLOCK_COLUMNS = {"http_headers": "string", "payload": "binary"}
COLUMNS = {**_HEADER_COLUMNS, "headers": "map<string, string>", **_BLOCK_COLUMNS}

_BATCH_BYTES = 4 << 20
_COMPARISON_OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    "starts with": str.startswith,
    "ends with": str.endswith,
    "contains": operator.contains,
}

Condition = tuple[str, str, Any]
Split = tuple[str, int, int]


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Sequence[Condition] = (),
    partition_bytes: int = 16 << 20,
) -> DataFrame:
    """Read records matching all `where` conditions from a `.warc` or `.warc.gz` file or directory.

    A condition is a tuple such as `("record_type", "=", "response")`. It refers to a header column,
    or to any other field as `headers.<lowercase name>`. Supported operators are
    `= != < <= > >= in`, `starts with`, `ends with`, `contains` and the null-safe `is`; each can be
    prefixed with `not`. Nulls follow SQL semantics.

    Files are split or bin-packed into partitions of `partition_bytes`. Only files with one gzip
    member per record are splittable. Blocks are decoded only if `columns` includes `payload` or
    `http_headers`, and are then read in full regardless of size. Missing fields are null, a
    directory without archives yields no rows, and a corrupt file raises an error with its name.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{c} {COLUMNS[c]}" for c in columns)
    )
    conditions_json = json.dumps([*map(_validate_condition, where)])
    return reader.load(
        qualify_path(spark, path), where=conditions_json, partitionBytes=partition_bytes
    )


def write_warc(
    records: DataFrame, path: str, gzip_level: int = 1, file_bytes: int = 256 << 20
) -> None:
    """Append `records` to a directory as new files of about `file_bytes` each.

    A `gzip_level` of 0 disables compression. The WARC standard requires `record_type`, `record_id`
    and `date`. Null fields are omitted, a null payload is written as empty, and unknown columns
    are ignored. Files are staged until the whole job succeeds, so lost or retried tasks never
    produce duplicates and a failed job deletes its files. Empty input writes no files.
    """
    register(records.sparkSession)
    known_columns = [
        col(name).cast(dtype)
        for name, dtype in COLUMNS.items()
        if name in records.columns
    ]
    writer = records.select(*known_columns).write.format("warc").mode("append")
    writer.save(
        qualify_path(records.sparkSession, path),
        gzipLevel=gzip_level,
        fileBytes=file_bytes,
    )


def register(spark: SparkSession) -> None:
    """Register the `warc` data source with the session."""
    ship_package(spark)
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources via the thread's active session, which new threads lack.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


class WarcSource(ds.DataSource):
    """Data source for WARC files.

    Read options: `where` (a JSON list), `partitionBytes`. Write options: `gzipLevel`, `fileBytes`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 16 << 20))
        conditions = [
            *map(_validate_condition, json.loads(self.options.get("where", "[]")))
        ]
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), partition_bytes, conditions
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; use the mode 'append'")
        gzip_level = self.options.get("gzipLevel", 1)
        file_bytes = self.options.get("fileBytes", 256 << 20)
        (filesystem, output_dir), staging = (
            resolve_filesystem(self.options["path"]),
            f"_staging-{uuid4().hex}",
        )
        filesystem.create_dir(f"{output_dir}/{staging}")
        return WarcWriter(
            self.options["path"], staging, int(gzip_level), int(file_bytes)
        )


@dataclass
class WarcReader(ds.DataSourceReader):
    """Reads the columns in `schema` from the records that match all `conditions`."""

    path: str
    schema: pa.Schema
    partition_bytes: int
    conditions: Sequence[Condition] = ()

    def partitions(self) -> list[ds.InputPartition]:
        split_groups: list[list[Split]] = [[]]
        remaining_bytes = self.partition_bytes
        for file in _list_archive_files(self.path):
            n_splits = (
                -(-file.size // self.partition_bytes)
                if file.path.endswith(".gz")
                else 1
            )
            split_offsets = [
                *(i * file.size // n_splits for i in range(n_splits)),
                file.size,
            ]
            for start, end in pairwise(split_offsets):
                if split_groups[-1] and end - start > remaining_bytes:
                    split_groups.append([])
                    remaining_bytes = self.partition_bytes
                split_groups[-1].append((file.path, start, end))
                remaining_bytes -= end - start
        return [ds.InputPartition(group) for group in split_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += 1024 + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, split: Split) -> Iterator[dict[str, Any]]:
        needs_block = any(name in _BLOCK_COLUMNS for name in self.schema.names)
        (filesystem, _), (file_path, start, end) = resolve_filesystem(self.path), split
        with io.BufferedReader(
            filesystem.open_input_file(file_path), 1 << 20
        ) as stream:
            try:
                for fields, read_block in warc_format.scan_split(stream, start, end):
                    row = _parse_header_columns(fields, file_path)
                    if all(
                        _evaluate_condition(condition, row)
                        for condition in self.conditions
                    ):
                        yield (
                            row | _parse_block_columns(row, read_block())
                            if needs_block
                            else row
                        )
            except (warc_format.MalformedArchiveError, zlib.error, EOFError) as error:
                raise warc_format.MalformedArchiveError(
                    f"{file_path}: {error}"
                ) from error


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """The final names of the files written by one task."""

    names: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writes files to a per-job `staging` directory and moves them into place on commit."""

    path: str
    staging: str
    gzip_level: int
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = resolve_filesystem(self.path)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        suffix = ".warc.gz" if self.gzip_level else ".warc"
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex}{suffix}"
            )
            staged_path = f"{output_dir}/{self.staging}/{file_names[-1]}"
            with filesystem.open_output_stream(staged_path, None, 1 << 20) as out:
                bytes_written = out.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += out.write(record)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_filesystem(self.path)

        def commit_file(name: str) -> None:
            filesystem.move(
                f"{output_dir}/{self.staging}/{name}", f"{output_dir}/{name}"
            )

        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    commit_file,
                    (name for message in messages for name in message.names),
                )
            )
        filesystem.delete_dir(f"{output_dir}/{self.staging}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = resolve_filesystem(self.path)
        filesystem.delete_dir(f"{output_dir}/{self.staging}")

    def _encode(self, row: dict[str, Any]) -> bytes:
        fields = [(name, row.get(column)) for column, name in FIELD_COLUMNS.items()]
        fields = [
            field
            for field in fields + (row.get("headers") or [])
            if field[1] is not None
        ]
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = (
                row["http_headers"].encode("latin-1") + warc_format.BLANK_LINE + block
            )
        record = warc_format.serialize_record(fields, block)
        return (
            warc_format.gzip_member(record, self.gzip_level)
            if self.gzip_level
            else record
        )


def _list_archive_files(path: str) -> list[fs.FileInfo]:
    filesystem, root = resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]

    def is_archive(file: fs.FileInfo) -> bool:
        is_hidden = any(
            name[0] in "._" for name in posixpath.relpath(file.path, root).split("/")
        )
        return (
            file.is_file and not is_hidden and file.path.endswith((".warc", ".warc.gz"))
        )

    listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(filter(is_archive, listing), key=lambda file: file.path)


def _parse_header_columns(fields: warc_format.Fields, file_path: str) -> dict[str, Any]:
    row = {
        column: fields.pop(name.lower(), None) for column, name in FIELD_COLUMNS.items()
    }
    return row | {
        "block_bytes": int(fields.pop("content-length")),
        "file": file_path,
        "headers": fields,
    }


def _parse_block_columns(row: dict[str, Any], block: bytes) -> dict[str, Any]:
    if (row["content_type"] or "").lower().startswith("application/http"):
        http_headers, separator, body = block.partition(warc_format.BLANK_LINE)
        if separator:
            return {"http_headers": http_headers.decode("latin-1"), "payload": body}
    return {"payload": block}


def _validate_condition(condition: Sequence[Any]) -> Condition:
    column, comparison, operand = condition
    if column not in _HEADER_COLUMNS and not column.startswith("headers."):
        raise ValueError(f"not a header column: {column}")
    if comparison.removeprefix("not ") not in (*_COMPARISON_OPERATORS, "is"):
        raise ValueError(f"not a comparison: {comparison}")
    return column, comparison, operand


def _evaluate_condition(condition: Condition, row: dict[str, Any]) -> bool | None:
    """Evaluate a condition using SQL three-valued logic, returning None for unknown."""
    column, comparison, operand = condition
    if comparison.startswith("not "):
        result = _evaluate_condition(
            (column, comparison.removeprefix("not "), operand), row
        )
        return None if result is None else not result
    value = (
        row[column]
        if column in row
        else row["headers"].get(column.removeprefix("headers."))
    )
    if comparison == "is":
        return value == operand
    return (
        None
        if None in (value, operand)
        else _COMPARISON_OPERATORS[comparison](value, operand)
    )
