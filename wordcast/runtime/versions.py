"""Versioned storage for outputs that are written repeatedly by reruns, restarts or streams.

Each write goes to a new numbered folder and is committed by adding a marker file, so readers never
see partial output and nothing is overwritten. Only one job may write to a folder at a time. A
writer can delete only the versions it published itself; cleaning up the rest is left to the
storage owner.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wordcast.runtime import files

PUBLISH_MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v[0-9]{8}")


@dataclass(frozen=True)
class Version:
    """A committed output and the metadata (`notes`) published with it."""

    name: str
    path: str
    notes: dict[str, Any]

    @property
    def schema(self) -> StructType:
        """The schema of a version that holds a table."""
        return StructType.fromJson(self.notes["schema"])


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions, where the latest committed version is current."""

    spark: SparkSession
    root: str
    _own: list[Version] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def _names(self) -> list[str]:
        return list(
            filter(_VERSION_NAME.fullmatch, files.list_names(self.spark, self.root))
        )

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._names()):
            marker_path = files.join_path(
                files.join_path(self.root, name), PUBLISH_MARKER
            )
            if files.exists(self.spark, marker_path):
                yield self._version(
                    name, json.loads(files.read_text_file(self.spark, marker_path))
                )

    def _version(self, name: str, metadata: dict[str, Any]) -> Version:
        return Version(
            name, files.join_path(self.root, metadata.get("files_in", name)), metadata
        )

    def latest(self) -> Version | None:
        """Return the current version, or None if nothing has been committed."""
        return next(self.finished(), None)

    def current(self) -> Version:
        """Return the current version, or raise if nothing has been committed."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no finished output in {self.root}")
        return version

    def publish(self, write_fn: Callable[[str], object], **metadata: Any) -> Version:
        """Call `write_fn` with a new version path and commit that version if it succeeds."""
        existing_names = self._names()
        name = f"v{int(existing_names[-1][1:]) + 1 if existing_names else 1:08d}"
        path = files.join_path(self.root, name)
        write_fn(path)
        files.write_text_atomic(
            self.spark, files.join_path(path, PUBLISH_MARKER), json.dumps(metadata)
        )
        self._own.append(self._version(name, metadata))
        return self._own[-1]

    def publish_unchanged(self, **metadata: Any) -> Version:
        """Republish the current version with additional metadata, without copying its files."""
        current = self.current()
        return self.publish(
            lambda _: None, **{"files_in": current.name, **current.notes, **metadata}
        )

    def retire(self, keep: int) -> None:
        """Delete versions published by this instance, except its latest `keep` distinct outputs."""
        if keep < 1:
            raise ValueError("the current version must be kept")
        retained_paths = list(dict.fromkeys(version.path for version in self._own))[
            -keep:
        ]
        while self._own and self._own[0].path not in retained_paths:
            files.remove_folder(
                self.spark, files.join_path(self.root, self._own.pop(0).name)
            )

    def publish_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: Any
    ) -> Version:
        """Publish `df` as a Parquet table."""
        return self.publish(
            lambda path: df.write.parquet(path, partitionBy=list(partition_by) or None),
            schema=df.schema.jsonValue(),
            **metadata,
        )

    def read_table(self) -> DataFrame:
        """Return the most recently published table."""
        version = self.current()
        return self.spark.read.schema(version.schema).parquet(version.path)


class IncrementalAggregate:
    """A persisted aggregate that applies each numbered batch of changes exactly once.

    `merge_fn` must merge rows with the same key into one row with the same schema. Each batch is
    stored as a separate part, so write cost depends on the batch size rather than the table size.
    Parts are merged on read, and once there are `max_parts` the next batch compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ) -> None:
        self._folder = VersionedFolder(spark, root)
        self._fold = merge_fn
        self._max_parts = max_parts

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._folder.latest() is not None

    def create(self, df: DataFrame) -> None:
        """Initialize the table from `df`."""
        if self.exists():
            raise FileExistsError(f"there is already a table in {self._folder.root}")
        self._folder.publish_table(df, earlier_parts=[], applied=[])

    def add(self, changes: DataFrame, batch_id: int) -> bool:
        """Merge a batch and record its id atomically. Return False for a replayed batch."""
        version = self._folder.latest()
        applied_ranges = version.notes["applied"] if version else []
        if any(first <= batch_id <= last for first, last in applied_ranges):
            return False
        parts = self._parts(version) if version else []
        if len(parts) >= self._max_parts:
            changes = self._stored_rows(version).unionByName(changes)
            parts = []
        self._folder.publish_table(
            self._fold(changes),
            earlier_parts=parts,
            applied=_add_to_ranges(applied_ranges, batch_id),
        )
        return True

    def read(self) -> DataFrame:
        """Return the aggregate merged across all stored parts."""
        return self._fold(self._stored_rows(self._folder.current()))

    @staticmethod
    def _parts(version: Version) -> list[str]:
        return [*version.notes["earlier_parts"], version.name]

    def _stored_rows(self, version: Version) -> DataFrame:
        paths = [
            files.join_path(self._folder.root, name) for name in self._parts(version)
        ]
        return self._folder.spark.read.schema(version.schema).parquet(*paths)


def _add_to_ranges(ranges: list[list[int]], number: int) -> list[list[int]]:
    """Add a number to a list of inclusive ranges, merging adjacent ranges."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, [number, number]]):
        if merged and first == merged[-1][1] + 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
