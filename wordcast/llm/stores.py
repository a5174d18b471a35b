"""Resolve Spark paths to PyArrow filesystems for file access inside Python tasks."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a path or URI, and the path within that filesystem."""
    scheme = urlparse(path).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(
        path.replace("s3a:", "s3:", 1) if scheme == "s3a" else path
    )
