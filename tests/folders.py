"""Local filesystem helpers for testing jobs that read and write text files."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path


def write_text(path: Path, lines: Iterable[str]) -> str:
    """Write the lines to a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_part_files(directory: Path | str) -> list[Path]:
    """Return the part files in an output directory, sorted by name."""
    return sorted(Path(directory).glob("part-*"))


def read_output_lines(directory: Path | str) -> list[str]:
    """Return the lines of all part files in an output directory, in file name order."""
    return "".join(
        file.read_text(encoding="utf-8") for file in list_part_files(directory)
    ).split("\n")[:-1]


def snapshot_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, recursively."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }
