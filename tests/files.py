"""Helpers for creating and inspecting directory trees."""

from __future__ import annotations

import csv
from collections.abc import Mapping
from pathlib import Path


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def fingerprint(root: str | Path) -> dict[Path, int]:
    """Map each file under ``root`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def read_csv_files(root: str | Path) -> list[list[list[str]]]:
    """Return the records of each CSV part file under ``root``, ordered by path."""
    tables = []
    for path in sorted(path for path in Path(root).rglob("part-*") if path.is_file()):
        with path.open(encoding="utf-8", newline="") as csv_file:
            tables.append(list(csv.reader(csv_file)))
    return tables
