"""Store a small state value as numbered JSON files, with atomic updates."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from monthwise.storage import exists, read_text, write_text


@dataclass(frozen=True)
class VersionStore:
    """Stores each version as a full snapshot, so only the latest is read. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def latest(self, default: Any) -> Any:
        """Return the most recently appended value, or ``default`` if the store is empty."""
        count = self._count()
        return (
            json.loads(read_text(self.spark, self._file(count - 1)))
            if count
            else default
        )

    def append(self, value: Any) -> None:
        """Write ``value`` as a new version."""
        write_text(self.spark, self._file(self._count()), json.dumps(value))

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"

    def _count(self) -> int:
        """Count the versions. They are contiguous, so an exponential search avoids listing the directory."""
        limit = 1
        while exists(self.spark, self._file(limit - 1)):
            limit *= 2
        return bisect_left(
            range(limit - 1),
            True,
            limit // 2,
            key=lambda n: not exists(self.spark, self._file(n)),
        )
