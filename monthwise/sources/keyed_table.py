"""A partitioned Parquet table with atomic upserts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import empty_frame
from monthwise.operators.columns import select_or_null
from monthwise.sources.versions import VersionStore
from monthwise.storage import list_child_names, make_folder

# The ``partition`` expression of an unpartitioned table, and the name of its only partition.
DEFAULT_PARTITION = "0"


@dataclass
class _Manifest:
    """The folders that make up each partition: a compacted snapshot and the deltas written since."""

    version: int = -1
    snapshots: dict[str, str] = field(default_factory=dict)
    changes: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each partition is a snapshot plus the deltas from later upserts.

    ``merge`` reduces any mix of existing and new rows to one row per key. ``partition`` is a SQL expression on the
    key that yields a bounded set of plain values, such as a hash bucket or a quarter. An upsert writes only a
    delta, and a partition that already has more than ``max_changes`` deltas is compacted into a new snapshot.

    Each write goes to a new folder and becomes visible once a new manifest version references it, so an interrupted
    write leaves the table unchanged. Old folders are retained for active readers. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    max_changes: int = 12
    partition: str = DEFAULT_PARTITION

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._state().version

    def snapshots(self) -> dict[str, str]:
        """Return the path of each partition's latest snapshot."""
        return {
            partition: f"{self.path}/{folder}"
            for partition, folder in self._state().snapshots.items()
        }

    def last_snapshot(self) -> str | None:
        """Return the path of an unpartitioned table's latest snapshot, if any."""
        return self.snapshots().get(DEFAULT_PARTITION)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        if self.partition == DEFAULT_PARTITION:
            return {DEFAULT_PARTITION}
        return {
            name
            for (name,) in df.selectExpr(f"string({self.partition})")
            .distinct()
            .collect()
        }

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the unmerged rows of ``partitions`` (all by default). Files in other partitions are not opened."""
        return self._rows(self._state(), partitions)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit. Return an empty DataFrame if it was never written."""
        manifest = self._state()
        return (
            self.merge(self._rows(manifest))
            if manifest.changes
            else self._rows(manifest)
        )

    def upsert(
        self, df: DataFrame, version: int | None = None, snapshot: bool = False
    ) -> None:
        """Upsert ``df`` into the table. With ``snapshot``, rewrite the affected partitions as new snapshots.

        An already committed ``version`` is skipped, which makes micro-batch replays idempotent.
        """
        manifest = self._state()
        df = select_or_null(df, self.schema)
        if version is not None and version <= manifest.version:
            return
        if snapshot:
            is_new = manifest.version < 0 and self.partition != DEFAULT_PARTITION
            affected = set() if is_new else self.partitions_of(df)
            self._take_snapshots(
                manifest, self._rows(manifest, affected).unionByName(df), affected
            )
        else:
            self._add_changes(manifest, self._write(df))
        self._commit(manifest, version)

    def upsert_batches(self, df: DataFrame, batch_col: str = "batch") -> None:
        """Commit one upsert per date in ``batch_col``, oldest first, in a single pass over ``df``."""
        folder = self._write(
            select_or_null(df, self.schema).withColumn("upsert", F.col(batch_col)),
            "upsert",
        )
        manifest = self._state()
        for batch_folder in self._children(folder, "upsert").values():
            self._add_changes(manifest, batch_folder)
            self._commit(manifest)

    def replace(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite ``partitions``, and any other partition present in ``df``, with the merged rows of ``df``."""
        manifest = self._state()
        self._take_snapshots(manifest, select_or_null(df, self.schema), partitions)
        self._commit(manifest)

    def _versions(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.path}/_versions")

    def _state(self) -> _Manifest:
        return _Manifest(**self._versions().latest({}))

    def _commit(self, manifest: _Manifest, version: int | None = None) -> None:
        manifest.version = manifest.version + 1 if version is None else version
        self._versions().append(asdict(manifest))

    def _rows(
        self, manifest: _Manifest, partitions: Collection[str] | None = None
    ) -> DataFrame:
        deltas = [
            (partition, folder)
            for partition, folders in manifest.changes.items()
            for folder in folders
        ]
        paths = [
            f"{self.path}/{folder}"
            for partition, folder in (*manifest.snapshots.items(), *deltas)
            if partitions is None or partition in partitions
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_frame(self.spark, self.schema)
        )

    def _write(self, df: DataFrame, *outer_partition_cols: str) -> str:
        folder = uuid.uuid4().hex
        output_df = df.withColumn("part", F.expr(self.partition))
        if self.partition != DEFAULT_PARTITION:
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy(*outer_partition_cols, "part").parquet(
            f"{self.path}/{folder}"
        )
        return folder

    def _children(self, folder: str, column: str) -> dict[str, str]:
        names = [
            name
            for name in list_child_names(self.spark, f"{self.path}/{folder}")
            if name.startswith(f"{column}=")
        ]
        return {name.removeprefix(f"{column}="): f"{folder}/{name}" for name in names}

    def _add_changes(self, manifest: _Manifest, folder: str) -> None:
        deltas = self._children(folder, "part")
        to_compact = [
            partition
            for partition in deltas
            if len(manifest.changes.get(partition, ())) > self.max_changes
        ]
        for partition, delta_folder in deltas.items():
            manifest.changes.setdefault(partition, []).append(delta_folder)
        if to_compact:
            self._take_snapshots(manifest, self._rows(manifest, to_compact), to_compact)

    def _take_snapshots(
        self, manifest: _Manifest, df: DataFrame, partitions: Collection[str]
    ) -> None:
        folder = self._write(self.merge(df))
        for partition in partitions:
            make_folder(self.spark, f"{self.path}/{folder}/part={partition}")
        for partition, snapshot in self._children(folder, "part").items():
            manifest.snapshots[partition] = snapshot
            manifest.changes.pop(partition, None)
