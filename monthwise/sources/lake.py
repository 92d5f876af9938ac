"""Data lake layout: the input and output locations of a run.

::

    <input root>/raw-data/<feed>/<batch>/*.csv      deliveries
    <input root>/<name>.parquet or <name>.csv       lookup tables and, optionally, archived feeds
    <output root>/cleaned-data/<feed>/...
    <output root>/transformed-data/<feed>/...
    <output root>/run-state/<job>/...               ledgers

The location of each feed's deliveries and of each lookup table can be overridden.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthwise.execution import cached, empty_frame, run_concurrently
from monthwise.functions.text import quoted
from monthwise.operators.columns import (
    list_extra_columns,
    decode_extra_name,
    make_unique_name,
)
from monthwise.sources.catalog import register_table
from monthwise.sources.file_store import RAW, FileStore, DirectoryFileStore, open_store
from monthwise.sources.ledger import Ledger
from monthwise.sources.tables import SCHEMAS, load_table, get_table_path
from monthwise.sources.typed_csv import CsvSchema, read_csv, replacing, write_table
from monthwise.sources.versions import VersionStore
from monthwise.sources.wide_csv import WideSheets
from monthwise.storage import exists, create_output_folder

# CSV header to column name mappings for each lookup table.
_LOOKUP_HEADERS = {
    "weather_stations": {"StationID": "station_id", "region": "state_code"},
    "state_regions": {
        "State Code": "state_code",
        "State": "state_name",
        "Region": "region_name",
    },
    "risk_metrics": {
        "Country": "country",
        "Province_State_": "province_state",
        "Date": "risk_date",
        "Population": "population",
        "Inverse Risk Metric": "inverse_risk_metric",
    },
}


@dataclass(frozen=True)
class Layer:
    """An output table of a job, defined by its name, its folder under the output root and its DDL schema.

    If ``further_type`` is set, extra columns added by suppliers are kept and cast to that type.
    An ``unordered`` layer does not guarantee row order, so its CSV files are written without sorting.
    """

    name: str
    folder: str
    columns: str
    file_format: str = "csv"
    partition_by: tuple[str, ...] = ("delivery",)
    further_type: str | None = None
    unordered: bool = False


@dataclass(frozen=True)
class WideLayer:
    """A layer of wide CSV tables, each with its own schema.

    These files cannot be registered as a catalog table, so the data is also stored in a Parquet table with
    one row per series: ``columns`` plus the ``dates`` and ``amounts`` arrays. The layer's name refers to a
    view of that table with the ``cells`` columns and one row per series and ``date``.
    """

    name: str
    folder: str
    sheets: WideSheets
    columns: str
    cells: tuple[str, ...]
    date: str
    value: str = "amount"

    @property
    def series(self) -> Layer:
        """The Parquet table backing the view."""
        columns = f"{self.columns}, dates array<date>, amounts array<double>"
        return Layer(f"{self.name}_series", f"{self.folder}/series", columns, "parquet")


@dataclass(frozen=True)
class Lake:
    """A data lake with a read-only input root and an output root. ``table_prefix`` may name a database, e.g. ``db.``.

    ``locations`` maps feeds to delivery folders, and lookup tables to CSV or Parquet files, outside the input root.
    """

    spark: SparkSession
    input_root: str
    output_root: str
    table_prefix: str = ""
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, input_root: str) -> Lake:
        """Create a lake with an empty output root and a unique table prefix.

        See :func:`monthwise.storage.create_output_folder`.
        """
        return cls(
            spark,
            input_root,
            create_output_folder(spark, "lake"),
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def path(self, folder: str) -> str:
        """Return the path of ``folder`` under the output root."""
        return f"{self.output_root}/{folder}"

    def is_archived(self, table: str) -> bool:
        """Return whether ``table`` exists as Parquet under the input root."""
        return exists(self.spark, get_table_path(self.input_root, table))

    def is_delivered(self, feed: str) -> bool:
        """Return whether ``feed`` is delivered as raw files, which take precedence over an archived table."""
        return feed in self.locations or exists(
            self.spark, f"{self.input_root}/{RAW}/{feed}"
        )

    def input_table(self, name: str, required: bool = True) -> DataFrame:
        """Read an archived feed or a lookup table. A missing table that is not ``required`` is returned as empty."""
        if name not in self.locations and self.is_archived(name):
            return load_table(self.spark, self.input_root, name)
        path = self.locations.get(name, f"{self.input_root}/{name}.csv")
        if not exists(self.spark, path):
            if required or name in self.locations:
                raise FileNotFoundError(
                    f"the table {name} is neither archived under {self.input_root} nor at {path}"
                )
            return empty_frame(self.spark, SCHEMAS[name])
        if path.endswith(".parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return read_csv(
            self.spark,
            path,
            CsvSchema(SCHEMAS[name], _LOOKUP_HEADERS.get(name, {}), optional=("city",)),
        )

    def raw_folder(self, feed: str) -> str:
        """Return the feed's delivery folder, falling back to its landing folder under the output root."""
        root = self.input_root if self.is_delivered(feed) else self.output_root
        return self.locations.get(feed, f"{root}/{RAW}/{feed}")

    def file_store(self, feed: str = "") -> FileStore:
        """Return the store of series files for ``feed``, or for all feeds under the input root."""
        if feed in self.locations:
            return DirectoryFileStore(
                self.spark, self.locations[feed], mount=f"{RAW}/{feed}/"
            )
        return open_store(self.spark, self.input_root, feed)

    def ledger(self, job: str) -> Ledger:
        """Return the ledger that tracks the progress of ``job``."""
        return Ledger(self.spark, self.path(f"run-state/{job}"))

    def replacing(
        self, layers: Sequence[Layer | WideLayer], batches: DataFrame
    ) -> AbstractContextManager[None]:
        """Return a context manager whose writes overwrite each ``delivery`` of ``batches`` in ``layers``.

        Existing data for those deliveries is removed even if no new rows are written.
        """
        table_paths = [self.path(layer.folder) for layer in layers]
        return replacing(
            table_paths, batches.select("delivery"), self.path("run-state/replaced")
        )

    def write(self, layer: Layer, df: DataFrame) -> None:
        """Overwrite the partitions of ``layer`` present in ``df``, or the whole layer if it is unpartitioned."""
        extra_exprs = [
            f"CAST({name if name in df.columns else 'NULL'} AS {layer.further_type}) AS {quoted(output_name)}"
            for name, output_name in self._further(
                layer, list_extra_columns(df)
            ).items()
        ]
        output_df = df.selectExpr(
            *StructType.fromDDL(layer.columns).names, *extra_exprs
        )
        write_table(
            output_df,
            self.path(layer.folder),
            layer.file_format,
            layer.partition_by,
            layer.unordered,
        )

    def _further(
        self, layer: Layer, incoming_columns: Sequence[str] = ()
    ) -> dict[str, str]:
        """Register any new ``incoming_columns`` and return the mapping of the layer's extra columns to output names.

        CSV columns are resolved by position, so the mapping is append-only. Older files lack the trailing columns.
        """
        if not layer.further_type:
            return {}
        versions = VersionStore(
            self.spark, self.path(f"run-state/columns/{layer.name}")
        )
        column_map = versions.latest({})
        if new_columns := [name for name in incoming_columns if name not in column_map]:
            declared_columns = StructType.fromDDL(layer.columns).names
            for name in new_columns:
                column_map[name] = make_unique_name(
                    decode_extra_name(name), [*declared_columns, *column_map.values()]
                )
            versions.append(column_map)
        return column_map

    def _columns(self, layer: Layer) -> str:
        extra_columns = [
            f"{quoted(name)} {layer.further_type}"
            for name in self._further(layer).values()
        ]
        return ", ".join([layer.columns, *extra_columns])

    def write_wide(self, series: DataFrame, *layers: WideLayer) -> None:
        """Write one row per series to the backing tables and CSV files of ``layers``, which differ only in labels."""
        (path, sheets), *copies = [
            (self.path(f"{layer.folder}/sheets"), layer.sheets) for layer in layers
        ]
        with cached(series):
            layout = sheets.layout(series)
            table_writers = [
                partial(self.write, layer.series, series) for layer in layers
            ]
            run_concurrently(
                self.spark,
                *table_writers,
                partial(sheets.write, layout, path, copies=dict(copies)),
            )

    def register(self, layer: Layer | WideLayer) -> None:
        """Register or refresh ``layer`` in the catalog so that all data written so far is queryable."""
        name = self.table_prefix + layer.name
        if isinstance(layer, Layer):
            path = self.path(layer.folder)
            register_table(
                self.spark,
                name,
                path,
                self._columns(layer),
                layer.file_format,
                layer.partition_by,
            )
            return
        self.register(layer.series)
        self.spark.sql(
            f"""CREATE VIEW IF NOT EXISTS {name} AS
            SELECT {", ".join(layer.cells)} FROM {self.table_prefix}{layer.series.name}
            LATERAL VIEW inline(arrays_zip(dates, amounts)) AS {layer.date}, {layer.value}"""
        )

    def table(self, layer: Layer | WideLayer) -> DataFrame:
        """Read a registered layer, with its columns in declared order."""
        table = self.spark.table(self.table_prefix + layer.name)
        if isinstance(layer, WideLayer):
            return table
        return table.selectExpr(
            *map(quoted, StructType.fromDDL(self._columns(layer)).names)
        )
