"""Read and write many Parquet tables with different schemas in a single Spark job.

Spark's writer uses one schema for all files of a job, so thousands of distinct tables would need
thousands of jobs. Instead, Spark sorts and partitions the rows, and each task writes its portion of
each table with Arrow. The task code is pickled by value and imports nothing from the package.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_SCHEMA = (
    "source string, row_no bigint, column_no int, column_name string, day date, is_text boolean, amount double, "
    "text string"
)
_CELLS_PER_BATCH = 1_000_000


def write_per_source_tables(df: DataFrame) -> DataFrame:
    """Write sorted rows to per-source tables. The write is lazy; the result lists each ``part`` file written.

    Each row carries its table's ``source``, its new ``location``, and ``columns``, which gives the ``name`` and
    ``kind`` (``date``, ``number``, ``text`` or ``row``) of each column. Values come from ``day``, ``row_no`` and the
    column-indexed ``numbers`` and ``texts`` arrays. Part files are named by partition ID, so retries overwrite them.
    """
    return df.mapInArrow(_write_parts, "source string, location string, part string")


def read_per_source_tables(parts: DataFrame) -> DataFrame:
    """Read the files in ``parts`` as one row per numeric or text cell, with its ``day`` and ``row_no``."""
    return parts.select("source", "part").mapInArrow(_read_parts, _CELL_SCHEMA)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    local_path = path.removeprefix("file:")
    if local_path.startswith("/"):
        return pyarrow.fs.LocalFileSystem(), "/" + local_path.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def _split_by_location(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["location"]).run_ends.to_pylist()
        yield from (
            batch[start:end]
            for start, end in zip([0, *run_ends], run_ends, strict=False)
        )


def _to_wide_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    def get_values(index: int, kind: str) -> pa.Array:
        if kind in ("number", "text"):
            return pc.list_element(batch[f"{kind}s"], index)
        return batch["day" if kind == "date" else "row_no"]

    columns = batch["columns"][0].as_py()
    return pa.record_batch(
        {
            column["name"]: get_values(index, column["kind"])
            for index, column in enumerate(columns)
        }
    )


def _write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = f"part-{TaskContext.get().partitionId():06d}.parquet"
    for location, chunks in groupby(
        _split_by_location(batches), key=lambda chunk: chunk["location"][0].as_py()
    ):
        fs, folder = _resolve_filesystem(location)
        fs.create_dir(folder)
        first = next(chunks)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        wide_batch = _to_wide_batch(first)
        with pq.ParquetWriter(temp_path, wide_batch.schema, filesystem=fs) as writer:
            writer.write(wide_batch)
            for chunk in chunks:
                writer.write(_to_wide_batch(chunk))
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch(
            {
                "source": first["source"][:1],
                "location": [location],
                "part": [f"{location}/{name}"],
            }
        )


def _read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in batch.to_pylist()):
        fs, path = _resolve_filesystem(part["part"])
        with pq.ParquetFile(path, filesystem=fs) as file:
            for wide_batch in file.iter_batches(
                max(1, _CELLS_PER_BATCH // file.metadata.num_columns)
            ):
                yield _cells(part["source"], wide_batch)


def _cells(source: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    types = batch.schema.types
    value_positions = [
        index
        for index, dtype in enumerate(types)
        if dtype in (pa.float64(), pa.string())
    ]
    column_indices = np.repeat(np.array(value_positions, np.int32), batch.num_rows)
    row_indices = np.tile(np.arange(batch.num_rows), len(value_positions))

    def stack_columns(dtype: pa.DataType) -> pa.Array:
        columns = [
            batch[i] if types[i] == dtype else pa.nulls(batch.num_rows, dtype)
            for i in value_positions
        ]
        return pa.chunked_array(columns, dtype).combine_chunks()

    return pa.record_batch(
        {
            "source": pa.repeat(source, len(row_indices)),
            "row_no": batch[types.index(pa.int64())].take(row_indices),
            "column_no": column_indices + 1,
            "column_name": pa.array(batch.schema.names).take(column_indices),
            "day": batch[types.index(pa.date32())].take(row_indices),
            "is_text": pa.array([dtype == pa.string() for dtype in types]).take(
                column_indices
            ),
            "amount": stack_columns(pa.float64()),
            "text": stack_columns(pa.string()),
        }
    )
