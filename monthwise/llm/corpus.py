"""Helpers for applying Arrow functions to text columns and joining the results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.functions.text import quoted
from monthwise.llm.arrays import run_offsets

# Composite document key. The version is a hash of the text and distinguishes rows that share an id.
DOCUMENT_KEYS = ["doc_id", "version"]
SPANS_TYPE = "array<struct<start int, end int>>"

# Texts are passed to NumPy in slices of about this size, to limit the memory used by temporary arrays.
_SLICE_BYTES = 1 << 18
_ROW_BYTES = 64

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

Columns = Sequence[Any]


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def temp_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df`` or with ``reserved``."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name
        for i in range(len(used_names) + 1)
        if (name := f"_work{i}") not in used_names
    )


def select_documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select ``doc_id, version, text`` from the rows with a non-null id."""
    valid = docs.where(column(key).isNotNull())
    return valid.select(
        column(key).cast("long").alias("doc_id"),
        _text_version(text),
        sanitize_text(text).alias("text"),
    )


def _text_version(text: str) -> Column:
    return F.hash(column(text)).alias("version")


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    finding: Column,
    key: str,
    text: str,
    name: str,
) -> DataFrame:
    """Add the column ``name``, a sorted array of each document's distinct ``finding`` values.

    ``findings`` must have the ``DOCUMENT_KEYS`` columns. Each array's size is bounded by its document's length.
    """
    id_col = temp_column_name(docs, name)
    version_col = temp_column_name(docs, name, id_col)
    per_doc = (
        findings.groupBy(*DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_set(finding)))
        .toDF(id_col, version_col, name)
    )
    join_condition = (column(key) == F.col(id_col)) & (
        _text_version(text) == F.col(version_col)
    )
    joined = docs.join(per_doc.hint("shuffle_hash"), join_condition, "left").drop(
        id_col, version_col
    )
    return joined.withColumn(name, F.coalesce(name, F.array()))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists, NumPy arrays or Arrow arrays, cast to the types in ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of texts or lists into consecutive slices of bounded total length. A value is never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64)
        // _SLICE_BYTES
    )
    return (
        slice(start, end) for start, end in pairwise(run_offsets(slice_ids).tolist())
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of a batch are held outside the JVM heap at once, and Spark's default size is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def annotate(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``inputs``, with one result per row."""
    limit_arrow_batches(docs.sparkSession)
    out_schema = arrow_schema(schema)

    def evaluate(*arrays: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(*[arr[rows] for arr in arrays]), out_schema)
            for rows in iter_slices(arrays[0])
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(evaluate, StructType.fromDDL(schema)).asNondeterministic()
    name = temp_column_name(docs, *out_schema.names)
    return (
        docs.withColumn(name, udf(*inputs))
        .withColumns({f: F.col(name)[f] for f in out_schema.names})
        .drop(name)
    )


def extract(
    corpus: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map each document in ``corpus`` to rows with the ``DOCUMENT_KEYS`` columns and those in ``schema``.

    ``func`` yields lists of columns. The first column holds each result's source row index within the batch.
    """
    limit_arrow_batches(corpus.sparkSession)
    schema = f"doc_id long, version int, {schema}"
    out_schema = arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            for rows, *columns in func(chunk):
                yield to_record_batch(
                    [*[chunk[name].take(rows) for name in DOCUMENT_KEYS], *columns],
                    out_schema,
                )

    return corpus.mapInArrow(evaluate, schema)


def cut_spans(
    text: AnyStr, spans: Iterable[dict[str, int]]
) -> tuple[AnyStr, list[tuple[int, int]]]:
    """Return ``text`` with ``spans`` removed, and the merged removed intervals. ``spans`` must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    gaps = pairwise([(0, 0), *merged, (len(text), len(text))])
    return text[:0].join(text[before[1] : after[0]] for before, after in gaps), merged
