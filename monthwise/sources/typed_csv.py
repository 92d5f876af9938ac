"""Read and write CSV files with a header and a declared schema, partitioned by batch.

Spark binds the columns of a multi-file CSV read by position, which silently misaligns files with
different headers, and an unclosed quote consumes the rest of a file. This module parses all files
once, split by split, using one file's header, and checks each file's own header in the same pass.
Only files with a different header, or with a quote still open at the end of a line, are re-read.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.execution import empty_frame, materialize, small_frame, with_session_conf
from monthwise.functions.csv_text import (
    csv_fields,
    field_text,
    leaves_quote_open,
    split_raw_fields,
)
from monthwise.functions.dates import extract_date_from_name, try_any_date
from monthwise.functions.numbers import parse_number
from monthwise.functions.text import parent_folder, quoted, route_by_path, sql_text
from monthwise.operators.columns import (
    list_extra_columns,
    encode_extra_name,
    union_feeds,
)
from monthwise.settings import OPEN_FILES
from monthwise.sources.csv_splits import (
    SPLIT_KEY,
    summarize_splits_with_headers,
    parse_single_line_records,
    scan_lines,
    parse_multiline_records,
    summarize_splits,
)
from monthwise.storage import (
    list_child_names,
    escape_pattern,
    exists,
    list_file_uris,
    uri_to_literal_path,
    make_folder,
    move,
    relative_path,
)

# Strings that suppliers use for a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "5000000",
}

# Options for reading layers as tables. A sentinel ``nullValue`` keeps the empty string ``""`` distinct from null.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\uffffno value\uffff",
    "multiLine": "true",
}

_NULL_MARKERS_SQL = ", ".join(map(sql_text, NULL_MARKERS))
_LINEAGE_COLUMNS = ("batch", "file_name", "line_id")

# Prefix added to declared columns during parsing to avoid name collisions with internal columns.
_VALUE_PREFIX = "_value_"

# Spark writes each logical file as a directory of part files, whose name matches this pattern.
_PARTS_FOLDER_PATTERN = "(^|/)file=[^/]*"

# Spark's placeholder for null in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Headers that exports assign to a leftover row index column.
_UNNAMED_COLUMN_PATTERN = re.compile(r"(Unnamed: \d+)?")


@dataclass(frozen=True)
class CsvSchema:
    """The columns to read, as a DDL string, and their parsing options.

    ``batch`` comes from a file's directory. ``file_name`` comes from its path and ``line_id`` from its row
    order, unless the file has those columns. ``aliases`` maps a supplier's headers to column names.
    ``optional`` columns are null when absent. Null markers always apply to non-string columns, but to string
    columns only with ``marks_in_text``, since ``NA`` can be a real key. With ``keep_further``, extra named
    columns not in ``ignored`` are read as strings; see :func:`~monthwise.operators.columns.encode_extra_name`.
    """

    columns: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    marks_in_text: bool = False
    keep_further: bool = False
    ignored: tuple[str, ...] = ()

    def types(self) -> dict[str, str]:
        """Return the data type of each declared column."""
        return {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(self.columns)
        }

    def positions(self, header: Sequence[str]) -> dict[str, int]:
        """Map each column to read to its index in ``header``, using the first occurrence of a duplicate."""
        declared_types, positions = self.types(), {}
        # A first line missing required columns may not be a header, so do not infer extra columns from it.
        keep_extra = self.keep_further and not self.header_fault(header)
        for position, raw_name in enumerate(header):
            name = self.aliases.get(raw_name, raw_name)
            if name in declared_types and name != "batch":
                positions.setdefault(name, position)
            elif (
                keep_extra
                and name not in self.ignored
                and not _UNNAMED_COLUMN_PATTERN.fullmatch(name)
            ):
                positions.setdefault(encode_extra_name(raw_name), position)
        return positions

    def header_fault(self, header: Sequence[str]) -> str | None:
        """Return an error message listing the required columns missing from ``header``, or ``None``."""
        available = {
            *[self.aliases.get(name, name) for name in header],
            *self.optional,
            *_LINEAGE_COLUMNS,
        }
        missing = [name for name in self.types() if name not in available]
        return f"missing column {', '.join(missing)}" if missing else None


class CsvReadResult(NamedTuple):
    """Typed ``rows``, the non-empty batches, and parse errors with their ``batch``, ``source`` and ``reason``."""

    rows: DataFrame
    filled_batches: DataFrame
    faults: DataFrame


def list_batches(spark: SparkSession, root: str) -> dict[str, dt.date]:
    """Map the name of each ``batch=<date>`` directory directly under ``root`` to its date."""
    names = [
        name
        for name in list_child_names(spark, root)
        if re.fullmatch(r"batch=\d{4}-\d\d-\d\d", name)
    ]
    return {name: dt.date.fromisoformat(name.removeprefix("batch=")) for name in names}


def with_folder(
    files: DataFrame, root: str, name_column: str = "file_name"
) -> DataFrame:
    """Add each ``uri``'s parent ``folder``, relative to ``root``, and its file name as ``name_column``."""
    path = F.regexp_replace(
        relative_path(files.sparkSession, root, "uri"),
        rf"({_PARTS_FOLDER_PATTERN})/[^/]*\z",
        "$1",
    )
    path_parts = F.struct(
        parent_folder(path).alias("folder"),
        F.substring_index(path, "/", -1).alias(name_column),
    )
    # Use a generator, or filters on these columns would be pushed down to the scan and decode a path for every line.
    return files.select("*", F.inline(F.array(path_parts)))


def read_files(
    lines: DataFrame,
    root: str,
    schema: CsvSchema,
    assign_batch: Callable[[DataFrame], DataFrame],
) -> CsvReadResult:
    """Parse ``lines``. ``assign_batch`` adds ``batch`` to rows with ``folder`` and ``file_name``, or drops them.

    Missing columns, unclosed quotes, wrong field counts and failed casts are reported in ``faults``.
    The parsed rows are materialized so that downstream steps do not re-read the text.
    """

    def summarize(parsed: DataFrame) -> tuple[DataFrame, list[Row]]:
        splits = assign_batch(with_folder(_summarize_parsed_splits(parsed), root))
        if "line_id" in schema.types():
            running_count = F.sum("n_records").over(
                Window.partitionBy("batch").orderBy(*SPLIT_KEY)
            )
            splits = splits.withColumn(
                "line_shift", running_count - F.col("last_place")
            )
        splits = materialize(splits.withColumnRenamed("file_name", "path_name"))
        flagged_df = splits.filter("unusual OR fault_place IS NOT NULL")
        return splits, flagged_df.select("uri", "unusual", "irregular").collect()

    parsed = _parse_with_shared_header(parse_single_line_records(lines), schema)
    splits, flagged_splits = summarize(parsed)
    if files_to_reparse := {
        row.uri: row.irregular for row in sorted(flagged_splits) if row.unusual
    }:
        conforming = parsed.join(
            splits.filter("unusual").select("uri"), "uri", "left_anti"
        )
        parsed = union_feeds(
            [
                conforming,
                _parse_with_file_headers(
                    _read_records(lines.sparkSession, files_to_reparse), schema
                ),
            ]
        )
        splits, flagged_splits = summarize(parsed)

    value_columns = {name: quoted(_VALUE_PREFIX + name) for name in schema.types()}
    lineage_exprs = {
        "batch": "batch",
        "file_name": f"IF(_is_named, {value_columns.get('file_name', 'NULL')}, path_name)",
        "line_id": f"coalesce({_VALUE_PREFIX}line_id, place + line_shift)",
    }
    select_exprs = [
        f"{lineage_exprs.get(name, column)} AS {quoted(name)}"
        for name, column in value_columns.items()
    ]
    rows = parsed.join(splits, SPLIT_KEY)
    errors = rows.filter(
        "_fault IS NOT NULL AND place = fault_place" if flagged_splits else "false"
    )
    return CsvReadResult(
        rows.filter("place + shift > 0").selectExpr(
            *select_exprs, *list_extra_columns(rows)
        ),
        splits.filter("last_place + shift > 0").select("batch"),
        errors.selectExpr(
            "batch",
            "uri",
            f"{lineage_exprs['file_name']} AS source",
            "_fault AS reason",
        ),
    )


def _summarize_parsed_splits(parsed: DataFrame) -> DataFrame:
    """Summarize each split with its first error's position, flagging it ``unusual`` if its file needs reparsing."""
    splits = summarize_splits(
        parsed,
        F.expr("bool_or(irregular) AS irregular"),
        F.expr("max(IF(_is_header, place, NULL)) AS last_header"),
        F.expr("min(IF(_fault IS NULL, NULL, place)) AS fault_place"),
    )
    is_first = "last_place + shift < n_records"
    return splits.withColumn(
        "unusual",
        F.expr(f"irregular OR NOT (last_header + shift <=> IF({is_first}, 0, NULL))"),
    )


def _parse_with_shared_header(records: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse all records using the first file's header."""
    header_line, header = records.filter("split = 0").select(
        "record", csv_fields("record")
    ).first() or ("", [])
    header_metadata = {
        "_is_header": F.col("record") == header_line,
        "_width": F.lit(len(header)),
        "_header_fault": F.lit(schema.header_fault(header)),
    }
    return _parse_records(
        records.withColumns(header_metadata),
        schema,
        {name: str(i) for name, i in schema.positions(header).items()},
    )


def _read_records(
    spark: SparkSession, multiline_by_uri: Mapping[str, bool]
) -> DataFrame:
    dfs = []
    if single_line_paths := [
        uri_to_literal_path(uri)
        for uri, multiline in multiline_by_uri.items()
        if not multiline
    ]:
        dfs.append(
            materialize(
                parse_single_line_records(scan_lines(spark, single_line_paths)).drop(
                    "irregular"
                )
            )
        )
    if multiline_paths := [
        uri_to_literal_path(uri)
        for uri, multiline in multiline_by_uri.items()
        if multiline
    ]:
        dfs.append(parse_multiline_records(scan_lines(spark, multiline_paths)))
    return union_feeds(dfs)


def _parse_with_file_headers(records: DataFrame, schema: CsvSchema) -> DataFrame:
    """Parse each file using its own header. Only distinct headers are collected to the driver."""
    splits = summarize_splits_with_headers(records)
    headers = dict(
        sorted(
            splits.select("header")
            .distinct()
            .withColumn("names", csv_fields("header"))
            .collect()
        )
    )
    positions = {line: schema.positions(header) for line, header in headers.items()}
    names = list(
        dict.fromkeys(
            name for header_positions in positions.values() for name in header_positions
        )
    )
    layout_rows = [
        (
            line,
            len(header),
            schema.header_fault(header),
            [positions[line].get(name) for name in names],
        )
        for line, header in headers.items()
    ]
    layout_schema = (
        "header string, _width int, _header_fault string, _positions array<int>"
    )
    layouts = small_frame(records.sparkSession, layout_rows, layout_schema)
    joined = records.join(splits.join(layouts, "header").drop("header"), SPLIT_KEY)
    flagged = joined.withColumns(
        {
            "_is_header": F.expr("place + shift = 0"),
            "irregular": leaves_quote_open("record"),
        }
    )
    return _parse_records(
        flagged,
        schema,
        {name: f"_positions[{index}]" for index, name in enumerate(names)},
    )


def _parse_records(
    records: DataFrame, schema: CsvSchema, positions: Mapping[str, str]
) -> DataFrame:
    """Parse and materialize records. ``positions`` maps each available column to SQL for its field index."""
    types = {name: dtype for name, dtype in schema.types().items() if name != "batch"}
    extra_columns = [name for name in positions if name not in types]
    raw_columns = {
        name: f"_text{index}" for index, name in enumerate([*types, *extra_columns])
    }
    fields = {
        raw_columns[name]: F.expr(f"get(_fields, {positions.get(name, 'NULL')})")
        for name in raw_columns
    }
    values = {
        _VALUE_PREFIX
        + name: _cast_field(raw_columns[name], dtype, schema.marks_in_text)
        for name, dtype in types.items()
    }
    values |= {
        name: _cast_field(raw_columns[name], "string", marks_in_text=False)
        for name in extra_columns
    }
    cast_checks = [
        f"WHEN {quoted(_VALUE_PREFIX + name)} IS NULL AND lower(trim({raw_columns[name]})) NOT IN ({_NULL_MARKERS_SQL.lower()}) "
        f"THEN concat({sql_text(f'unreadable {name}: ')}, {raw_columns[name]})"
        for name, dtype in types.items()
        if dtype != "string"
    ]
    error_expr = f"""CASE
        WHEN _is_header OR _header_fault IS NOT NULL THEN string(_header_fault)
        WHEN irregular THEN 'unclosed quote'
        WHEN size(_fields) != _width THEN concat(size(_fields), ' fields instead of ', _width)
        {" ".join(cast_checks)}
    END AS _fault"""
    # Unquote all fields in one loop. Per-column codegen would produce a method too large for the JVM to compile.
    unquoted = F.transform(split_raw_fields("record"), field_text)
    typed_df = (
        records.withColumn("_fields", unquoted).withColumns(fields).withColumns(values)
    )
    has_file_name = f"{positions.get('file_name', 'NULL')} IS NOT NULL AS _is_named"
    return materialize(
        typed_df.selectExpr(
            *SPLIT_KEY,
            "place",
            "irregular",
            "_is_header",
            has_file_name,
            error_expr,
            *map(quoted, values),
        )
    )


def _cast_field(column: str, dtype: str, marks_in_text: bool) -> Column:
    if dtype == "string":
        return F.expr(
            f"IF({column} IN ({_NULL_MARKERS_SQL}), NULL, {column})"
            if marks_in_text
            else column
        )
    if dtype == "double":
        return parse_number(column)
    cast_expr = f"try_cast({column} AS {dtype})"
    if dtype == "date":
        # A plain cast would accept a bare year or year-month as the first day of that period.
        return F.when(
            F.col(column).rlike(r"^\s*\d{4}-\d\d?-\d"), F.expr(cast_expr)
        ).otherwise(try_any_date(column))
    if dtype == "bigint":
        # Exports write integers as floats (12.0) when the column contains nulls.
        return F.expr(
            rf"coalesce({cast_expr}, try_cast(regexp_replace({column}, r'\.0+$', '') AS bigint))"
        )
    return F.expr(cast_expr)


def find_numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the string ``columns`` that contain only numbers and null markers."""
    if not columns:
        return []
    invalid_counts = [
        F.count_if(parse_number(name).isNull() & ~F.col(name).isin(*NULL_MARKERS))
        for name in columns
    ]
    return [
        name
        for name, count in zip(columns, df.agg(*invalid_counts).first(), strict=True)
        if not count
    ]


def read_csv(spark: SparkSession, root: str, schema: CsvSchema) -> DataFrame:
    """Read all ``.csv`` files under ``root`` as one typed table, taking ``batch`` from each directory's name.

    Raises ``ValueError`` on any parse error; see :func:`read_files`.
    """
    if not exists(spark, root):
        return empty_frame(spark, schema.columns)
    lines = scan_lines(spark, [escape_pattern(root)])
    result = read_files(
        lines,
        root,
        schema,
        lambda files: files.withColumn("batch", extract_date_from_name("folder")),
    )
    if error := result.faults.orderBy("uri").first():
        raise ValueError(f"{error.reason} in {unquote(error.uri)}")
    return result.rows


def write_table(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    unordered: bool = False,
) -> None:
    """Write ``"csv"`` (with a header) or ``"parquet"``, overwriting only the partitions present in ``df``.

    Spark sorts each task's rows by partition before writing. With ``unordered``, CSV rows skip the sort and go to
    one open file per partition. Parquet ignores it, because each open file would buffer a whole row group.
    """
    if unordered and file_format == "csv":
        df = with_session_conf(
            df,
            "spark.sql.maxConcurrentOutputFileWriters",
            OPEN_FILES.get(df.sparkSession),
        )
    writer = df.write.format(file_format).mode("overwrite").partitionBy(*partition_by)
    writer.options(
        partitionOverwriteMode="dynamic",
        **(WRITE_OPTIONS if file_format == "csv" else {}),
    ).save(path)


@contextmanager
def replacing(
    tables: Sequence[str], partitions: DataFrame, attic: str, all_written: bool = False
) -> Iterator[None]:
    """Make the writes in a ``with`` block fully overwrite the given top-level partitions of ``tables``.

    ``partitions`` has one column, named after the partition column. Dynamic overwrite only replaces the leaf
    partitions that receive rows, so any remaining stale files are moved to the backup directory ``attic``.

    Pass ``all_written`` if the block writes rows to every partition in ``partitions``. They are then
    inferred from the new files, and the DataFrame is not evaluated.
    """
    spark, (column,) = partitions.sparkSession, partitions.columns

    def parse_paths(table: str, files: DataFrame) -> DataFrame:
        paths = files.select(relative_path(spark, table, "uri").alias("path"))
        return paths.withColumn(
            column, F.regexp_extract("path", f"(?:^|/){column}=([^/]*)", 1)
        )

    old_files_by_table = {
        table: list_file_uris(spark, table) for table in tables if exists(spark, table)
    }
    yield
    for table, old_files in old_files_by_table.items():
        current_files = list_file_uris(spark, table)
        if all_written:
            replaced = parse_paths(
                table, current_files.join(old_files, "uri", "left_anti")
            ).filter(F.col(column) != _NULL_PARTITION)
        else:
            replaced = partitions.select(F.col(column).cast("string"))
        backup_dir = f"{attic}/{uuid.uuid4().hex}"
        for stale in (
            parse_paths(table, old_files.join(current_files, "uri"))
            .join(replaced, column, "left_semi")
            .toLocalIterator()
        ):
            make_folder(spark, posixpath.dirname(f"{backup_dir}/{stale.path}"))
            move(spark, f"{table}/{stale.path}", f"{backup_dir}/{stale.path}")


def write_batches(df: DataFrame, root: str, markers: Sequence[str] = ()) -> None:
    """Overwrite a feed's raw CSV batches, with one directory per ``batch`` and, if present, per ``file_name``.

    File names can be arbitrary text, so they are stored in a column and their directories are named by hash.
    The first of ``markers`` found in the name is added as a prefix, for jobs that route files by path.
    """
    if "file_name" not in df.columns:
        write_table(df, root, "csv", ["batch"], unordered=True)
        return
    prefix = (
        [route_by_path("file_name", {marker: marker for marker in markers})]
        if markers
        else []
    )
    with replacing([root], df.select("batch"), f"{root}/_replaced", all_written=True):
        write_table(
            df.withColumn("file", F.concat_ws("_", *prefix, F.md5("file_name"))),
            root,
            "csv",
            ["batch", "file"],
        )


def write_snapshot(df: DataFrame, root: str, as_of: dt.date) -> None:
    """Write ``df`` as the raw batch for ``as_of``, overwriting any existing snapshot for that date.

    The directory appears only after the write completes, so a failed run leaves the previous snapshot intact.
    """
    batch_dir = f"{root}/batch={as_of}"
    old_files = list_child_names(df.sparkSession, batch_dir)
    write_batches(df.withColumn("batch", F.lit(as_of)), root)
    if list_child_names(df.sparkSession, batch_dir) == old_files:
        # No rows were written, but an empty snapshot must still be recorded for this date.
        write_table(df.limit(0), batch_dir, "csv")
