"""Register folders as external tables in the session catalog.

All operations are idempotent and never drop a table or modify its files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from monthwise.functions.text import quoted, sql_text
from monthwise.sources.typed_csv import READ_OPTIONS
from monthwise.storage import to_absolute_path, make_folder


def _to_column_ddl(fields: Sequence[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _get_table_location(spark: SparkSession, name: str) -> str:
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    }
    return urlsplit(details.get("Location", "")).path


def _ensure_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    file_format: str,
    partition_by: Sequence[str],
    initial_location: str | None = None,
) -> None:
    """Create the table or add its missing columns. Raise ``ValueError`` if it already exists outside ``path``."""
    if spark.catalog.tableExists(name):
        location = _get_table_location(spark, name)
        root = to_absolute_path(spark, path)
        if not any(
            f"{candidate}/".startswith(f"{root}/")
            for candidate in (location, unquote(location))
        ):
            raise ValueError(
                f"table {name} already exists at another place: {location}"
            )
        existing_columns = {column.lower() for column in spark.table(name).columns}
        if new_fields := [
            field for field in schema if field.name.lower() not in existing_columns
        ]:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_to_column_ddl(new_fields)})")
        return

    make_folder(spark, path)
    clauses = [
        f"CREATE TABLE {name} ({_to_column_ddl(schema.fields)}) USING {file_format}"
    ]
    if file_format == "csv":
        clauses.append(
            f"OPTIONS ({', '.join(f'{key} {sql_text(value)}' for key, value in READ_OPTIONS.items())})"
        )
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    spark.sql(
        " ".join(
            [
                *clauses,
                f"LOCATION {sql_text(qualify_path(spark, initial_location or path))}",
            ]
        )
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Make a path without a scheme absolute, since the catalog resolves relative paths against the warehouse."""
    return path if urlsplit(path).scheme else to_absolute_path(spark, path)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str | None = None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Register the folder ``path`` as table ``name``, or refresh it to pick up new partitions and columns.

    If ``schema`` is omitted, it is inferred by merging the Parquet file schemas. Columns are matched by
    name and are null for files that lack them.
    """
    if schema is None:
        table_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    else:
        table_schema = StructType.fromDDL(schema)
    _ensure_table(spark, name, path, table_schema, file_format, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.refreshTable(name)


def register_snapshot(
    spark: SparkSession, name: str, root: str, schema: str, snapshot: str
) -> None:
    """Atomically point table ``name`` at a fully written Parquet snapshot under ``root``."""
    _ensure_table(
        spark, name, root, StructType.fromDDL(schema), "parquet", (), snapshot
    )
    spark.sql(
        f"ALTER TABLE {name} SET LOCATION {sql_text(qualify_path(spark, snapshot))}"
    )


def register_partitions(
    spark: SparkSession,
    name: str,
    root: str,
    schema: str,
    columns: Sequence[str],
    snapshots: Mapping[tuple, str],
) -> None:
    """Like :func:`register_snapshot`, but per partition. ``snapshots`` maps plain values of ``columns`` to folders."""
    _ensure_table(spark, name, root, StructType.fromDDL(schema), "parquet", columns)
    existing_partitions = {
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    add_clauses = []
    for values, snapshot in snapshots.items():
        pairs = list(zip(columns, values, strict=True))
        partition_spec = f"PARTITION ({', '.join(f'{quoted(column)} = {sql_text(value)}' for column, value in pairs)})"
        location = f"LOCATION {sql_text(qualify_path(spark, snapshot))}"
        if "/".join(map("=".join, pairs)) in existing_partitions:
            spark.sql(f"ALTER TABLE {name} {partition_spec} SET {location}")
        else:
            add_clauses.append(f"{partition_spec} {location}")
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
