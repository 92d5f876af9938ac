"""File, directory and scratch space utilities for any file system that Spark can access."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Directory for the side outputs of named queries. Defaults to scratch space.
QUERY_OUTPUT_DIR = "spark.monthwise.queryOutputDir"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def relative_path(spark: SparkSession, root: str, uri_column: str) -> Column:
    """Convert the Spark file URIs in ``uri_column`` to decoded paths relative to ``root``."""
    start = len(to_absolute_path(spark, root).rstrip("/")) + 2
    path = f"regexp_replace({uri_column}, '^[^:/]+:(//[^/]*)?', '')"
    return F.expr(f"substring(url_decode(replace({path}, '+', '%2B')), {start})")


def escape_pattern(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def uri_to_literal_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a decoded, glob-escaped path for a reader."""
    return escape_pattern(unquote(uri))


def list_file_uris(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Snapshot the ``uri`` of every non-hidden file under ``folder``, even if empty. The listing stays in the JVM."""
    if not exists(spark, folder):
        return spark.sql("SELECT '' AS uri LIMIT 0")
    scan = spark.read.load(
        escape_pattern(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within its file system."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"cannot move {source} to {destination}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="monthwise-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory under the cluster's shared checkpoint directory. It is deleted when the application exits."""
    folder = f"{_get_checkpoint_root(spark)}/monthwise-{purpose}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def create_output_folder(spark: SparkSession, purpose: str) -> str:
    """Create a named query's output directory: persistent under ``QUERY_OUTPUT_DIR`` if set, otherwise temporary."""
    root = spark.conf.get(QUERY_OUTPUT_DIR, None)
    if not root:
        return create_scratch_folder(spark, purpose)
    folder = f"{root}/{purpose}-{uuid.uuid4().hex[:8]}"
    make_folder(spark, folder)
    return folder
