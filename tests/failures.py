"""Fault injection helpers for simulating write failures."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.sources.lake import Lake, Layer

WRITE_FAILURE = (PySparkException, Py4JJavaError)


def with_failing_rows(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises an error when its rows are evaluated."""
    return df.repartition(2).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


class FailingWriteLake(Lake):
    """A lake that writes every transformed row twice and then raises, a worse case than any real partial write."""

    def write(self, layer: Layer, df: DataFrame) -> None:
        if "_transformed" not in layer.name:
            return super().write(layer, df)
        super().write(layer, df.union(df))
        raise InterruptedError
