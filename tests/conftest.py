from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from monthwise import settings
from monthwise.execution import small_frame
from monthwise.session import build_session
from tests.odd_archive import write_edge_case_archive

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # On tiny tables the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight(spark) -> SparkSession:
    """Return a session with low size thresholds, so that small inputs exercise every code path that splits work.

    Its time zone is far from UTC to verify that results do not depend on the session time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    for setting, value in (
        (settings.HOT_GROUP_ROWS, 1),
        (settings.PART_CELLS, 200),
        (settings.TILE_SERIES, 4),
        (settings.BLOCK_BYTES, 100),
        (settings.WHOLE_FILE_BYTES, 40),
    ):
        session.conf.set(setting.key, value)
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory, ``frame(rows, schema)``, that builds a small DataFrame."""
    return partial(small_frame, spark)


def get_sample_tables_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory, spark) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))
