import os
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from lakeward.hospital.tables import COLUMN_TYPES, SCHEMAS
from lakeward.operators.frames import literal_frame
from lakeward.operators.joins import ROWS_PER_SALT_BUCKET_CONF
from lakeward.session import start_session
from lakeward.sources import files
from tests.hostile import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Test tables are tiny, so large memory pages and the optimizing JIT only add overhead.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces large-table code paths: shuffling, splitting and salting."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    session.conf.set(ROWS_PER_SALT_BUCKET_CONF, "3")
    return session


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(literal_frame, spark)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_folder():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def larger_tables(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture
def next_run(monkeypatch):
    """Return a callable that simulates a new run, which owns none of the existing files."""
    return lambda: monkeypatch.setattr(files, "_own_names", set())


@pytest.fixture
def made_tables(frame):
    """Build hospital tables from row dicts. Omitted values are null and omitted tables empty."""

    def make_tables(**rows_by_table):
        def build_row(name, row):
            return (
                *map(row.get, COLUMN_TYPES[name]),
                row.get("received_at", datetime(2024, 1, 1)),
            )

        return {
            name: frame(
                [build_row(name, row) for row in rows_by_table.get(name, ())], schema
            )
            for name, schema in SCHEMAS.items()
        }

    return make_tables


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory):
    path = tmp_path_factory.mktemp("hostile")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(path, empty=True)
    return str(path)


@pytest.fixture(scope="session")
def settings(spark, spark_at_scale, sample_tables, hostile_tables, empty_tables):
    """Map scenario names to the session and data directory used to run each built-in query."""
    return {
        "sample": (spark, sample_tables),
        "hostile": (spark_at_scale, hostile_tables),
        "empty": (spark, empty_tables),
    }
