from __future__ import annotations

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

import hypothesis
import pytest

from farelake.session import build_session
from farelake.sources.literals import create_literal_df
from tests.support.compare import settings
from tests.support.executors import start_session
from tests.support.tables import make_edge_case_tables, write_tables

hypothesis.settings.register_profile(
    "spark", max_examples=12, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    """Create a data directory with all-null trips and the usual lookup tables."""
    tables = make_edge_case_tables()
    null_trips = [{"file_month": month, "revision": 1} for month in (7, 7, 11)]
    tables.update((name, null_trips) for name in tables if name.startswith("trips"))
    return write_tables(tmp_path_factory.mktemp("blank"), **tables)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def fixed_partitions(spark):
    """Pin shuffles to 16 partitions and disable broadcasting, so small data shows the same skew as large data."""
    overrides = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="module")
def own_process(tmp_path_factory):
    """Run Spark in a subprocess, as it marks an executor with missing files as lost, breaking the shared session."""
    scratch_dir = str(tmp_path_factory.mktemp("executor"))
    with ProcessPoolExecutor(
        1, multiprocessing.get_context("spawn"), start_session, (scratch_dir,)
    ) as pool:
        yield pool
