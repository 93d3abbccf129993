"""Shared test fixtures."""

import os
from contextlib import ExitStack, contextmanager

import pytest

from orderflow.jobs.monitoring import Run
from orderflow.operators import ordered
from orderflow.session import build_session, session_setting
from orderflow.sources.table import Table
from orderflow.sources.warehouse import Warehouse
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with one task retry. Its time zone observes DST, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Write small edge-case tables with invalid values, ties and duplicates."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.in_scratch(spark)


@pytest.fixture
def run(warehouse):
    return Run(warehouse)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting for the rest of the test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))


@pytest.fixture
def cut_small_tables(monkeypatch):
    """Make window operations split hot keys regardless of table size."""
    monkeypatch.setattr(ordered, "FEW_ROWS", 0)


@pytest.fixture
def die_after_publishing(monkeypatch):
    """Return a context manager that injects and expects a failure after publishing a table with the given suffix."""
    original_publish = Table.publish

    @contextmanager
    def inject_failure(table_suffix):
        def publish_and_fail(table, *args):
            version = original_publish(table, *args)
            if table.name.endswith(table_suffix):
                raise ConnectionError("the process was lost")
            return version

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "publish", publish_and_fail)
            yield

    return inject_failure
