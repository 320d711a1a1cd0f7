"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os
from pathlib import Path

import pytest

from matchlake.session import build_session
from matchlake.sources.layer import DraftVersion
from matchlake.sources.warehouse import Warehouse
from tests.awkward import LARGE_DATA_CONF, generate_edge_case_tables, write_extract

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone far from UTC that observes DST exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force small datasets through the code paths for hot keys and multiple key ranges."""
    configure(LARGE_DATA_CONF)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_extract(request, data_root):
    """Parametrize a test over all extracts, using large-data settings for the edge-case one."""
    if request.param == "sample":
        return str(data_root / "sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def failing_writes(monkeypatch):
    """Return a context manager that simulates a storage failure on every write to one table."""

    @contextlib.contextmanager
    def fail_writes_to(failing_table):
        original_write = DraftVersion._write

        def patched_write(draft, table, *args, **kwargs):
            if table == failing_table:
                raise OSError(f"Cannot write {table}")
            return original_write(draft, table, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DraftVersion, "_write", patched_write)
            yield

    return fail_writes_to
