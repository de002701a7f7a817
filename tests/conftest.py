import os
from pathlib import Path

import pytest

from rookery.operators import series
from rookery.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": os.environ.get("TEST_MASTER", "local[*]"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so the tests use one that is far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("rookery-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Reduce the series block size so that small inputs cross many block boundaries."""
    monkeypatch.setattr(series, "BLOCK_ROWS", 7)


@pytest.fixture
def set_conf(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    originals = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            originals.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
