import os
from pathlib import Path

import pytest

from acquaint.session import build_session
from acquaint.sources.schemas import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import add_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Return an empty directory for a test's input tables."""
    (tmp_path / "tables").mkdir()
    return str(tmp_path / "tables")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    add_rows(tables_dir, **{name: [] for name in SCHEMAS})
    return str(tables_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir, seed=1)
    return str(tables_dir)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")
