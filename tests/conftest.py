import os
from pathlib import Path

import pytest

from citewell.session import build_session
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import release_scratch
from citewell.sources.tables import Warehouse
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
            # Fail on missing join keys instead of silently running a cross join.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large, fractional UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    yield session
    release_scratch(session)
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Inputs:
    return Inputs(spark, str(sample_dir))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def inputs_of(spark, tmp_path_factory):
    """Return a factory that writes lists of rows as input tables; omitted tables are empty."""

    def make_inputs(**tables: list[dict]) -> Inputs:
        return Inputs(spark, str(write_tables(tmp_path_factory.mktemp("data"), tables)))

    return make_inputs
