import os
import tempfile

import pytest

from valuescope.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="valuescope-tests-")
    session = build_session("local[8]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """The small copy of the tables with nulls, repeated rows and repeated keys, if present."""
    candidate = os.path.join(data_root(), "odd")
    return candidate if os.path.isdir(candidate) else None
