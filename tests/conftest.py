import os
import tempfile

import pytest

from liftwise.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="liftwise-wh-")
    s = build_session("local[4]", shuffle_partitions=8,
                      extra={"spark.sql.warehouse.dir": warehouse,
                             "spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()
