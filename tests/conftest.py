import os
import tempfile

import pytest

from repolens.session import local_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="repolens-test-")
    s = local_session(
        cores=8,
        app="repolens-tests",
        conf={"spark.sql.warehouse.dir": f"{scratch}/warehouse", "spark.checkpoint.dir": f"{scratch}/work"},
    )
    s.sparkContext.setCheckpointDir(f"{scratch}/work")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"
