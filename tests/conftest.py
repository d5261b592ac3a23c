import os
import tempfile

import pytest

from moodstream.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="moodstream-test-")
    session = build_session("local[8]", **{"spark.sql.shuffle.partitions": "8",
                                           "spark.checkpoint.dir": checkpoints,
                                           "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="moodstream-case-")
