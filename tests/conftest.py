import os

import pytest

from shoppulse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("shoppulse-tests", master="local[*]",
                      conf={"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    """The smallest scale of the sample tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    """A small copy of the tables with nulls, repeated rows and repeated keys;
    falls back to the smallest scale where absent."""
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck_small(small):
    import oracle
    return oracle.duck(small)


@pytest.fixture(scope="session")
def duck_odd(odd):
    import oracle
    return oracle.duck(odd)
