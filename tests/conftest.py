import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    from marketpulse.session import build_session
    shared = tempfile.mkdtemp(prefix="marketpulse-tests-")
    session = build_session("local[8]", 8, **{"spark.checkpoint.dir": shared})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(shared)
    yield session


@pytest.fixture(scope="session")
def roots():
    base = data_root()
    found = {name: os.path.join(base, name) for name in ("sf0.001", "sf0.01", "odd")}
    return {k: v for k, v in found.items() if os.path.isdir(v)}
