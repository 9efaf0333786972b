import os
import tempfile

import pytest

from shiftlens.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "data: needs the test tables under TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shiftlens-tests-")
    s = build_session("local[4]", 8, "shiftlens-tests", {"spark.checkpoint.dir": work})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"
