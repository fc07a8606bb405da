import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data sets and the odd-rows set."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from orderlake.session import build_session

    s = build_session("local[*]", 8, app="orderlake-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        ckpt = str(tmp_path_factory.mktemp("checkpoints"))
        s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"
