import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from revlens.session import build_session

    ckpt = tempfile.mkdtemp(prefix="revlens-test-")
    s = build_session("local[4]", "revlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def table_dirs(data_dir):
    out = []
    for name in ("odd", "sf0.01"):
        p = os.path.join(data_dir, name)
        if os.path.isdir(p):
            out.append(p)
    return out
