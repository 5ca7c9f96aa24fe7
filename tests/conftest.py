import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tripflow.session import build_session

    checkpoint_root = tempfile.mkdtemp(prefix="tripflow-tests-")
    session = build_session("local[8]", 8, app_name="tripflow-tests",
                            extra={"spark.checkpoint.dir": checkpoint_root})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
