import os
import tempfile

import pytest

from opsgraph.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A fresh checkpoint folder per test run, set only because tests start their own
    # local session; jobs read whatever spark.checkpoint.dir a cluster names.
    extra = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="opsgraph-tests-")}
    session = build_session("local[4]", app_name="opsgraph-tests", shuffle_partitions=8,
                            extra_conf=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
