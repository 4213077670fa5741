import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
