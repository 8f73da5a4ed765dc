import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("velotally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        configured = session.sparkContext.getConf().get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


def make_lines(spark, texts, file_name="test/2015-01.csv", feed_id=1):
    """A line table from literal line texts, numbered from 1 in one file."""
    rows = [(feed_id, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "feed_id bigint, file_name string, line_no int, line string")
