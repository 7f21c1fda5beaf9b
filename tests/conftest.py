import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shelfwise import session as sw_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shelfwise-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    sw_session.configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def lines_df(spark, rows, date="2024-01-01", name="catalog_20240102_000000_00000.jsonl"):
    """A landing-zone line table built from literal lines of one file."""
    path = f"raw/catalog/load_date={date}/{name}"
    return spark.createDataFrame(
        [(path, i + 1, line) for i, line in enumerate(rows)], "path string, line_no int, line string"
    )
