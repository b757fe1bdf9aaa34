import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from threadweave.session import DEFAULT_CONF


def data_root(sf: str = "sf0.01") -> str:
    """A data folder under $TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("threadweave-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = (builder.config("spark.sql.shuffle.partitions", "8")
               .config("spark.default.parallelism", "8")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tw-tests-"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")
