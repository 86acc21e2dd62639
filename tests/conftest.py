import os

import pytest
from pyspark.sql import SparkSession

from kinfold.operators.skew import ROWS_PER_SPLIT_SETTING
from kinfold.sources.storage import Folder
from tests.model.results import ExpectedResults
from tests.odd_shop import EdgeCaseShop, write_tables

# On tiny tables, run time is dominated by code compilation and file operations rather than row processing.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data set sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_shop(sample_dir):
    """Return the smallest sample dataset with its expected results."""
    return ExpectedResults(sample_dir)


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    """Return a generated edge-case dataset with its expected results."""
    return ExpectedResults(
        write_tables(tmp_path_factory.mktemp("odd-shop"), EdgeCaseShop(seed=1).tables())
    )


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code path."""
    spark.conf.set(ROWS_PER_SPLIT_SETTING, "12")
    yield
    spark.conf.unset(ROWS_PER_SPLIT_SETTING)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)
