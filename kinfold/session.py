"""SparkSession setup and configuration helpers."""

import sys
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_SETTING_LOCK = threading.Lock()


def get_session(name: str = "kinfold") -> SparkSession:
    """Get or create the session for a command-line run. The master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Temporarily override a session config. If overrides overlap, the first one entered restores the original value."""
    with _SETTING_LOCK:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTING_LOCK:
            if previous_value is None:
                spark.conf.unset(name)
            elif previous_value != str(value):
                spark.conf.set(name, previous_value)


def register_pickle_by_value() -> None:
    """Pickle this package's task functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
