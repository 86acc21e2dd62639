"""Helpers for comparing results as multisets of rows, ignoring row order."""

from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import DataFrame


def plain(value, digits=None):
    """Normalize a value to a hashable form: structs and lists become tuples, and NaNs compare equal."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(item, digits) for item in value)
    if isinstance(value, float):
        return (
            "NaN"
            if value != value
            else value if digits is None else float(f"{round(value, 6):.{digits}g}")
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc)
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, digits=None):
    """Assert that both inputs contain the same rows, in any order.

    Floats are compared exactly, or to `digits` significant digits if given.
    """
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual, expected = (
        Counter(plain(row, digits) for row in rows) for rows in (actual, expected)
    )
    extra = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {str(extra[:2]):.900}\n"
            f"{len(missing)} missing rows, such as {str(missing[:2]):.900}"
        )
