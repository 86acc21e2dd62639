"""Compare every built-in job that has an exact result with the brute-force reference model on edge-case data."""

import pytest

from kinfold.operators.skew import ROWS_PER_SPLIT_SETTING
from tests.catalogue import JOBS, running_ahead
from tests.model.results import ExpectedResults
from tests.rows import assert_same_rows


@pytest.fixture(scope="module")
def results(request, spark, odd_shop):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SPLIT_SETTING, "12")
    with running_ahead(request, session, odd_shop.data_dir) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(ExpectedResults, name)]
)
def test_job_matches_reference_model_when_hot_keys_are_split(results, odd_shop, name):
    expected = list(getattr(odd_shop, name)())
    assert expected
    assert_same_rows(
        results[name].result().to_pylist(),
        expected,
        digits=10 if name == "order_totals" else None,
    )
