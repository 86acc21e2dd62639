"""Discovers and runs the built-in jobs and their SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import pyarrow as pa

from kinfold import plans
from tests.odd_shop import SCHEMAS

MODULES = [
    importlib.import_module(f"kinfold.plans.{module.name}")
    for module in pkgutil.iter_modules(plans.__path__)
]
JOBS = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


@contextmanager
def running_ahead(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the jobs for a module's selected tests in a thread pool, since a single job leaves most cores idle."""
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = [
        test.callspec.params["name"]
        for test in selected_tests
        if "name" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
