"""Check that each query with a DuckDB reference statement returns the same rows as its reference."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast import catalog
from tests.sql_check import assert_same_rows, run_sql

QUERIES = catalog.queries()


def _load_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in QUERIES.items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            statement = getattr(
                importlib.import_module(module_name), name.upper(), None
            )
            if statement:
                statements[name] = statement
    return statements


SQL_STATEMENTS = _load_sql_statements()


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Run the selected queries concurrently, since query planning dominates their runtime."""

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in module_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, folder, name):
    assert_same_rows(results[name].result(), run_sql(folder, SQL_STATEMENTS[name]))
