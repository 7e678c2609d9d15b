"""Tests that validate each query against its SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.catalog import QUERIES
from orderlens.specs import load_specification, list_specified_queries
from tests.event_log import recorded
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, collect_rows

MAX_CONCURRENT_QUERIES = 6


def run_query(spark, name, folder, settings):
    """Run a query in an isolated session and return its rows and any slow paths in its plans."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    with recorded(session) as run:
        result = QUERIES[name](session, folder).toArrow()
    return result, run.slow_paths


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run all selected tests' queries concurrently, as serial execution would leave most cores idle."""
    executor = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            name = test.callspec.params["name"]
            tables = test.callspec.params["tables"]
            settings = LARGE_DATA_SETTINGS if tables == "awkward_tables" else {}
            folder = request.getfixturevalue(tables)
            futures[test.nodeid] = executor.submit(
                run_query, spark, name, folder, settings
            )
    yield futures
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(request, runs):
    return runs.pop(request.node.nodeid).result


@pytest.fixture
def folder(request, tables):
    return request.getfixturevalue(tables)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_specified_queries())))
@pytest.mark.parametrize("tables", ["awkward_tables"])
def test_queries_without_sql_specification_avoid_slow_paths(outcome, folder, name):
    result, slow_paths = outcome()
    assert result.num_rows > 0 and not slow_paths


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_tables"])
def test_queries_handle_empty_input(outcome, folder, name):
    result, _ = outcome()
    if name in list_specified_queries():
        assert_matches_sql(result, folder, load_specification(name))
    elif name == "approx_rolling_customers":
        assert [row[1:] for row in collect_rows(result)] == [(0, 0, 0)] * 365
    else:
        assert result.num_rows == 0
