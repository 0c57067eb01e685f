"""Tests that each query returns the same rows as its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import TINY_LIMITS, settings
from tests.comparing import assert_same_rows, run_sql
from tests.sql_forms import SQL_EQUIVALENTS

CASES = {
    "ordinary_tables": ("small_dir", {}),
    "awkward_tables_with_hot_keys": ("awkward_dir", TINY_LIMITS),
}


@pytest.fixture(scope="module", params=CASES)
def case(request, spark):
    """Yield a data directory and a future per selected query. Queries run concurrently, as one leaves most cores idle."""
    fixture_name, conf_overrides = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        queries = [
            params["query"]
            for params in selected_params
            if params["case"] == request.param
        ]
        yield data_dir, {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_equivalent(case, query):
    data_dir, futures = case
    assert_same_rows(futures[query].result(), run_sql(SQL_EQUIVALENTS[query], data_dir))
