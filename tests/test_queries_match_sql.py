"""Check that every exact query returns the same rows as its reference SQL in DuckDB."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import catalog
from tests.helpers import assert_matches_sql

QUERIES = catalog.queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), ""
        )
    )
}
APPROXIMATE_QUERIES = {
    "approx_delay_quantiles",
    "approx_feed_profile",
    "approx_reporting_coverage",
    "cluster_death_curves",
    "estimate_missing_deaths",
    "forecast_weekly_deaths",
    "nowcast_late_deaths",
}


@pytest.fixture(scope="module", params=["given_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
        and item.callspec.params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, str(data_dir)), SQL_STATEMENTS[name], data_dir
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_approximate_queries_lack_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == APPROXIMATE_QUERIES


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_approximate_queries_run_on_empty_tables(spark, empty_dir, name):
    expected_counts = {
        "approx_feed_profile": 8 + 5 + 17,
        "nowcast_late_deaths": 6 * 2 * 14,
    }
    assert len(QUERIES[name](spark, str(empty_dir)).collect()) == expected_counts.get(
        name, 0
    )
