"""Tests that each query with a SQL definition returns the same rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, rows_of, run_named_sql
from tocsin.plans import sql
from tocsin.plans.catalogue import QUERIES

SQL_QUERY_NAMES = [name for name in QUERIES if name in sql.names()]
BATCH_QUERY_NAMES = [name for name in SQL_QUERY_NAMES if not name.startswith("stream_")]


@pytest.fixture(scope="module")
def results(request, spark, awkward_data, small_data):
    """Return a future per selected test case. Queries run concurrently because a small one leaves most cores idle."""
    data_dir_by_test = {
        "test_on_the_awkward_fleet": awkward_data,
        "test_on_the_stored_tables": small_data,
    }
    selected_tests = [
        item for item in request.session.items if item.originalname in data_dir_by_test
    ]
    cases = [
        (item.callspec.params["name"], data_dir_by_test[item.originalname])
        for item in selected_tests
    ]

    def run_query(name, data_dir):
        return rows_of(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_on_the_stored_tables(results, small_data, name):
    assert_same_rows(
        results[name, small_data].result(), run_named_sql(name, small_data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "log_line_features",
        "metric_zscores",
        "metric_alert_cooldown",
        "alert_log_context",
        "stream_metric_zscores",
        "stream_metric_cooldown",
    ],
)
def test_query_matches_sql_with_skewed_groups(
    spark, awkward_data, max_group_rows, name
):
    max_group_rows(25)
    assert_same_rows(
        rows_of(QUERIES[name](spark, awkward_data)), run_named_sql(name, awkward_data)
    )
