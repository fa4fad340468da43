"""Tests that every query with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from onefold.queries.catalog import all_queries
from onefold.queries.definitions import list_sql_definitions
from tests.support import assert_same_records, run_reference_sql, collect_records

QUERIES = all_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries' rows.

    Queries on small tables spend most of their time waiting, so several run concurrently.
    """

    def run_query(name, data_dir):
        return collect_records(QUERIES[name](spark, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    "name", [name for name in list_sql_definitions() if name in QUERIES]
)
def test_query_matches_reference_sql(request, results, name, tables):
    assert_same_records(
        results[name, tables].result(),
        run_reference_sql(request.getfixturevalue(tables), name),
    )
