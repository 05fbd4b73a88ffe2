"""Compare each query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fare_ledger.plans.catalog import all_queries
from fare_ledger.plans.sql import get_sql_path
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    query for query in all_queries().values() if get_sql_path(query).exists()
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(query, tables):
        assert_matches_sql(query(spark, data_dirs[tables]), query, data_dirs[tables])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
