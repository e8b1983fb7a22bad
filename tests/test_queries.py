"""Compare each query with its reference SQL on realistic, edge-case and empty datasets.

Each comparison spends most of its time waiting for small Spark jobs, so several run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playlytics.queries.directory import discover_queries, get_reference_sql
from tests.comparison import assert_matches_sql, open_database

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


def check(spark, folder: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folder),
        open_database(folder),
        get_reference_sql(QUERIES[name]),
    )


@pytest.fixture(scope="module")
def checks(request, spark, large_spark, sample, odd, empty):
    """Submit a comparison for each selected test case. The `odd` dataset exercises the hot-key code paths."""
    inputs = {
        "realistic": (spark, sample),
        "odd": (large_spark, odd),
        "empty": (spark, empty),
    }
    selected = [
        item
        for item in request.session.items
        if item.originalname == test_matches_sql.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(
            check, *inputs[item.callspec.params["data"]], item.callspec.params["name"]
        )
        for item in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["realistic", "odd", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(request, checks, name, data):
    checks[request.node.name].result()


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_only_summary_rows(spark, empty, name):
    summary_row_counts = {
        "table_fingerprint": 1,
        "evaluate_recommender": 2,
        "tune_recommender": 4,
    }
    assert len(QUERIES[name](spark, empty).collect()) == summary_row_counts.get(name, 0)
