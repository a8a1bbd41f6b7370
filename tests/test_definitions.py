"""Test that every query with an exact result matches the rows and types of its reference SQL.

Each query runs on sample data, and on edge-case data with automatic broadcast joins disabled
to exercise the plans Spark would choose for large tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, connect, get_reference_sql
from tests.conftest import get_test_data_dir
from tillbook.catalog import discover_queries, summary

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, tables: str) -> None:
        session = spark.newSession()
        data_dir = odd_dir if tables == "odd" else get_test_data_dir(tables)
        database = connect(data_dir)
        sql = get_reference_sql(QUERIES_WITH_SQL[name])
        if tables == "odd":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
            assert database.sql(sql).fetchall(), "the odd rows don't reach this query"
        assert_matches_sql(QUERIES_WITH_SQL[name](session, data_dir), database, sql)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name not in QUERIES_WITH_SQL]
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_every_query_has_a_summary():
    assert all(summary(query) for query in discover_queries().values())
