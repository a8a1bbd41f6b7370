"""Helpers for comparing a query's result with its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

from collections import Counter
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.catalog import Query
from tillbook.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its sibling ``sql`` module, or None if it has no single exact result."""
    module_name = f"{query.__module__.rpartition('.')[0]}.sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each table in ``data_dir`` loaded under its own name."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.sql(
            f"CREATE TABLE {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to 12 decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(round(value, 12) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus rows such as {unexpected[:3]}, {len(missing)} missing such as {missing[:3]}"


def assert_matches_sql(
    actual_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same column names, column types and rows as the SQL result."""
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall())
