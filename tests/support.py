"""Helpers for querying test data with DuckDB and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def query_duckdb(query: str, data_dir: str | Path) -> duckdb.DuckDBPyRelation:
    """Run a SQL query with every table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection.sql(query)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are rounded and compared last to tolerate numeric error."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
        ]
        return exact_key, [round(v, 6) for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> int:
    """Assert that `df` matches a DuckDB query's schema and rows, and return the row count.

    A `record` column is compared as parsed JSON.
    """
    expected = query_duckdb(query, data_dir)
    assert df.columns == expected.columns
    assert [_DUCKDB_TYPES[dtype] for _, dtype in df.dtypes] == list(
        map(str, expected.types)
    )

    def normalize_row(row: tuple) -> tuple:
        return tuple(
            json.dumps(json.loads(value), sort_keys=True) if name == "record" else value
            for name, value in zip(columns, row)
        )

    columns, rows = df.columns, df.collect()
    assert_same_rows(map(normalize_row, rows), map(normalize_row, expected.fetchall()))
    return len(rows)


_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
