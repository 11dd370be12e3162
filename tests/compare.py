"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
from collections.abc import Iterable
from importlib import import_module

import duckdb
from pyspark.sql import DataFrame

from depotflow.queries.catalog import QUERIES
from depotflow.sources.tables import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if not query.__module__.endswith(".estimates")
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats rounded to six decimal places."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            () if v is None else (round(v, 6) if isinstance(v, float) else v,)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small float tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB statement's result on the same tables."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(statement)
        types = [
            _SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in result.types)
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_same_rows(collect_rows(df), result.fetchall())


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
