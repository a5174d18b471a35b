"""Compare a Spark result with what DuckDB computes from the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wordcast.sources.tables import SCHEMAS
from wordcast.sql import build_statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each input table."""
    connection = duckdb.connect(config={"threads": 1})
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples of Python values, with timestamps in UTC."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, with a relative tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row!r}, expected {expected_row!r} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected), (
        _column_types(actual),
        _column_types(expected),
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def ask(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared relations and return its rows."""
    return collect_rows(
        connect_duckdb(data_dir).sql(build_statement(query)).to_arrow_table()
    )


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]
