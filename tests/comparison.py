"""Helpers for comparing a Spark result with a DuckDB SQL query over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "landing_orders",
    "landing_customers",
    "landing_products",
    "order_file_lines",
    "rule_sets",
    "events",
)


def run_sql(sql: str, table_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``table_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{table_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql).arrow())


def records(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows of an Arrow table or DataFrame as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*[column.to_pylist() for column in arrow_table.columns], strict=True)
    )


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    left, right = (
        sorted(
            records(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right, strict=False):
        assert left_row == right_row or all(
            _values_match(*pair) for pair in zip(left_row, right_row, strict=True)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(result: DataFrame, sql: str, table_dir: str | Path) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query."""
    actual = result.toArrow()
    expected = run_sql(sql, table_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(records(actual), records(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]
