"""Helpers for comparing a job's result with that of its DuckDB reference query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.tables import TABLE_SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns match in order and rows match in any order, allowing for floating-point error in sums."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples of plain Python values."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)),
        key=lambda row: [*map(_sort_key, row)],
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1, repr(value) if isinstance(value, (list, dict)) else value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
