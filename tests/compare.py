"""Helpers for comparing query results against their plain SQL equivalents."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from logtally.plain_sql import with_shared_views
from logtally.sources.tables import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL statement against the shared views and return the sorted rows."""
    return collect_sorted_rows(run_sql(with_shared_views(statement), data_dir))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples. Float columns are compared last so rounding cannot reorder rows."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = table.schema.types
    key_indices = sorted(
        range(len(types)), key=lambda index: pa.types.is_floating(types[index])
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in key_indices],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows all match."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual, expected)


def _columns(table: pa.Table) -> list[str]:
    def format_type(dtype: pa.DataType) -> str:
        return f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)

    return [f"{field.name} {format_type(field.type)}" for field in table.schema]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
