"""Helpers for comparing Spark results with SQL or plain Python reference results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from loanlake.sqlspec import build_statement

# Disable partition coalescing and auto-broadcast joins so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def connect(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def run_sql(data_dir, sql):
    return pa.table(connect(data_dir).sql(sql))


def collect_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row):
    """Sort by non-float values first so floating-point noise cannot change how rows are paired."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two collections of tuples are equal as multisets."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _get_column_types(table):
    def format_type(data_type):
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_statement(df, name, data_dir):
    """Assert that the DataFrame's columns, types and rows match the named SQL statement."""
    actual = df.toArrow()
    expected = run_sql(data_dir, build_statement(name))
    assert _get_column_types(actual) == _get_column_types(expected), set(
        _get_column_types(actual)
    ) ^ set(_get_column_types(expected))
    assert_same_rows(collect_rows(actual), collect_rows(expected))
