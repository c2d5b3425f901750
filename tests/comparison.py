"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ranktide.sources.datasets import DATASET_SCHEMAS, dataset_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = Path(dataset_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _to_tuples(rows) -> list[tuple]:
    if isinstance(rows, DataFrame):
        return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> list:
    non_floats = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return [
        non_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, float)],
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, ignoring order."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the schema and rows of ``sql`` run in DuckDB on ``data_dir``."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types)), (
        result.dtypes,
        expected_types,
    )
    assert_rows(result, expected.fetchall())
