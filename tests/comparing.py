"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query."""
    columns, rows = run_sql(data_dir, sql)
    assert result.dtypes == columns
    assert_same_rows(result, rows)
