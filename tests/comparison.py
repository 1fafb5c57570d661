"""Helpers for comparing a Spark result with a reference SQL query run in DuckDB."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.sources.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to 9 digits."""
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    actual_counts = Counter(_rows(actual))
    expected_counts = Counter(_rows(expected))
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}, missing: {missing[:3]}"
    for row, other in zip(extra, missing, strict=True):
        assert all(map(_is_close, row, other)), f"got {row}, expected {other}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and base types, ignoring time zones, units and nested type details."""
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _rows(table: pa.Table) -> list[tuple]:
    return [_normalize_value(row) for row in table.to_pylist()]


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if _is_timezone_aware(value)
        else value
    )


def _is_timezone_aware(value: object) -> bool:
    return isinstance(value, datetime) and value.tzinfo is not None


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
