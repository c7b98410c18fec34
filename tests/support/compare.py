"""Helpers for order-insensitive result comparison and for running SQL in DuckDB."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    utc_fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return _arrow_to_dicts(df.toArrow())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return _arrow_to_dicts(connection.sql(sql).to_arrow_table())


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _values_equal(found, expected) -> bool:
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-7, abs_tol=1e-12)
    return found == expected


def assert_rows_equal(df: DataFrame, expected: list[dict]) -> None:
    """Assert that the DataFrame has exactly the expected columns and rows, ignoring row order and float rounding."""
    if expected:
        assert df.columns == list(expected[0])
    sort_columns = sorted(
        df.columns, key=lambda name: dict(df.dtypes)[name] == "double"
    )
    found, expected = (
        sorted(rows, key=lambda row: _sort_key([row[name] for name in sort_columns]))
        for rows in (collect_dicts(df), expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert all(
            map(_values_equal, found_row.values(), expected_row.values())
        ), f"\n{found_row}\n!=\n{expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def validate_result_schema(job_name: str, result_df: DataFrame) -> DataFrame:
    """A job's result, once it is seen to have the names and types that ``result_columns.txt`` gives it."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == dict(line.split(": ") for line in lines)[job_name]
    )
    return result_df


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from a year and optional month, day and time fields."""
    return datetime(*fields, *(1,) * (3 - len(fields)), tzinfo=UTC)
