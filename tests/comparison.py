"""Helpers for comparing a query's result with its cross-check SQL."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from askmill.crosscheck import get_crosscheck_sql, prepend_shared_ctes
from askmill.sources.schemas import SCHEMAS, SNAPSHOT_ARCHIVES


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, *SNAPSHOT_ARCHIVES.values()):
        path = Path(source_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with connect(source_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def exact(source_dir: str, select_sql: str) -> list[tuple]:
    """Run a SELECT statement against the shared cross-check CTEs and return the sorted rows."""
    return to_sorted_rows(run_sql(source_dir, prepend_shared_ctes(select_sql)))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps normalized to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, comparing doubles with a tolerance."""
    actual = result_df.toArrow()
    expected = run_sql(source_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def start_comparisons(
    spark: SparkSession, request: pytest.FixtureRequest, queries: Mapping[str, Callable]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit a test module's selected comparisons and yield their futures, keyed by ``(name, data)``.

    The comparisons run concurrently because a single one leaves most cores idle.
    """

    def compare(name: str, source_dir: str) -> None:
        assert_matches_sql(
            queries[name](spark, source_dir),
            source_dir,
            get_crosscheck_sql(queries[name]),
        )

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_cases = [
        item.callspec.params
        for item in module_tests
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data_fixture): pool.submit(
            compare, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in (
            (case["name"], case["data"]) for case in selected_cases
        )
    }
    pool.shutdown(cancel_futures=True)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    rounded_values = [
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    ]
    return tuple((value is not None, value) for value in rounded_values)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
