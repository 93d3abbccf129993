"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.sources import dataset

TABLES = (
    dataset.UPLOADS_TABLE,
    dataset.RAW_TABLE,
    dataset.CLEAN_TABLE,
    dataset.STAGED_TABLE,
    dataset.RUN_LOG_TABLE,
    dataset.AUDIT_TABLE,
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return pa.table(connection.sql(sql).arrow())


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows of an Arrow table or DataFrame as plain tuples."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring order and small floating-point differences."""
    actual_rows, expected_rows = (
        sorted(
            to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} instead of {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = run_sql(sql, data_dir)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert_rows_equal(to_tuples(actual_table), to_tuples(expected_table))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [isinstance(value, float) for value in row], floats


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
