"""Helpers for comparing Spark results with DuckDB or plain Python, and for inspecting query plans."""

import io
import math
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its (name, Spark type) columns and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        result = connection.sql(query)
        types = (
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        )
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    columns, rows = run_sql(data_dir, query)
    assert result_df.dtypes == columns, f"{result_df.dtypes} != {columns}"
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal in any order, tolerating floating-point error from a different summation order."""
    actual, expected = (
        sorted((tuple(row) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(map(_values_match, actual_row, expected_row)) and len(
            actual_row
        ) == len(expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def group_values_by_key(pairs) -> dict:
    """Return the set of values for each key, skipping pairs with a null key or value."""
    values_by_key = defaultdict(set)
    for key, value in pairs:
        if key is not None and value is not None:
            values_by_key[key].add(value)
    return values_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final plan chosen by adaptive query execution."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
