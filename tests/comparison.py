"""Helpers for comparing Spark results against their reference SQL definitions run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

SPARK_TYPE_NAMES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a query against the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).df()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates. Floats use a tolerance; other values must be equal."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for index, (got, wanted) in enumerate(zip(actual, expected)):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"row {index}: {got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the query result. Check order only if the query ends in ``ORDER BY``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} instead of {expected.description}"
        assert_same_rows(
            collect_rows(df),
            expected.fetchall(),
            ordered=sql.splitlines()[-1].startswith("ORDER BY"),
        )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list:
    exact_keys = [
        (value is None, "" if isinstance(value, float) else value) for value in row
    ]
    return exact_keys + [round(value, 6) for value in row if isinstance(value, float)]
