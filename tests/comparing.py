"""Helpers for comparing results with expected rows and reference SQL queries."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SQL_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query on the input tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_text_lines(directory: Path) -> list[str]:
    """Read the lines of all part files under a directory, in path order."""
    parts = sorted(directory.rglob("part-*"))
    return [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]


def parse_printed_tables(output: str) -> list[list[dict[str, str]]]:
    """Parse the rows of each table printed by ``DataFrame.show``."""
    tables = []
    for header, body in re.findall(r"\+-.*\n(\|.*)\n\+-.*\n((?:\|.*\n)*)\+-.*", output):
        columns, *rows = (
            re.split(r"\| *", row)[1:-1] for row in [header, *body.splitlines()]
        )
        tables.append([dict(zip(columns, row)) for row in rows])
    return tables


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SQL_TYPES[str(sql_type)] for sql_type in expected.types]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(result, expected.fetchall())


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, side), key=_row_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right
