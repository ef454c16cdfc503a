"""Test helpers for building small DataFrames and comparing results."""

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from reelwise.sources import schemas, tables


def table(spark, name: str, rows) -> DataFrame:
    """Create a DataFrame from rows using the named table's declared schema."""
    return tables.create_local_df(spark, rows, schemas.SCHEMAS_BY_TABLE[name])


def make_line_rows(files: dict[str, list[str | None]]) -> list[tuple]:
    """Build (file_path, line_no, line_text) rows from each file's lines. None marks a missing line."""
    line_rows = (
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    )
    return [row for row in line_rows if row[2] is not None]


def lines_of(spark, files: dict[str, list[str | None]]) -> DataFrame:
    return tables.create_local_df(spark, make_line_rows(files), schemas.LINES)


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(rows(df))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        connection.read_parquet(tables.path(data_dir, name)).create_view(name)
    return connection


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats within `tolerance`."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = connect(data_dir).sql(sql)
    spark_type_names = {"INTEGER": "int", "VARCHAR": "string"}
    expected_types = [
        spark_type_names.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows(df), expected.fetchall())
