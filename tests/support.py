"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from triloom.sources.schemas import TABLES


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the named input schema. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder, **tables):
    """Write every input table to `folder` as Parquet. Tables without supplied rows are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
            row_group_size=50,
        )
    return str(folder)


def collect_sorted_rows(df):
    """Collect a DataFrame's rows in canonical order, with timestamps as naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    return sort_rows(
        tuple(map(strip_timezone, row.values())) for row in df.toArrow().to_pylist()
    )


def sort_rows(rows):
    def sort_key(row):
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected, tolerance=1e-9):
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or repr(
                left
            ) == repr(right)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row!r} is not {expected_row!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql, tolerance=1e-9):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected, tolerance)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
