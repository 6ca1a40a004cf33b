"""Helpers for comparing results regardless of row order."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest

from pixloom.sources.tables import SCHEMAS


def collect_sorted_rows(df):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.collect()))


def read_stored_rows(data_dir, table):
    """Read the rows of a standard table as dictionaries, without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_same_rows(df, expected, tolerance=1e-9):
    actual = collect_sorted_rows(df)
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        if row != expected_row:
            assert row == tuple(
                _approx(value, tolerance) for value in expected_row
            ), f"{row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql)
        assert (
            df.columns == expected.columns
        ), f"{df.columns} instead of {expected.columns}"
        assert_same_rows(df, expected.fetchall())


def assert_plausible_count(count, trials, probability):
    """Assert that the count is within five standard deviations, plus 3, of the binomial mean."""
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 3
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _approx(value, tolerance):
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value):
    return (
        (0, 0)
        if value is None or isinstance(value, float | list | dict)
        else (1, value)
    )
