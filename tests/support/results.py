"""Helpers for collecting and comparing query results."""

from collections import Counter
from datetime import datetime

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.tables import table_path


def collect_dicts(df):
    """Collect the rows of a DataFrame as dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column):
    """Collect the values of one column as a sorted list."""
    return [value for (value,) in collect_tuples(df, column)]


def read_table_rows(data_dir, name):
    """Read the rows of an input table as dicts without using Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that DataFrames or dict rows match, ignoring row order. Doubles are compared to nine significant digits."""
    datasets = (
        collect_dicts(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    actual_counts, expected_counts = (
        Counter(map(_normalise_value, rows)) for rows in datasets
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalise_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalise_value, value))
    if isinstance(value, datetime):
        return value.utctimetuple(), value.microsecond
    return float(f"{value:.9g}") if isinstance(value, float) else value
