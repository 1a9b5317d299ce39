"""Helpers for comparing Spark results with DuckDB results and Python tuples."""

import datetime
import os

import duckdb
import numpy as np
import pyarrow as pa

from hailgrid.plans import statements
from tests.support.rows import TABLE_SCHEMAS


def to_sorted_tuples(result):
    """Convert a DataFrame or Arrow table to sorted tuples with naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(map(_strip_timezone, column.to_pylist()) for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, sql):
    """Run a DuckDB query on the Parquet tables in `data_dir`. It may use the library's views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(statements.with_views(sql)).to_arrow_table()


def assert_matches_statement(result, data_dir, name):
    """Assert that `result` has the same schema and rows as the named SQL statement's output."""
    expected = run_sql(data_dir, statements.load_statement(name))
    assert list(map(_field_signature, result.schema)) == list(
        map(_field_signature, expected.schema)
    )
    assert result.num_rows == expected.num_rows
    float_cols = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    result, expected = result.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    for row, expected_row in zip(
        *(t.select(exact_cols).to_pylist() for t in (result, expected))
    ):
        assert row == expected_row
    for name in float_cols:
        assert result[name].is_null().equals(expected[name].is_null()), name
        values = result[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            values, expected_values, rtol=1e-9, atol=1e-7, err_msg=name
        )


def _field_signature(field):
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value
