"""Helpers for comparing results regardless of row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS


def collect_rows(result):
    """Collect a DataFrame's rows as dictionaries, or convert any other iterable to a list."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def _mask_float(value):
    if isinstance(value, list):
        return [_mask_float(item) for item in value]
    return "float" if isinstance(value, float) else value


def _close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that rows match in any order, pairing them by non-float values and comparing floats within ``tolerance``."""

    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        return repr(_mask_float(values)), [
            value for value in values if isinstance(value, float) and value == value
        ]

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _close(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def collect_with_schema_check(df, schema):
    """Assert that the column names and types of ``df`` match ``schema`` exactly, then collect its rows."""
    assert ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes) == schema
    return collect_rows(df)


def assert_result(df, schema, expected, tolerance=1e-8):
    """Assert that ``df`` has ``schema``, is non-empty and matches ``expected``, ignoring extra fields in ``expected``."""
    actual = collect_with_schema_check(df, schema)
    assert actual
    assert_same_rows(
        actual,
        ({name: row[name] for name in df.columns} for row in expected),
        tolerance,
    )


def index_by_station(rows):
    """Index rows by station code, asserting that the codes are unique."""
    rows = collect_rows(rows)
    rows_by_station = {row["station_code"]: row for row in rows}
    assert len(rows_by_station) == len(rows)
    return rows_by_station
