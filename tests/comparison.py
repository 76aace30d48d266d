"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_rows(df, *columns):
    """Collect rows as tuples in result order, with timestamps as timezone-aware datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_sorted_rows(df, *columns):
    return sorted(collect_rows(df, *columns), key=_sort_key)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(
        *([tuple(row.values()) for row in t.to_pylist()] for t in (actual, expected))
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _column_types(table):
    def normalize_type(data_type):
        compare_exactly = not pa.types.is_nested(
            data_type
        ) and not pa.types.is_timestamp(data_type)
        return str(data_type) if compare_exactly else data_type.id

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_equal(got, wanted):
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _values_equal(list(got.items()), list(wanted.items()))
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    """Build a sort key with non-float values first, so rounding errors do not reorder rows."""
    non_floats = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    floats = [(1, 0) if math.isnan(v) else (0, v) for v in row if isinstance(v, float)]
    return non_floats, [value is None for value in row], floats
