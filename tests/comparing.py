"""Helpers for comparing results regardless of row order and running SQL over a warehouse folder."""

from datetime import datetime, timezone
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates small floating-point differences."""
    return sorted(_to_tuples(result), key=_sort_key)


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, value types and rows match. Floats are compared with a relative tolerance of 1e-9."""
    assert actual.columns == expected.schema.names
    assert_rows_equal(actual, _to_tuples(expected), same_types=True)


def assert_rows_equal(
    actual: DataFrame, expected: list[tuple], same_types: bool = False
) -> None:
    actual_rows = sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_values_equal, got, want))
        ), f"{got} != {want}"
        assert not same_types or list(map(type, got)) == list(
            map(type, want)
        ), f"{got} is not typed like {want}"
    assert len(actual_rows) == len(expected_rows)


def _to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        _value_sort_key(value) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _value_sort_key(value) -> tuple:
    return ("", value) if hasattr(value, "as_integer_ratio") else (repr(value), 0)


def _values_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
