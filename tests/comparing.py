"""Helpers for comparing Spark results with expected rows and running SQL in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from statframe.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a canonical order, sorting on float values last."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=_sort_key)


def assert_rows_equal(
    actual, expected, rel: float = 1e-8, absolute: float = 1e-8
) -> None:
    """Assert that rows match in any order, with a tolerance for floats and null distinct from NaN."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        matches = len(got) == len(want) and all(
            _values_match(a, b, rel, absolute) for a, b in zip(got, want)
        )
        assert matches, f"got {got}, wanted {want}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(a: object, b: object, rel: float, absolute: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    null_mask = [value is None for value in row]
    return (
        non_floats,
        null_mask,
        [(True, 0.0) if math.isnan(x) else (False, x) for x in floats],
    )
