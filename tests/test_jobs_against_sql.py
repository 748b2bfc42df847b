"""Tests that each job with a reference SQL query returns the same result as that query."""

from __future__ import annotations

from importlib import import_module

import pyarrow as pa
import pytest

from statframe.plans.registry import jobs
from tests.comparing import assert_rows_equal, run_sql

REFERENCE_QUERIES = {
    name: statement
    for name, job in jobs().items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


def assert_matches_sql(result: pa.Table, name: str, data_dir: str) -> None:
    expected = run_sql(REFERENCE_QUERIES[name], data_dir)
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(runs, data_dir, name):
    assert_matches_sql(runs(data_dir).result(name), name, data_dir)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_large_input_plans_match_reference_sql(runs, awkward_dir, name):
    assert_matches_sql(
        runs(awkward_dir, tiny_limits=True).result(name), name, awkward_dir
    )
