"""Tests that JOBS.md matches each job's docstring summary and output columns."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from statframe.plans.registry import jobs

JOBS_MD_LINES = (
    (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8").splitlines()
)


@pytest.mark.parametrize("name", jobs())
def test_job_is_documented_with_description_and_columns(runs, awkward_dir, name):
    description = inspect.getdoc(jobs()[name]).splitlines()[0]
    columns = ", ".join(runs(awkward_dir).result(name).column_names)
    assert f"| `{name}` | {description} | {columns} |" in JOBS_MD_LINES
