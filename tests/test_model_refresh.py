"""Tests for replacing exported models without downtime and flagging rows they cannot score."""

from __future__ import annotations

from math import inf, nan

import pytest

from statframe.cli import main
from statframe.models.formula import INTERCEPT, Formula
from statframe.models.linear import fit_ols
from statframe.models.score_code import export_score, score_table
from statframe.plans.car_study_sql import CAR_MODEL_REFRESH
from statframe.sources import catalog, filesystem
from statframe.sources.workspace import unique_name
from tests.comparing import assert_rows_equal, run_sql


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    database = unique_name("refreshed")
    input_paths = [f"{awkward_dir}/{name}.parquet" for name in ("cars", "car_feed")]
    for _ in range(2):
        main(["refresh", *input_paths, database, str(tmp_path)])
    assert catalog.list_tables(spark, database) == ["estimates", "scores"]
    assert_rows_equal(
        spark.table(f"{database}.scores"), run_sql(CAR_MODEL_REFRESH, awkward_dir)
    )
    estimate = (
        spark.table(f"{database}.estimates").where("statistic = 'estimate'").first()
    )
    assert f"+ {estimate.wt!r} * wt" in (tmp_path / "score_code.txt").read_text()


def test_failed_export_preserves_existing_score_code(spark, tmp_path, monkeypatch):
    code_path = f"{tmp_path}/code.txt"
    original_rename = filesystem.rename
    export_score(spark, Formula({INTERCEPT: 1.0}), code_path)

    def fail_on_draft_rename(spark, source, path):
        if "/_draft-" in source:
            raise OSError("stopped")
        original_rename(spark, source, path)

    monkeypatch.setattr(filesystem, "rename", fail_on_draft_rename)
    with pytest.raises(OSError, match="stopped"):
        export_score(spark, Formula({INTERCEPT: 2.0}), code_path, replace=True)
    assert_rows_equal(score_table(spark.range(1), code_path, "p"), [(0, 1.0)])


def test_status_distinguishes_missing_predictors_from_unseen_levels(spark, tmp_path):
    special_chars = ' a") = "\\\n\0é'
    schema = "name string, size double, y double"
    effects = {special_chars: 0.0, "": 10.0}
    valid_rows = [
        (name, size, effects[name] + size)
        for name in effects
        for size in (-0.0, 0.1 + 0.2)
    ]
    train_df = spark.createDataFrame(
        [*valid_rows, ("unfitted", 7.0, None), ("", nan, 1.0)], schema
    )
    model = fit_ols(train_df, "y", ["name", "size"], categories=["size"])
    export_score(spark, model.formula, f"{tmp_path}/code.txt")

    expected = [
        (special_chars, 0.0, "ok", 0.0),
        ("", -0.0, "ok", 10.0),
        ("", 0.1 + 0.2, "ok", 10.3),
        ("", 0.3, "unseen", None),
        ("", 7.0, "unseen", None),
        ("unfitted", 0.0, "unseen", None),
        ("unfitted", inf, "missing", None),
        (None, 0.0, "missing", None),
    ]
    test_df = spark.createDataFrame(
        [row[:2] for row in expected], "name string, size double"
    )
    assert_rows_equal(
        score_table(test_df, f"{tmp_path}/code.txt", "p", status="status"), expected
    )
