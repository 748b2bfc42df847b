"""Tests that database transfers publish only verified copies, even across interrupted runs."""

from __future__ import annotations

from functools import partial
from math import nan
from pathlib import Path

import pytest

from statframe.cli import main
from statframe.sources import catalog, transfer
from statframe.sources.catalog import Namespace
from statframe.sources.transfer import (
    CopyMismatchError,
    confirm_copy,
    transfer_database,
)
from tests.comparing import assert_rows_equal
from tests.test_cli import get_file_mtimes

SCHEMA = "a string, b string, x double"
ROWS = [(None, "é ", nan), ("", None, None), ("ab", "c", 0.5), ("ab", "c", 0.5)]


@pytest.fixture
def source(spark) -> Namespace:
    namespace = Namespace.scratch(spark, "source")
    df = spark.createDataFrame(ROWS, SCHEMA)
    catalog.save_external(df, namespace.table("outer"), namespace.path("outer"))
    catalog.save_managed(df, namespace.table("own"))
    return namespace


@pytest.fixture
def target(spark) -> Namespace:
    return Namespace.scratch(spark, "target")


@pytest.fixture
def run(spark, source, target):
    return partial(
        transfer_database, spark, source.database, target.database, target.folder, "orc"
    )


def get_namespace_file_mtimes(namespace: Namespace) -> dict[Path, int]:
    return get_file_mtimes(Path(namespace.folder.removeprefix("file:")).parent)


def test_resumed_transfer_copies_only_remaining_tables(spark, source, target, run):
    source_mtimes = get_namespace_file_mtimes(source)
    assert run(at_most=1) == ["outer"]
    first_mtimes = get_namespace_file_mtimes(target)
    main(
        ["transfer", source.database, target.database, target.folder, "--format", "orc"]
    )
    second_mtimes = get_namespace_file_mtimes(target)
    assert run() == []
    assert (
        first_mtimes
        and first_mtimes.items()
        < second_mtimes.items()
        == get_namespace_file_mtimes(target).items()
    )
    assert get_namespace_file_mtimes(source) == source_mtimes
    for name, table_type in [("outer", "EXTERNAL"), ("own", "MANAGED")]:
        info = catalog.describe_table(spark, target.table(name))
        assert (info.table_type, info.provider) == (table_type, "orc")
        assert_rows_equal(spark.table(info.name), ROWS)


def test_copy_is_not_published_until_verified(spark, target, run, monkeypatch):
    def confirm_with_missing_row(source_df, copied_df, name):
        confirm_copy(source_df, copied_df.limit(3), name)

    with monkeypatch.context() as patch:
        patch.setattr(transfer, "confirm_copy", confirm_with_missing_row)
        with pytest.raises(CopyMismatchError):
            run()
    assert catalog.list_tables(spark, target.database) == ["outer_pending"]
    assert run() == catalog.list_tables(spark, target.database) == ["outer", "own"]
    assert_rows_equal(spark.table(target.table("outer")), ROWS)


@pytest.mark.parametrize(("rows", "format"), [(ROWS[:3], "orc"), (ROWS, "parquet")])
def test_conflicting_target_table_raises_and_is_preserved(
    spark, target, run, rows, format
):
    catalog.save_managed(
        spark.createDataFrame(rows, SCHEMA), target.table("own"), format
    )
    with pytest.raises(CopyMismatchError):
        run()
    assert_rows_equal(spark.table(target.table("own")), rows)


@pytest.mark.parametrize(
    "first",
    [("é ", None, nan), (None, "é", nan), ("", "é ", nan), (None, "é ", None), ROWS[2]],
)
def test_confirm_copy_detects_single_changed_row(spark, first):
    source_df = spark.createDataFrame(ROWS, SCHEMA)
    with pytest.raises(CopyMismatchError):
        confirm_copy(
            source_df, spark.createDataFrame([first, *ROWS[1:]], SCHEMA), "copy"
        )


def test_confirm_copy_compares_nested_values(spark):
    source_df = spark.range(5).selectExpr("map('k', id) AS m", "array(id, NULL) AS a")
    confirm_copy(source_df, source_df.repartition(3), "copy")
    with pytest.raises(CopyMismatchError):
        confirm_copy(source_df, source_df.selectExpr("m", "reverse(a) AS a"), "copy")
