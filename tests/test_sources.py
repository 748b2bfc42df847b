"""Tests that file, catalog, JDBC and revision I/O never loses, duplicates or overwrites data."""

from __future__ import annotations

import gzip
import math
import os
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, lit, raise_error, rand, spark_partition_id

from statframe import limits
from statframe.sources import catalog, filesystem, jdbc, workspace
from statframe.sources.catalog import Namespace
from statframe.sources.csv import read_csv, write_csv
from statframe.sources.jdbc import Database, read_jdbc, write_jdbc
from statframe.sources.local import from_local
from statframe.sources.revisions import (
    PARTIAL,
    FULL,
    KeyedTable,
    RevisionStore,
    RunningTotals,
)
from statframe.sources.text import file_key, read_lines, write_text_files
from tests.awkward_tables import UTF8_BOM, EDGE_CASE_STRINGS
from tests.comparing import assert_rows_equal
from tests.running import count_operator_output_rows


def with_task_failure(df):
    """Return ``df`` with a filter that raises an error inside a Spark task."""
    return df.repartition(2).where(raise_error(lit("stopped")).isNull() | (rand() > 2))


@pytest.fixture
def namespace(spark):
    return Namespace.scratch(spark, "test")


def test_from_local_converts_nan_to_null(spark):
    pandas_df = pd.DataFrame({"label": ["⅐", None], "x": [math.nan, 1.5]})
    assert_rows_equal(from_local(spark, pandas_df), [("⅐", None), (None, 1.5)])
    assert_rows_equal(
        from_local(spark, pandas_df, "x double, label string"),
        [(None, "⅐"), (1.5, None)],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.text('\\Nnr0134;" \t\r\n\0#é𝟟'), min_size=40),
    st.integers(1, 3),
)
def test_escaped_csv_round_trips_arbitrary_text(spark, texts, num_columns):
    rows = [(text,) * num_columns for text in texts + EDGE_CASE_STRINGS]
    schema = ", ".join(f"c{i} string" for i in range(num_columns))
    folder = workspace.new_folder_path(spark, "test")
    write_csv(from_local(spark, rows, schema), folder, escaped=True)
    assert_rows_equal(read_csv(spark, folder, schema, escaped=True), rows)


def test_csv_round_trips_numbers_dates_and_timestamps(spark, tmp_path):
    timestamp = "'2024-02-29 23:59:59.123456'"
    values = [
        "double('nan')",
        "double('-inf')",
        "0.1D + 0.2D",
        "bigint(NULL)",
        "DATE '2024-02-29'",
    ]
    df = spark.range(1).selectExpr(
        *values, f"TIMESTAMP {timestamp}", f"TIMESTAMP_NTZ {timestamp}"
    )
    df = df.toDF(*"abcdefg")
    write_csv(df, f"{tmp_path}/out")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out", df.schema), df, rel=0, absolute=0
    )


def test_escaped_csv_has_header_and_one_line_per_record(spark, tmp_path):
    df = from_local(
        spark, [("1", "a\nb", None)], "ASCII string, UTF8 string, TYPE string"
    )
    write_csv(df, f"{tmp_path}/out", escaped=True)
    (file,) = (tmp_path / "out").glob("*.csv")
    assert file.read_text() == "ASCII;UTF8;TYPE\n1;a\\nb;\\N\n"


def test_plain_csv_is_readable_by_pandas(spark, tmp_path):
    rows = [(1, "C:\\new\\report"), (2, 'a;"b"\nc'), (3, " ⅒ "), (4, None)]
    write_csv(
        from_local(spark, rows, "n int, note string").coalesce(1), f"{tmp_path}/out"
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    assert_rows_equal(from_local(spark, pd.read_csv(file, sep=";")), rows)
    assert_rows_equal(read_csv(spark, f"{tmp_path}/out", multi_line=True), rows)


def test_csv_export_is_rerunnable_and_backs_up_previous_output(spark, tmp_path):
    folder = f"{tmp_path}/out"
    write_csv(spark.range(3), folder, replace=True)
    with pytest.raises(Exception, match="stopped"):
        write_csv(with_task_failure(spark.range(4)), folder, replace=True)
    assert read_csv(spark, folder).count() == 3
    write_csv(spark.range(5), folder, replace=True)
    assert read_csv(spark, folder).count() == 5
    assert (
        sum(len(pd.read_csv(file)) for file in tmp_path.glob("_earlier-*/*.csv")) == 3
    )


def test_third_party_csv_is_read_without_unescaping(spark, tmp_path):
    (tmp_path / "in.csv").write_text("n;path\n1;C:\\new\n;⅒\n", encoding="utf-8")
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/in.csv"), [(1, "C:\\new"), (None, "⅒")]
    )


def test_third_party_csv_supports_quoted_newlines(spark, tmp_path):
    (tmp_path / "in.csv").write_text('n;note\n1;"two\nlines"\n', encoding="utf-8")
    actual_df = read_csv(spark, f"{tmp_path}/in.csv", multi_line=True)
    assert_rows_equal(actual_df, [(1, "two\nlines")])


def test_text_files_preserve_exact_bytes_for_any_key(spark, tmp_path):
    bodies = {
        "a b+c%20": "no final LF",
        "../é/_x.gz": f"{UTF8_BOM}\r\n",
        "": "x\n",
        "empty": "",
    }
    df = from_local(
        spark, [*bodies.items(), ("absent", None)], "name string, body string"
    )
    folder = f"{tmp_path}/a folder"
    assert write_text_files(df, folder, "name", "body") == 4
    written = sorted(file.read_bytes().decode() for file in Path(folder).rglob("*.txt"))
    assert written == sorted(bodies.values())

    actual_df = read_lines(spark, folder).select(file_key("path"), "line_text")
    assert_rows_equal(
        actual_df, [("a b+c%20", "no final LF"), ("../é/_x.gz", "\r"), ("", "x")]
    )
    with pytest.raises(FileExistsError):
        write_text_files(df, folder, "name", "body")


@pytest.mark.parametrize("ending", ["", "\n"])
def test_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, any_limits, ending
):
    texts = [
        f"é {number}\r" * (number % 17) if number % 3 else ""
        for number in range(1, 3002)
    ]
    (tmp_path / "long.txt").write_bytes((UTF8_BOM + "\n".join(texts) + ending).encode())
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/long.txt").drop("path"),
        enumerate(texts, start=1),
    )


def test_compressed_files_are_read_consistently_at_any_size(
    spark, tmp_path, any_limits
):
    texts = [f"line {number}" for number in range(200_000)]
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "b" / "long.txt.gz").write_bytes(
        gzip.compress("\n".join(texts).encode())
    )
    (tmp_path / "short.gz").write_bytes(gzip.compress(f"{UTF8_BOM}x\n".encode()))
    (tmp_path / "a" / "_hidden").write_text("unseen")
    actual_df = read_lines(spark, str(tmp_path)).drop("path")
    assert_rows_equal(actual_df, [(1, "x"), *enumerate(texts, start=1)])


def test_failed_managed_table_overwrite_preserves_existing_rows(spark, namespace):
    name = namespace.table("t")
    catalog.save_managed(spark.range(3), name)
    with pytest.raises(Exception, match="stopped"):
        catalog.save_managed(with_task_failure(spark.range(9)), name)
    assert spark.table(name).count() == 3
    assert catalog.save_managed(spark.table(name).where("id > 0"), name).count() == 2
    assert catalog.list_tables(spark, namespace.database) == ["t"]


def test_cleanup_removes_only_checkpoints_created_in_scope(spark):
    outer_df = workspace.checkpoint_to_parquet(spark.range(3))
    with workspace.tidied_up(spark):
        inner_df = workspace.checkpoint_to_parquet(outer_df)
        result_path = workspace.new_folder_path(spark, "result")
        files = inner_df.inputFiles()
        inner_df.write.parquet(result_path)
    assert not any(filesystem.exists(spark, file) for file in files)
    assert_rows_equal(spark.read.parquet(result_path), outer_df)


def test_snapshot_is_unaffected_by_source_overwrite(spark, namespace):
    name = namespace.table("source")
    workspace.snapshot(catalog.save_managed(spark.range(3), name), "kept")
    catalog.save_managed(spark.range(9), name)
    assert (spark.table("kept").count(), spark.table(name).count()) == (3, 9)
    assert catalog.list_tables(spark, namespace.database) == ["source"]


def test_external_table_is_written_once_and_files_survive_drop(
    spark, namespace, tmp_path
):
    name = namespace.table("t")
    folder = f"{tmp_path}/a folder"
    assert catalog.save_external(spark.range(3), name, folder)
    assert not catalog.save_external(spark.range(9), name, folder)
    audit = catalog.audit_tables(spark, namespace.database, ["t"], folder)
    assert_rows_equal(audit, [("t", True, "EXTERNAL", True, 1, 3, "parquet")])

    catalog.reset_namespace(spark, namespace.database, ["t"])
    with pytest.raises(FileExistsError):
        catalog.save_external(spark.range(9), name, folder)
    assert spark.read.parquet(folder).count() == 3


def test_external_table_accepts_relative_location(spark, namespace, tmp_path):
    catalog.save_external(
        spark.range(3), namespace.table("t"), os.path.relpath(tmp_path)
    )
    assert spark.table(namespace.table("t")).count() == 3


def test_external_write_retry_excludes_uncommitted_files(spark, namespace, tmp_path):
    name = namespace.table("t")
    folder = f"{tmp_path}/t"
    with pytest.raises(Exception, match="stopped"):
        catalog.save_external(with_task_failure(spark.range(3)), name, folder)
    assert not spark.catalog.tableExists(name)
    # Simulate task output orphaned when the application is killed before the job commits.
    spark.range(50).write.parquet(
        f"{folder}/_temporary/0/task_202401010000_0001_m_000000"
    )

    assert catalog.save_external(spark.range(3), name, folder)
    assert spark.table(name).count() == 3
    assert catalog.list_tables(spark, namespace.database) == ["t"]


def test_committed_files_are_registered_without_rewrite(spark, namespace):
    name = namespace.table("t")
    folder = namespace.path("t")
    catalog.save_external(spark.range(3), name, folder)
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}_pending")
    assert catalog.save_external(with_task_failure(spark.range(3)), name, folder)
    assert spark.table(name).count() == 3


def test_non_empty_database_is_not_dropped(spark, namespace):
    catalog.save_managed(spark.range(3), namespace.table("forgotten"))
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_EMPTY"):
        catalog.tear_down_database(spark, namespace.database, ["other"])
    assert spark.table(namespace.table("forgotten")).count() == 3


def test_jdbc_overwrites_table_and_reads_null_partition_keys(spark):
    database = Database.embedded(spark)
    write_jdbc(spark.range(0), database, "app.numbers")
    assert read_jdbc(spark, database, "app.numbers", split_on="id").count() == 0

    rows = [(key, "⅑") for key in (None, *range(100), 5)]
    write_jdbc(
        from_local(spark, rows, "k long, t string").repartition(11),
        database,
        "app.numbers",
    )
    stored_df = read_jdbc(spark, database, "app.numbers", split_on="k")
    assert_rows_equal(stored_df, rows)
    assert stored_df.rdd.getNumPartitions() == database.connections


def test_jdbc_database_is_built_from_session_config(spark):
    session = spark.newSession()
    # Dummy credentials for this test.
    credentials = {"user": "someone", "password": "made-up"}
    url = f"jdbc:derby:memory:{workspace.unique_name('db')};create=true"
    for key, value in {"url": url, "connections": 2, **credentials}.items():
        session.conf.set(jdbc.SETTING_PREFIX + key, value)
    database = Database.for_session(session)
    assert database == Database(url, credentials, connections=2)

    write_jdbc(session.range(5), database, "numbers")
    stored_df = read_jdbc(session, database, "numbers", split_on="id")
    assert stored_df.count() == 5
    assert "made-up" not in stored_df._jdf.queryExecution().toString()


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=context
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="spark.statframe.jdbc.url"):
        Database.for_session(cluster_session)


def test_jdbc_load_is_retried_when_task_writes_duplicates(spark, monkeypatch):
    original_load, attempts = jdbc._load, []

    def duplicate_first_load(df, database, table):
        attempts.append(table)
        return original_load(
            df.union(df) if len(attempts) == 1 else df, database, table
        )

    monkeypatch.setattr(jdbc, "_load", duplicate_first_load)
    database = Database.embedded(spark)
    assert write_jdbc(spark.range(5), database, "numbers") == 5
    assert_rows_equal(read_jdbc(spark, database, "numbers"), spark.range(5))


def test_failed_jdbc_load_preserves_existing_table(spark):
    database = Database.embedded(spark)
    write_jdbc(spark.range(5), database, "numbers")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_jdbc(spark.range(5).select(expr("1 / id AS x")), database, "numbers")
    assert_rows_equal(read_jdbc(spark, database, "numbers"), spark.range(5))


# Dummy credentials and hosts for this test.
@pytest.mark.parametrize(
    "url",
    [
        "jdbc:postgresql://db.invalid/x?password=made-up",
        "jdbc:mysql://someone:made-up@db.invalid/x",
        "jdbc:sqlserver://db.invalid;UID=someone;PWD=made-up",
        "jdbc:oracle:thin:someone/made-up@db.invalid",
    ],
)
def test_credentials_are_rejected_in_urls_and_omitted_from_messages(url):
    with pytest.raises(ValueError) as exc_info:
        Database(url)
    assert "made-up" not in str(exc_info.value)
    assert "made-up" not in repr(
        Database("jdbc:x://db.invalid", {"password": "made-up"})
    )


def test_keyed_table_keeps_max_row_per_key_across_compactions(
    spark, tmp_path, any_limits
):
    schema = "k long, at long, note string"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], ["at"], compact_every=2)
    assert table.read().count() == 0
    table.replace(
        from_local(spark, [(key, None, "base") for key in (None, *range(30))], schema)
    )
    for version, keys in [
        (5, [None, *range(20)]),
        (3, range(10, 25)),
        (5, [0]),
        (1, [0, 40]),
    ]:
        table.upsert(
            from_local(
                spark, [(key, version, f"of {len(keys)}") for key in keys], schema
            )
        )

    expected = [(key, 5, "of 21") for key in (None, *range(1, 20))]
    expected += [(key, 3, "of 15") for key in range(20, 25)]
    expected += [(key, None, "base") for key in range(25, 30)]
    assert_rows_equal(table.read(), [*expected, (0, 5, "of 1"), (40, 1, "of 2")])
    assert [revision.kind for revision in table.revisions.current()] == [FULL]
    assert [revision.number for revision in table.revisions.superseded()] == [
        4,
        3,
        2,
        2,
        1,
        0,
    ]


def test_large_upsert_is_compacted_instead_of_merged_on_read(
    spark, tmp_path, tiny_limits
):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(50))
    for num_changed, expected_revisions in [(2, 2), (60, 1)]:
        table.upsert(spark.range(num_changed))
        table.keep_reads_local()
        assert len(table.revisions.current()) == expected_revisions
    assert_rows_equal(table.read(), spark.range(60))


def test_large_table_is_not_rewritten_for_every_batch(spark, tmp_path, tiny_limits):
    table = KeyedTable(spark, str(tmp_path), "id long, note string", ["id"])
    table.replace(spark.range(100).withColumn("note", lit("old")))
    for start, expected_revisions in [(0, 2), (20, 3), (40, 1), (60, 2)]:
        table.upsert(spark.range(start, start + 20).withColumn("note", lit("new")))
        table.keep_reads_local()
        assert len(table.revisions.current()) == expected_revisions
    assert_rows_equal(
        table.read(), [(key, "new" if key < 80 else "old") for key in range(100)]
    )


def test_merge_skips_unchanged_rows_when_changed_keys_exceed_broadcast_limit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES.setting, 4000)
    table = KeyedTable(session, str(tmp_path), "id long, note string", ["id"])
    table.replace(session.range(10_000).withColumn("note", lit("old")))
    table.upsert(session.range(0, 10_000, 20).withColumn("note", lit("new")))
    assert_rows_equal(
        table.read(), [(key, "old" if key % 20 else "new") for key in range(10_000)]
    )
    # Each changed key counts three times: two rows before the shuffle and one merged row after it.
    assert 1500 <= count_operator_output_rows(table.read(), "SortAggregate") < 1700


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_task_failure(spark.range(9)))
    assert_rows_equal(table.read(), spark.range(3))
    table.upsert(spark.range(5))
    assert_rows_equal(table.read(), spark.range(5))


def test_running_totals_accumulate_across_compactions(spark, tmp_path, any_limits):
    totals = RunningTotals(
        spark, str(tmp_path), "k long, n long", ["k"], compact_every=2
    )
    for size in (20, 3, 3, 25):
        totals.upsert(
            from_local(spark, [(k, 1) for k in (None, *range(size))], "k long, n long")
        )
    counts = [4] * 3 + [2] * 17 + [1] * 5
    assert_rows_equal(totals.read(), [(None, 4), *enumerate(counts)])
    assert_rows_equal(
        totals.read_matching(spark.range(2, 4).toDF("k"), ["k"]), [(2, 4), (3, 2)]
    )


def test_jdbc_read_balances_partitions_for_skewed_keys(spark):
    keys = [(key,) for key in (None, -(2**63), 2**63 - 1, *range(-800, 8000, 8))]
    database = Database.embedded(spark)
    write_jdbc(from_local(spark, keys, "id long"), database, "clustered", index_on="id")
    actual_df = read_jdbc(spark, database, "clustered", split_on="id")
    assert_rows_equal(actual_df, keys)
    partition_sizes = [
        size for _, size in actual_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(keys) / 6


@pytest.mark.parametrize(
    "key", ["id / 7", "date_from_unix_date(id)", "timestamp_millis(id)"]
)
def test_jdbc_read_partitions_on_double_date_or_timestamp(spark, key):
    df = spark.range(100).selectExpr(f"{key} AS k")
    database = Database.embedded(spark)
    write_jdbc(df, database, "keyed", index_on="k")
    assert_rows_equal(read_jdbc(spark, database, "keyed", split_on="k"), df)


def test_current_revisions_are_found_without_listing_full_history(
    spark, tmp_path, monkeypatch
):
    revisions = RevisionStore(spark, str(tmp_path))
    for number in range(0, 400, 10):
        with revisions.writing(FULL if number == 370 else PARTIAL, number):
            pass
    assert [revision.number for revision in revisions.superseded()] == list(
        range(360, -1, -10)
    )

    listed_names = []
    original_list_names = filesystem.list_names

    def spy_list_names(*args) -> list[str]:
        listed_names.extend(names := original_list_names(*args))
        return names

    monkeypatch.setattr(filesystem, "list_names", spy_list_names)
    assert [revision.number for revision in revisions.current()] == [370, 380, 390]
    assert len(listed_names) < 20
