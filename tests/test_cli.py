"""End-to-end tests for the CLI, including runs and reruns of the two studies."""

from __future__ import annotations

from pathlib import Path

from statframe.cli import main
from statframe.operators.profile import contents
from statframe.plans.car_study_sql import JDBC_SCORE_TABLE
from statframe.plans.fractions import FractionStudy
from statframe.plans.profiles_sql import CAR_DESCRIBE_BY_MAKE
from statframe.plans.registry import jobs
from statframe.plans.streams_sql import STREAM_SCORE_FEED
from statframe.plans.uploads_sql import CSV_INGEST
from statframe.sources import catalog
from statframe.sources.revisions import RevisionStore
from statframe.sources.tables import load_table
from statframe.sources.workspace import unique_name
from statframe.streaming.landing import split_by_time
from tests.comparing import assert_rows_equal, run_sql


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(jobs())


def test_run_writes_job_output(spark, awkward_dir, tmp_path):
    main(["run", "pair_reduce", awkward_dir, "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), jobs()["pair_reduce"](spark, awkward_dir)
    )


def test_describe_writes_summary_statistics(spark, awkward_dir, tmp_path):
    column_args = ["mpg", "wt", "hp", "--by", "make"]
    main(
        [
            "describe",
            f"{awkward_dir}/cars.parquet",
            *column_args,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(CAR_DESCRIBE_BY_MAKE, awkward_dir),
    )


def test_score_runs_code_exported_by_fit(spark, awkward_dir, tmp_path, caplog):
    cars_path = f"{awkward_dir}/cars.parquet"
    code_path = f"{tmp_path}/code.txt"
    main(
        [
            "fit",
            cars_path,
            "mpg",
            "wt",
            "hp",
            "am",
            "--holdout",
            "car_id",
            "--code",
            code_path,
        ]
    )
    assert "Holdout RMSE" in caplog.text

    main(
        [
            "score",
            cars_path,
            code_path,
            "p_mpg",
            "--keep",
            "car_id",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    expected = run_sql(JDBC_SCORE_TABLE, awkward_dir).drop_columns("mpg")
    scores_df = spark.read.parquet(f"{tmp_path}/out")
    assert_rows_equal(
        scores_df.where(scores_df.car_id.isin(expected["car_id"].to_pylist())), expected
    )


def test_ingest_loads_uploads_and_teardown_drops_database(spark, awkward_dir):
    database = unique_name("uploads")
    expected = run_sql(CSV_INGEST, awkward_dir)
    tables = [f"{database}.good", f"{database}.bad"]
    main(["ingest", f"{awkward_dir}/upload_lines.parquet", *tables])
    n_ok = expected["status"].to_pylist().count("ok")
    assert [spark.table(name).count() for name in tables] == [
        n_ok,
        len(expected) - n_ok,
    ]

    main(["teardown", database, "good", "bad"])
    assert not spark.catalog.databaseExists(database)


def test_fraction_study_rerun_replaces_output(spark, awkward_dir, tmp_path):
    for max_d in (12, 3):
        source = f"{awkward_dir}/script_files.parquet"
        main(["fraction-study", source, str(tmp_path), "--max-d", str(max_d)])
        study = FractionStudy.read(spark, str(tmp_path))
        assert study.labels.groupBy().max("d").first()[0] == max_d
    assert study.rejected.where("lacking = 'B2,B3,P1,P2'").count() > 0
    latest_dir = Path(RevisionStore(spark, str(tmp_path)).latest().path)
    headers = {
        file.read_bytes().split(b"\n")[0] for file in latest_dir.glob("entries/*.csv")
    }
    assert headers == {b"file_id;line_no;ASCII;UTF8;TYPE"}


def test_publish_supports_managed_external_and_jdbc_tables(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/glyphs.parquet"
    database = unique_name("published")
    options_by_mode = {
        "managed": [],
        "external": ["--external", f"{tmp_path}/files"],
        "remote": ["--jdbc", "glyph_no"],
    }
    for mode, options in options_by_mode.items():
        main(
            [
                "publish",
                source,
                f"{database}.{mode}",
                *options,
                "--output",
                f"{tmp_path}/{mode}",
            ]
        )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{mode}"),
            contents(spark.read.parquet(source)),
        )


def test_restarted_stream_reuses_saved_model(spark, awkward_dir, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    job_dir = f"{tmp_path}/job"
    batches = split_by_time(
        load_table(spark, awkward_dir, "car_feed"), "received_at", 2
    )
    for batch_df, data_dir in zip(
        batches, [awkward_dir, "no tables here"], strict=True
    ):
        batch_df.write.mode("append").parquet(landing_dir)
        main(
            [
                "stream",
                "score_feed",
                data_dir,
                landing_dir,
                job_dir,
                "--batch-bytes",
                "1",
            ]
        )
    expected = run_sql(STREAM_SCORE_FEED, awkward_dir)
    assert_rows_equal(spark.read.parquet(f"{job_dir}/scores"), expected)
