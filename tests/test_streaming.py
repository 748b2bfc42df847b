"""Batch-by-batch tests for streaming jobs, covering duplicates, late data and crash recovery."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from statframe.models.formula import INTERCEPT, Formula, Term
from statframe.models.score_code import export_score
from statframe.operators.glyphs import SECTION_MARKERS
from statframe.operators.uploads import UploadFormat
from statframe.sources.local import from_local
from statframe.streaming.feeds import DailyError, FeedProfile, FeedScoring, ModelRefit
from statframe.streaming.job import StreamJob
from statframe.streaming.landing import LandingZone
from statframe.streaming.lines import PairExtraction, UploadIngest
from tests.comparing import assert_rows_equal
from tests.running import count_operator_output_rows

FEED_SCHEMA = "id long, make string, x double, y double, at timestamp_ntz"
LINE_SCHEMA = "doc long, line_no long, line_text string"
DOUBLING_FORMULA = Formula({INTERCEPT: 0.0, Term("x"): 2.0})
JANUARY = datetime(2024, 1, 1, 23, 59)
MARCH = datetime(2024, 3, 31)


def deliver(job: StreamJob, schema: str, rows: list[tuple]) -> None:
    landing = LandingZone(job.spark, f"{job.folder}/landing", schema)
    landing.deliver(from_local(job.spark, rows, schema))
    job.catch_up(landing.stream())


def delete_last_commit(job: StreamJob) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_each_record_is_scored_exactly_once(spark, tmp_path):
    export_score(spark, DOUBLING_FORMULA, f"{tmp_path}/code.txt")
    job = FeedScoring(
        spark, str(tmp_path), "id", f"{tmp_path}/code.txt", "p", keep=["y"]
    )
    first_row = (1, "a", 1.0, 5.0, None)
    deliver(job, FEED_SCHEMA, [first_row, first_row])
    delete_last_commit(job)
    deliver(job, FEED_SCHEMA, [first_row, (2, "a", None, 6.0, None)])
    assert_rows_equal(job.result(), [(1, 5.0, 2.0), (2, 6.0, None)])


def test_profile_is_updated_after_every_batch(spark, tmp_path):
    job = FeedProfile(spark, str(tmp_path), "id", by="make", measure="y", time="at")
    first_batch = [(1, None, 0.0, 1.0, MARCH), (2, "b", 0.0, None, None)]
    null_measure_stats = ("b", 0, 1, *[None] * 5)
    deliver(job, FEED_SCHEMA, first_batch)
    assert_rows_equal(
        job.result(), [(None, 1, 0, 1.0, None, 1.0, 1.0, MARCH), null_measure_stats]
    )

    delete_last_commit(job)
    deliver(job, FEED_SCHEMA, [*first_batch, (3, None, 0.0, 3.0, JANUARY)])
    assert_rows_equal(
        job.result(), [(None, 2, 0, 2.0, 2**0.5, 1.0, 3.0, MARCH), null_measure_stats]
    )


def test_late_record_updates_daily_error_for_its_event_date(spark, tmp_path):
    job = DailyError(spark, str(tmp_path), "id", DOUBLING_FORMULA, "y", time="at")
    first_row = (1, "a", 1.0, 5.0, JANUARY)
    deliver(
        job,
        FEED_SCHEMA,
        [first_row, (2, "a", 1.0, 2.0, MARCH), (3, "a", 1.0, 2.0, None)],
    )
    deliver(job, FEED_SCHEMA, [first_row, (4, "a", 2.0, 8.0, JANUARY)])
    january = (date(2024, 1, 1), 2, 3.5, 12.5**0.5, 1.0)
    march = (MARCH.date(), 1, 0.0, 0.0, None)
    assert_rows_equal(job.result(), [january, march])


def test_refit_returns_null_estimates_until_model_is_identifiable(spark, tmp_path):
    job = ModelRefit(spark, str(tmp_path), "id", "y", ["x"])
    constant_x_rows = [
        (record_id, "a", 0.1, float(record_id), None) for record_id in (1, 2, 3)
    ]
    for rows, n in (
        (constant_x_rows[:1], 1),
        (constant_x_rows, 3),
        (constant_x_rows, 3),
    ):
        deliver(job, FEED_SCHEMA, rows)
        assert_rows_equal(
            job.result(), [(term, None, None, n, None) for term in ("intercept", "x")]
        )

    delete_last_commit(job)
    deliver(job, FEED_SCHEMA, [(4, "a", 1.1, 6.0, None)])
    estimates_df = job.result().drop("std_error")
    assert_rows_equal(
        estimates_df, [("intercept", 1.6, 4, 6 / 7), ("x", 4.0, 4, 6 / 7)]
    )


def test_ingest_recovers_from_failure_between_commits(spark, tmp_path, monkeypatch):
    job = UploadIngest(
        spark, str(tmp_path), UploadFormat("doc", "name string, age double")
    )
    first_batch = [(1, 2, "Ann;12"), (1, 3, "Bo;twelve"), (2, 1, "name;age")]
    deliver(job, LINE_SCHEMA, first_batch)

    def fail_upsert(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job.table, "upsert", fail_upsert)
        deliver(job, LINE_SCHEMA, [*first_batch, (1, 4, "Cy;"), (1, 5, "cut off")])
    deliver(job, LINE_SCHEMA, [(1, 4, "Cy;"), (1, 1, "name;age")])

    assert_rows_equal(job.result(), [(1, 2, 1, 1, 1), (2, 0, 0, 0, 1)])
    assert_rows_equal(job.accepted(), [(1, 2, "Ann", 12.0), (1, 4, "Cy", None)])
    invalid_rows = [(1, 3, "bad_number", "Bo;twelve"), (1, 5, "bad_shape", "cut off")]
    assert_rows_equal(job.quarantined(), invalid_rows)


def test_each_load_is_compacted_once_without_data_loss(spark, tmp_path):
    job = UploadIngest(
        spark, str(tmp_path), UploadFormat("doc", "name string, age double")
    )
    job.table.compact_every = 1
    for doc in range(5):
        deliver(job, LINE_SCHEMA, [(doc, 2, "Ann;12"), (doc, 3, "cut off")])
    loads = [(load.number, load.kind) for load in job.loads.current()]
    assert loads == [(1, "whole"), (3, "whole"), (4, "partial")]
    assert [load.number for load in job.loads.superseded()] == [3, 2, 1, 0]
    assert_rows_equal(job.accepted(), [(doc, 2, "Ann", 12.0) for doc in range(5)])
    assert job.quarantined().count() == 5


def test_small_batch_skips_scanning_unaffected_documents(spark, tmp_path):
    job = PairExtraction(spark, str(tmp_path), "doc", SECTION_MARKERS)
    history_exprs = [
        "id div 10 AS doc",
        "id % 10 AS line_no",
        "'subscript' AS line_text",
        "'B' AS tag",
    ]
    job.table.upsert(spark.range(1_000_000).selectExpr(*history_exprs))
    context_df = job._with_stored_context(
        from_local(spark, [(70_007, 11, "'k': 'v'")], LINE_SCHEMA)
    )
    assert 10 <= count_operator_output_rows(context_df, "Scan parquet") < 150_000
    assert context_df.count() == 11


def test_late_marker_retags_only_entries_in_its_section(spark, tmp_path):
    job = PairExtraction(spark, str(tmp_path), "doc", SECTION_MARKERS)

    def collect_tags() -> list:
        return [row.tag for row in job.result().orderBy("doc", "line_no").collect()]

    entries = [
        (doc, line_no, "'k': 'v'")
        for doc, line_no in [(1, 10), (1, 20), (1, 30), (2, 30)]
    ]
    deliver(job, LINE_SCHEMA, [*entries, (1, 25, "fractions")])
    assert collect_tags() == [None, None, "F", None]

    deliver(job, LINE_SCHEMA, [(1, 5, "superscript"), entries[2]])
    assert collect_tags() == ["P", "P", "F", None]

    delete_last_commit(job)
    deliver(job, LINE_SCHEMA, [(1, 15, "subscript"), (1, 40, "'k': 'v'")])
    assert collect_tags() == ["P", "B", "F", "F", None]
    rewritten_df = spark.read.parquet(job.revisions.latest().path)
    assert sorted(row.line_no for row in rewritten_df.collect()) == [15, 20, 40]


def test_job_fails_when_output_is_ahead_of_checkpoint(spark, tmp_path):
    job = PairExtraction(spark, f"{tmp_path}/first", "doc", SECTION_MARKERS)
    for line_no in (1, 2):
        deliver(job, LINE_SCHEMA, [(1, line_no, "subscript")])
    job.folder = f"{tmp_path}/second"
    with pytest.raises(StreamingQueryException, match="ahead of the job's checkpoint"):
        deliver(job, LINE_SCHEMA, [(1, 3, "subscript")])


def test_job_runs_continuously_and_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    job = FeedProfile(spark, f"{tmp_path}/job", "id", by="make", measure="y", time="at")
    landing = LandingZone(spark, f"{tmp_path}/landing", FEED_SCHEMA)
    landing.deliver(from_local(spark, [], FEED_SCHEMA))
    query = job.start(landing.stream())
    try:
        for record_id in (1, 2):
            landing.deliver(
                from_local(spark, [(record_id, "a", 0.0, 1.0, None)], FEED_SCHEMA)
            )
            query.processAllAvailable()
            assert job.result().first().n == record_id
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
