"""Streaming jobs for the car feed, uploads and script lines.

``STREAMS`` configures each job for a live landing folder. The ``(spark, data_dir)`` functions
backfill from a stored table instead, writing it to the landing folder in several batches. A job
stops after each batch and resumes from its checkpoint for the next, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from statframe.models.score_code import export_score, load_score_code
from statframe.operators.glyphs import ENTRY_COLUMNS, SECTION_MARKERS
from statframe.plans.fuel_model import (
    CODE_TITLE,
    PREDICTION,
    PREDICTORS,
    TARGET,
    fit_fuel_model,
)
from statframe.plans.uploads import PUPIL_UPLOADS
from statframe.sources import filesystem
from statframe.sources.local import as_struct
from statframe.sources.tables import SCHEMAS, load_table
from statframe.sources.workspace import new_folder_path
from statframe.streaming.feeds import DailyError, FeedProfile, FeedScoring, ModelRefit
from statframe.streaming.job import StreamJob
from statframe.streaming.landing import backfill, split_by_hash, split_by_time
from statframe.streaming.lines import PairExtraction, UploadIngest

DELIVERIES = 3


class StreamSpec(NamedTuple):
    """A stream's source table and its job factory, which takes ``(spark, folder, data_dir)``."""

    table: str
    job: Callable[[SparkSession, str, str], StreamJob]


def _ensure_fuel_model_exported(spark: SparkSession, folder: str, data_dir: str) -> str:
    """Fit and export the fuel model on the first run only, so restarts reuse the same model."""
    path = f"{folder}/score_code.txt"
    if not filesystem.exists(spark, path):
        model = fit_fuel_model(load_table(spark, data_dir, "cars"))
        export_score(spark, model.formula, path, CODE_TITLE)
    return path


def _build_feed_scoring_job(
    spark: SparkSession, folder: str, data_dir: str
) -> StreamJob:
    code_path = _ensure_fuel_model_exported(spark, folder, data_dir)
    return FeedScoring(
        spark, folder, "test_id", code_path, PREDICTION, keep=["car_id", TARGET]
    )


def _build_daily_error_job(
    spark: SparkSession, folder: str, data_dir: str
) -> StreamJob:
    code_path = _ensure_fuel_model_exported(spark, folder, data_dir)
    formula = load_score_code(spark, code_path, as_struct(SCHEMAS["car_feed"]))
    return DailyError(spark, folder, "test_id", formula, TARGET, time="tested_at")


def _build_feed_profile_job(spark: SparkSession, folder: str, _: str) -> StreamJob:
    return FeedProfile(
        spark, folder, "test_id", by="make", measure=TARGET, time="tested_at"
    )


def _build_model_refit_job(spark: SparkSession, folder: str, _: str) -> StreamJob:
    return ModelRefit(spark, folder, "test_id", TARGET, PREDICTORS)


def _build_csv_ingest_job(spark: SparkSession, folder: str, _: str) -> StreamJob:
    return UploadIngest(spark, folder, PUPIL_UPLOADS)


def _build_pair_extraction_job(spark: SparkSession, folder: str, _: str) -> StreamJob:
    return PairExtraction(spark, folder, "script_id", SECTION_MARKERS)


STREAMS = {
    "score_feed": StreamSpec("car_feed", _build_feed_scoring_job),
    "daily_error": StreamSpec("car_feed", _build_daily_error_job),
    "feed_profile": StreamSpec("car_feed", _build_feed_profile_job),
    "model_refit": StreamSpec("car_feed", _build_model_refit_job),
    "csv_ingest": StreamSpec("upload_lines", _build_csv_ingest_job),
    "extract_pairs": StreamSpec("script_lines", _build_pair_extraction_job),
}


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming tests with saved scoring code, and append each to a table exactly once."""
    return _backfill_from_table(spark, data_dir, "score_feed")


def stream_daily_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the fuel model's daily error metrics, updating past days for late-arriving tests."""
    return _backfill_from_table(spark, data_dir, "daily_error").withColumnRenamed(
        "day", "test_date"
    )


def stream_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update summary statistics of mpg per make as tests arrive."""
    return _backfill_from_table(spark, data_dir, "feed_profile")


def stream_model_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fuel model's coefficients to match a batch fit on all tests seen so far."""
    return _backfill_from_table(spark, data_dir, "model_refit")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest uploaded lines as they arrive, with running counts per upload."""
    return _backfill_from_table(spark, data_dir, "csv_ingest")


def stream_extract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract glyph entries from a stream of out-of-order lines, updating section tags as needed."""
    return _backfill_from_table(spark, data_dir, "extract_pairs").withColumnsRenamed(
        ENTRY_COLUMNS
    )


def _backfill_from_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = STREAMS[name]
    source_df = load_table(spark, data_dir, spec.table)
    if "received_at" in source_df.columns:
        batches = split_by_time(source_df, "received_at", DELIVERIES)
    else:
        batches = split_by_hash(
            source_df, source_df.drop("line_text").columns, DELIVERIES
        )
    return backfill(spec.job(spark, new_folder_path(spark, name), data_dir), batches)
