"""Input tables for the built-in jobs, each stored as a Parquet file or folder of the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAR_MEASURES = (
    "mpg",
    "cyl",
    "disp",
    "hp",
    "drat",
    "wt",
    "qsec",
    "vs",
    "am",
    "gear",
    "carb",
)
PUPIL_MEASURES = ("age", "height", "weight")

_CAR = "car_id bigint, make string, model_name string, " + ", ".join(
    f"{measure} double" for measure in CAR_MEASURES
)
PUPIL_RECORD = "pupil_name string, sex string, age double, height double, weight double"

SCHEMAS = {
    "cars": _CAR,
    "car_feed": f"test_id bigint, {_CAR}, tested_at timestamp_ntz, received_at timestamp_ntz",
    "score_code": "model_id bigint, line_no bigint, code string",
    "pupils": f"pupil_id bigint, school_id bigint, {PUPIL_RECORD}",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "script_files": "file_id bigint, file_path string, body string",
    "script_lines": "script_id bigint, line_no bigint, line_text string",
    "glyphs": "glyph_no bigint, ascii_text string, utf8_text string, glyph_type string",
    "fraction_pairs": "pair_id bigint, n bigint, d bigint",
    "fraction_requests": "request_id bigint, min_d bigint, max_d bigint",
    "captions": "caption_id bigint, caption string",
}

# Keys of the tables that may contain duplicates. Rows with the same key are exact duplicates.
RECORD_KEYS = {
    "car_feed": ("test_id",),
    "pupils": ("pupil_id",),
    "upload_lines": ("upload_id", "line_no"),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_distinct(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table's key columns and the given ``columns``, and deduplicate the rows."""
    return (
        load_table(spark, data_dir, name)
        .select(*RECORD_KEYS[name], *columns)
        .distinct()
    )
