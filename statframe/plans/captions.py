"""Jobs that profile, transform and export Unicode captions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statframe.functions.text import (
    byte_length,
    char_length,
    label_metrics,
    remove_characters,
)
from statframe.operators.fractions import read_fractions
from statframe.operators.glyphs import (
    SUPERSCRIPT,
    profile_non_ascii_characters,
    character_maps,
    decompose_fraction_glyphs,
    transliterate,
)
from statframe.sources.csv import read_csv, read_records, write_csv
from statframe.sources.tables import SCHEMAS, load_table
from statframe.sources.workspace import new_folder_path


def caption_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each caption's byte length, character length and fraction slash position."""
    return load_table(spark, data_dir, "captions").select(
        "caption_id", *label_metrics("caption")
    )


def caption_superscript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each caption to superscript in both lenient and strict modes.

    Lenient mode keeps unmapped characters; strict mode returns null if there are any.
    """
    (superscript_map,) = character_maps(
        load_table(spark, data_dir, "glyphs"), SUPERSCRIPT
    )
    return load_table(spark, data_dir, "captions").select(
        "caption_id",
        transliterate("caption", superscript_map, on_missing="keep").alias(
            "lenient_text"
        ),
        transliterate("caption", superscript_map, on_missing="null").alias(
            "strict_text"
        ),
        char_length(remove_characters("caption", superscript_map)).alias("n_unmapped"),
    )


def caption_character_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-ASCII characters that downstream fonts and encodings must support."""
    char_counts = profile_non_ascii_characters(
        load_table(spark, data_dir, "captions"), "caption"
    )
    return char_counts.withColumnRenamed("n_rows", "n_captions")


def caption_glyph_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose fraction glyphs that image output cannot render; return the affected captions."""
    decomposed = decompose_fraction_glyphs(
        load_table(spark, data_dir, "captions"), "caption"
    )
    return decomposed.where(col("n_replaced") > 0).select(
        "caption_id",
        col("safe_text").alias("safe_caption"),
        "n_replaced",
        byte_length("caption").alias("bl_before"),
        byte_length("safe_text").alias("bl_after"),
    )


def caption_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fractions in the captions into numbers, regardless of notation."""
    return read_fractions(load_table(spark, data_dir, "captions"), "caption")


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the captions to semicolon-delimited files and read them back losslessly."""
    export_dir = new_folder_path(spark, "captions")
    write_csv(load_table(spark, data_dir, "captions"), export_dir, escaped=True)
    return read_csv(spark, export_dir, SCHEMAS["captions"], escaped=True)


def export_and_compare_captions(
    captions: DataFrame, export_dir: str, import_dir: str, line_end: str = "\r\n"
) -> DataFrame:
    """Overwrite the plain CSV export in ``export_dir`` and compare it with another tool's files.

    Returns a full outer join on ``caption_id`` with the exported ``record_text``, its parsed
    caption (``exported``), and the caption read from ``import_dir`` (``loaded``). ``line_end`` is
    the line terminator of the imported files.
    """
    spark = captions.sparkSession
    schema = SCHEMAS["captions"]
    write_csv(captions, export_dir, replace=True)
    exported = read_records(spark, export_dir, schema).withColumnRenamed(
        "caption", "exported"
    )
    loaded = read_csv(
        spark, import_dir, schema, multi_line=True, line_end=line_end, empty_text=True
    )
    joined = exported.join(
        loaded.withColumnRenamed("caption", "loaded"), "caption_id", "full"
    )
    return joined.select("caption_id", "record_text", "exported", "loaded")
