"""Line-level text processing jobs for a corpus of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statframe.functions.text import matches
from statframe.operators import lines
from statframe.operators.glyphs import (
    SECTION_MARKERS,
    parse_entries_from_lines,
    parse_entries_from_texts,
    merge_entries,
)
from statframe.operators.ordered import concat_ordered
from statframe.sources.csv import read_csv, write_csv
from statframe.sources.tables import load_table
from statframe.sources.text import file_key, read_lines, write_text_files
from statframe.sources.workspace import new_folder_path

DISPLAY_CALLS = "dbDISPLAY|displayHTML"

# Maps glyph entry columns to their CSV header names.
_ENTRY_HEADER = {"ascii_text": "ASCII", "utf8_text": "UTF8", "glyph_type": "TYPE"}
_ENTRY_FILE = "file_id bigint, line_no bigint, ASCII string, UTF8 string, TYPE string"


def store_glyph_entries(files: DataFrame, folder: str) -> DataFrame:
    """Parse glyph entries from ``files``, write them to ``folder`` as CSV and read them back."""
    entries = parse_entries_from_texts(files, "file_id", "body")
    write_csv(entries.withColumnsRenamed(_ENTRY_HEADER), folder, escaped=True)
    return read_csv(files.sparkSession, folder, _ENTRY_FILE, escaped=True).toDF(
        *entries.columns
    )


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every source file into numbered lines."""
    files = load_table(spark, data_dir, "script_files")
    return lines.number_lines(files.select("file_id", "body"), "body")


def script_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all source files for display calls and return the matching lines with line numbers."""
    files = load_table(spark, data_dir, "script_files").where(
        matches("body", DISPLAY_CALLS)
    )
    return lines.grep_lines(lines.number_lines(files, "body"), DISPLAY_CALLS)


def text_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sources to a folder of text files and read them back as numbered lines."""
    folder = new_folder_path(spark, "text_files")
    write_text_files(
        load_table(spark, data_dir, "script_files"), folder, "file_id", "body"
    )
    file_id = file_key("path").cast("long").alias("file_id")
    return read_lines(spark, folder).select(file_id, "line_no", "line_text")


def reassemble_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each script's text from out-of-order lines."""
    script_lines = load_table(spark, data_dir, "script_lines")
    return concat_ordered(script_lines, ["script_id"], "line_no", "line_text")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines on single quotes and return fields 2 and 4 of those with at least five fields."""
    script_lines = load_table(spark, data_dir, "script_lines")
    fields = lines.split_fields(
        script_lines, "'", {"field_2": 2, "field_4": 4}, min_fields=5
    )
    return fields.drop("line_text")


def tag_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every line with its glyph section."""
    script_lines = load_table(spark, data_dir, "script_lines")
    return lines.tag_sections(script_lines, "script_id", SECTION_MARKERS).drop(
        "line_text"
    )


def config_block_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every script's ``ssh_`` config blocks, each ending at its first closing brace."""
    script_lines = load_table(spark, data_dir, "script_lines")
    blocks = lines.between_markers(script_lines, "script_id", start="^ssh_", end="}")
    return blocks.select("script_id", "line_no", "block_no", "line_text")


def glyph_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source files' glyph entries, write them as CSV and read them back."""
    files = load_table(spark, data_dir, "script_files")
    return store_glyph_entries(files, new_folder_path(spark, "glyph_entries"))


def glyph_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all scripts' glyph entries into a first-match lookup table with conflict counts."""
    entries = parse_entries_from_lines(
        load_table(spark, data_dir, "script_lines"), "script_id"
    )
    return merge_entries(entries, "script_id").withColumnRenamed("n_docs", "n_scripts")
