"""Glyph lookup tables and text transliteration.

A glyph table follows ``GLYPH_SCHEMA``. It maps an ``ascii_text`` (one character, or a fraction
like ``1/2``) to a ``utf8_text``. For duplicate keys, the lowest ``glyph_no`` takes precedence.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    count,
    count_if,
    format_string,
    grouping,
    left,
    lit,
    min_by,
    posexplode,
    raise_error,
    regexp_replace,
    replace,
    struct,
    when,
)

from statframe.functions.names import col
from statframe.functions.text import (
    FRACTION_SLASH,
    byte_length,
    char_length,
    characters,
    map_characters_strict,
    map_characters,
    remove_characters,
)
from statframe.operators.lines import extract_pairs, extract_pairs_from_texts
from statframe.operators.relational import first_per_key
from statframe.sources.local import from_local
from statframe.sources.tables import SCHEMAS

GLYPH_SCHEMA = SCHEMAS["glyphs"]
SUPERSCRIPT = "P"
SUBSCRIPT = "B"
WHOLE_FRACTION = "F"

# Section headers in a glyph map, mapped to the glyph type of the entries that follow.
SECTION_MARKERS = {
    "superscript": SUPERSCRIPT,
    "subscript": SUBSCRIPT,
    "fractions": WHOLE_FRACTION,
}
ENTRY_COLUMNS = {"key": "ascii_text", "value": "utf8_text", "tag": "glyph_type"}

# Unicode superscript and subscript digits and minus signs, and precomposed fractions.
SUPERSCRIPT_MINUS, SUBSCRIPT_MINUS = "⁻", "₋"
DIGITS = "0123456789"
SUPERSCRIPT_DIGITS = "⁰¹²³⁴⁵⁶⁷⁸⁹"
SUBSCRIPT_DIGITS = "₀₁₂₃₄₅₆₇₈₉"
FRACTION_GLYPHS = "¼½¾⅐⅑⅒⅓⅔⅕⅖⅗⅘⅙⅚⅛⅜⅝⅞"

# Fraction glyphs added in later Unicode versions and missing from many fonts used for images.
UNDRAWABLE_GLYPHS = "⅐⅑⅒"


def to_ascii_form(glyph: str) -> str:
    """Convert a superscript or subscript digit or sign, or a fraction glyph, to ASCII."""
    decomposed = unicodedata.normalize("NFKD", glyph)
    return decomposed.replace(FRACTION_SLASH, "/").replace("\N{MINUS SIGN}", "-")


def standard_glyphs(spark: SparkSession) -> DataFrame:
    """Build a glyph table of the standard Unicode digits, minus signs and fractions."""
    entries = [
        (to_ascii_form(glyph), glyph, glyph_type)
        for glyph_type, glyphs in (
            (SUPERSCRIPT, SUPERSCRIPT_DIGITS + SUPERSCRIPT_MINUS),
            (SUBSCRIPT, SUBSCRIPT_DIGITS + SUBSCRIPT_MINUS),
            (WHOLE_FRACTION, FRACTION_GLYPHS),
        )
        for glyph in glyphs
    ]
    rows = [(glyph_no, *entry) for glyph_no, entry in enumerate(entries, start=1)]
    return from_local(spark, rows, GLYPH_SCHEMA)


def parse_entries_from_lines(lines: DataFrame, doc_col: str) -> DataFrame:
    """Parse glyph map lines into ``(doc_col, line_no, ascii_text, utf8_text, glyph_type)``."""
    return extract_pairs(lines, doc_col, SECTION_MARKERS).withColumnsRenamed(
        ENTRY_COLUMNS
    )


def parse_entries_from_texts(
    files: DataFrame, doc_col: str, body_col: str
) -> DataFrame:
    """Like :func:`parse_entries_from_lines`, for input with one complete glyph map per row."""
    pairs_df = extract_pairs_from_texts(files, doc_col, body_col, SECTION_MARKERS)
    return pairs_df.withColumnsRenamed(ENTRY_COLUMNS)


def merge_entries(entries: DataFrame, doc_col: str) -> DataFrame:
    """Merge typed entries from all documents into one first-match lookup and count conflicts.

    Returns one row per ``glyph_type`` and ``ascii_text``, with the earliest entry's ``utf8_text``,
    ``n_entries``, ``n_docs``, ``n_glyphs``, and ``n_differing`` (entries with a different glyph).
    """
    key_cols = ["glyph_type", "ascii_text"]
    typed_df = entries.where(F.col("glyph_type").isNotNull())
    counts_df = typed_df.groupingSets(
        [[*key_cols, "utf8_text"], [*key_cols, col(doc_col)]],
        *key_cols,
        "utf8_text",
        col(doc_col),
    ).agg(
        count("*").alias("n"),
        F.min(struct(col(doc_col), "line_no")).alias("earliest"),
        (grouping("utf8_text") == 0).alias("per_glyph"),
    )
    per_glyph = F.col("per_glyph")
    first_glyph = min_by(struct("utf8_text", "n"), when(per_glyph, F.col("earliest")))
    n_entries = F.sum(when(per_glyph, F.col("n")))
    return counts_df.groupBy(*key_cols).agg(
        first_glyph["utf8_text"].alias("utf8_text"),
        n_entries.alias("n_entries"),
        count_if(~per_glyph).alias("n_docs"),
        count_if(per_glyph).alias("n_glyphs"),
        (n_entries - first_glyph["n"]).alias("n_differing"),
    )


def character_maps(glyphs: DataFrame, *glyph_types: str) -> list[dict[str, str]]:
    """Collect a character-to-glyph map per type, omitting characters whose first glyph is null.

    Each map has at most one entry per Unicode code point, regardless of the glyph table's size.
    """
    is_requested_char = F.col("glyph_type").isin(*glyph_types) & (
        char_length("ascii_text") == 1
    )
    deduplicated_df = first_per_key(
        glyphs.where(is_requested_char), ["glyph_type", "ascii_text"], ["glyph_no"]
    )
    maps = {glyph_type: {} for glyph_type in glyph_types}
    for entry in deduplicated_df.where(F.col("utf8_text").isNotNull()).collect():
        maps[entry.glyph_type][entry.ascii_text] = entry.utf8_text
    return [maps[glyph_type] for glyph_type in glyph_types]


def transliterate(
    text: Column | str,
    mapping: Mapping[str, str],
    on_missing: Literal["error", "keep", "null"] = "error",
) -> Column:
    """Replace each code point in ``text`` using ``mapping``.

    ``on_missing`` controls unmapped code points: ``error`` fails the job and reports the code
    point, ``keep`` leaves it unchanged, and ``null`` makes the whole result null.
    """
    if on_missing == "keep":
        return map_characters(text, mapping)
    if on_missing == "null":
        return map_characters_strict(text, mapping)
    if on_missing != "error":
        raise ValueError(f"unknown policy {on_missing!r}")
    unmapped = left(remove_characters(text, mapping), lit(1))
    message = format_string("no glyph for '%s' (U+%04X)", unmapped, F.ascii(unmapped))
    return when(unmapped != "", raise_error(message)).otherwise(
        map_characters(text, mapping)
    )


def to_constructed_form(glyph: str) -> str:
    """Convert a precomposed fraction to superscript digits, fraction slash and subscript digits."""
    numerator, denominator = to_ascii_form(glyph).split("/")
    superscript = numerator.translate(str.maketrans(DIGITS, SUPERSCRIPT_DIGITS))
    subscript = denominator.translate(str.maketrans(DIGITS, SUBSCRIPT_DIGITS))
    return superscript + FRACTION_SLASH + subscript


def decompose_fraction_glyphs(
    df: DataFrame, text_col: str, glyphs: str = UNDRAWABLE_GLYPHS
) -> DataFrame:
    """Add ``safe_text``, with the given fraction glyphs in constructed form, and ``n_replaced``."""
    safe_text = stripped_text = col(text_col)
    for glyph in glyphs:
        safe_text = replace(safe_text, lit(glyph), lit(to_constructed_form(glyph)))
        stripped_text = replace(stripped_text, lit(glyph), lit(""))
    return df.withColumns(
        {
            "safe_text": safe_text,
            "n_replaced": char_length(text_col) - char_length(stripped_text),
        }
    )


def profile_non_ascii_characters(df: DataFrame, text_col: str) -> DataFrame:
    """Count non-ASCII characters as ``(code_point, glyph, utf8_bytes, n_occurrences, n_rows)``."""
    non_ascii_df = df.select(
        characters(regexp_replace(col(text_col), r"\p{ASCII}+", "")).alias("all")
    )
    # Append each row's distinct characters to its full array to compute both counts in one pass.
    explode_expr = posexplode(concat("all", array_distinct("all"))).alias(
        "place", "glyph"
    )
    exploded_df = non_ascii_df.withColumn("size", array_size("all")).select(
        "size", explode_expr
    )
    is_occurrence = F.col("place") < F.col("size")
    counts_df = exploded_df.groupBy("glyph").agg(
        count_if(is_occurrence).alias("n_occurrences"),
        count_if(~is_occurrence).alias("n_rows"),
    )
    return counts_df.select(
        F.ascii("glyph").alias("code_point"),
        "glyph",
        byte_length("glyph").alias("utf8_bytes"),
        "n_occurrences",
        "n_rows",
    )
