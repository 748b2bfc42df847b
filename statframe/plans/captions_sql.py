"""DuckDB SQL equivalents of the jobs in :mod:`statframe.plans.captions`."""

_CHARACTERS = """(
    SELECT caption_id, generate_subscripts(letters, 1) AS place, unnest(letters) AS letter
    FROM (SELECT caption_id, string_split(nullif(caption, ''), '') AS letters FROM captions))"""


def text_measure_columns(text: str) -> str:
    """Return SQL for byte length (``bl``), length (``ul``) and fraction slash position (``xs``)."""
    return f"strlen({text})::INT AS bl, length({text})::INT AS ul, instr({text}, '⁄')::INT AS xs"


CAPTION_MEASURES = f"SELECT caption_id, {text_measure_columns('caption')} FROM captions"

CAPTION_SUPERSCRIPT = f"""
    WITH raised AS (
        SELECT DISTINCT ON (ascii_text) ascii_text AS letter, utf8_text
        FROM glyphs WHERE glyph_type = 'P' ORDER BY glyph_no),
    rewritten AS (
        SELECT caption_id, string_agg(coalesce(utf8_text, letter), '' ORDER BY place) AS joined,
            count(*) - count(utf8_text) AS unmapped
        FROM {_CHARACTERS} LEFT JOIN raised USING (letter) GROUP BY caption_id)
    SELECT caption_id, coalesce(joined, caption) AS lenient_text,
        CASE WHEN coalesce(unmapped, 0) = 0 THEN lenient_text END AS strict_text,
        coalesce(unmapped, length(caption))::INT AS n_unmapped
    FROM captions LEFT JOIN rewritten USING (caption_id)"""

CAPTION_CHARACTER_CENSUS = f"""
    SELECT unicode(letter) AS code_point, letter AS glyph, strlen(letter)::INT AS utf8_bytes,
        count(*) AS n_occurrences, count(DISTINCT caption_id) AS n_captions
    FROM {_CHARACTERS} WHERE unicode(letter) > 127 GROUP BY letter"""

CAPTION_GLYPH_FALLBACK = """
    SELECT caption_id,
        replace(replace(replace(caption, '⅐', '¹⁄₇'), '⅑', '¹⁄₉'), '⅒', '¹⁄₁₀') AS safe_caption,
        len(regexp_extract_all(caption, '[⅐⅑⅒]'))::INT AS n_replaced,
        strlen(caption)::INT AS bl_before, strlen(safe_caption)::INT AS bl_after
    FROM captions WHERE n_replaced > 0"""

_GLYPH_VALUES = (
    "1/4 1/2 3/4 1/7 1/9 1/10 1/3 2/3 1/5 2/5 3/5 4/5 1/6 5/6 1/8 3/8 5/8 7/8 0/3"
)
# DuckDB has no regex lookarounds, so invalid fraction prefixes are matched too, then filtered out.
_DECIMAL = "[0-9]+(?:[.,][0-9]+)*"
_SCRIPTED = "[⁰¹²³⁴-⁹]+[/⁄∕]₋?[₀-₉]+"
_TYPESET = f"⁻{_SCRIPTED}|[-−+]?(?:[0-9]+ ?)?(?:[¼-¾⅐-⅞↉]|{_SCRIPTED})"
_TOKEN = (
    f"(?:{_TYPESET}|[-−+]?(?:[0-9]+ )?{_DECIMAL}(?:[/⁄∕]-?{_DECIMAL})+"
    rf"|[.]?{_DECIMAL}(?:[/⁄∕]-?{_DECIMAL})*)[-−+]?|[\pL\pN][-−+]"
)

CAPTION_FRACTIONS = f"""
    WITH candidates AS (
        SELECT caption_id,
            list_transform(
                regexp_extract_all(caption, '{_TOKEN}'), lambda x: rtrim(x, '-−+')) AS tokens,
            list_filter(tokens, lambda x: regexp_full_match(
                x, '{_TYPESET}|[-−+]?(?:[0-9]+ )?[0-9]+[/⁄∕]-?[0-9]+')) AS spellings
        FROM captions),
    written AS (
        SELECT caption_id, generate_subscripts(spellings, 1)::INT AS fraction_no,
            unnest(spellings) AS spelling
        FROM candidates),
    in_ascii AS (
        SELECT *, if(spelling[1] IN ('-', '−'), '-', '') AS minus,
            regexp_extract(spelling, '[^-−+ 0-9]+$|[0-9]+[/⁄∕]-?[0-9]+$') AS bare,
            minus || coalesce(
                split('{_GLYPH_VALUES}', ' ')[instr('¼½¾⅐⅑⅒⅓⅔⅕⅖⅗⅘⅙⅚⅛⅜⅝⅞↉', bare)],
                translate(bare, '⁰¹²³⁴⁵⁶⁷⁸⁹₀₁₂₃₄₅₆₇₈₉⁻₋⁄∕', '01234567890123456789--//')) AS digits
        FROM written)
    SELECT caption_id, fraction_no, spelling,
        CASE WHEN length(bare) = 1 THEN 'glyph' WHEN unicode(bare) < 128 THEN 'plain'
            ELSE 'constructed' END AS form,
        if(len(split(digits, '-')) = 2, -1, 1) AS sign,
        try_cast(minus || nullif(trim(left(spelling, -length(bare)), '-−+ '), '') AS BIGINT)
            AS whole,
        try_cast(split_part(digits, '/', 1) AS BIGINT) AS n,
        try_cast(split_part(digits, '/', 2) AS BIGINT) AS d
    FROM in_ascii"""

CSV_ROUND_TRIP = "SELECT * FROM captions"
