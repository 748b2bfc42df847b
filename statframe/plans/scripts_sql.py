"""DuckDB reference queries for the jobs in :mod:`statframe.plans.scripts`."""


def _numbered_lines_sql(body_expr: str) -> str:
    return f"""(
        SELECT file_id, file_path, generate_subscripts(pieces, 1) AS line_no,
            unnest(pieces) AS line_text
        FROM (SELECT *, string_split({body_expr}, chr(10)) AS pieces FROM script_files))"""


def _tagged_lines_sql(lines_table: str, doc_id_col: str) -> str:
    return f"""
    SELECT *, last_value(mark IGNORE NULLS) OVER upto AS tag,
        max(line_no) FILTER (mark IS NOT NULL) OVER upto AS marker_line
    FROM (
        SELECT *, CASE WHEN contains(line_text, 'fractions') THEN 'F'
            WHEN contains(line_text, 'subscript') THEN 'B'
            WHEN contains(line_text, 'superscript') THEN 'P' END AS mark
        FROM {lines_table})
    WINDOW upto AS (PARTITION BY {doc_id_col} ORDER BY line_no)"""


def _glyph_entries_sql(lines_table: str, doc_id_col: str) -> str:
    return f"""
    SELECT {doc_id_col}, line_no, fields[2] AS ascii_text, fields[4] AS utf8_text, tag AS glyph_type
    FROM (SELECT *, string_split(line_text, '''') AS fields FROM ({_tagged_lines_sql(lines_table, doc_id_col)}))
    WHERE len(fields) >= 5"""


SCRIPT_ENTRIES = _glyph_entries_sql("script_lines", "script_id")

NUMBER_LINES = f"SELECT * EXCLUDE file_path FROM {_numbered_lines_sql('body')}"

SCRIPT_SEARCH = f"""
    SELECT * FROM {_numbered_lines_sql("body")} WHERE regexp_matches(line_text, 'dbDISPLAY|displayHTML')"""

_FILE_TEXT = r"regexp_replace(nullif(regexp_replace(body, '^' || chr(65279), ''), ''), '\n$', '')"

TEXT_FILE_LINES = f"SELECT * EXCLUDE file_path FROM {_numbered_lines_sql(_FILE_TEXT)}"

REASSEMBLE_SCRIPTS = """
    SELECT script_id, count(line_text) AS n_lines, count(*) - count(line_text) AS n_null,
        string_agg(line_text, chr(10) ORDER BY line_no) AS body
    FROM script_lines GROUP BY script_id"""

SPLIT_FIELDS = """
    SELECT script_id, line_no, len(fields)::INT AS n_fields, fields[2] AS field_2,
        fields[4] AS field_4
    FROM (SELECT *, string_split(line_text, '''') AS fields FROM script_lines)
    WHERE len(fields) >= 5"""

TAG_SECTIONS = f"""
    SELECT script_id, line_no, tag, marker_line FROM ({_tagged_lines_sql("script_lines", "script_id")})"""

CONFIG_BLOCK_EXTRACT = """
    WITH stretches AS (
        SELECT *, count(*) FILTER (contains(line_text, '}')) OVER (
            PARTITION BY script_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch
        FROM script_lines),
    inside AS (
        SELECT * FROM stretches QUALIFY bool_or(starts_with(line_text, 'ssh_')) OVER (
            PARTITION BY script_id, stretch ORDER BY line_no))
    SELECT script_id, line_no,
        dense_rank() OVER (PARTITION BY script_id ORDER BY stretch) AS block_no, line_text
    FROM inside"""

GLYPH_TABLE_EXTRACT = _glyph_entries_sql(_numbered_lines_sql("body"), "file_id")

GLYPH_CONFLICTS = f"""
    SELECT glyph_type, ascii_text, winner AS utf8_text, count(*) AS n_entries,
        count(DISTINCT script_id) AS n_scripts, count(DISTINCT glyph) AS n_glyphs,
        count(*) FILTER (glyph <> winner) AS n_differing
    FROM (
        SELECT * RENAME (utf8_text AS glyph), first_value(utf8_text) OVER (
            PARTITION BY glyph_type, ascii_text ORDER BY script_id, line_no) AS winner
        FROM ({SCRIPT_ENTRIES}) WHERE glyph_type IS NOT NULL)
    GROUP BY 1, 2, 3"""
