"""DuckDB SQL equivalents of the jobs in :mod:`statframe.plans.fractions`."""

from statframe.plans.captions_sql import text_measure_columns
from statframe.plans.scripts_sql import GLYPH_TABLE_EXTRACT

_FIRST_GLYPHS = "(SELECT DISTINCT ON (ascii_text) * FROM glyphs ORDER BY glyph_no)"


def _reduced_fractions_sql(bounds: str) -> str:
    return f"""(
        SELECT *, n / d AS r FROM (
            SELECT *, unnest(range(1, d)) AS n
            FROM (SELECT *, unnest(generate_series(min_d, max_d)) AS d FROM {bounds}))
        WHERE gcd(n, d) = 1)"""


def _pair_characters_sql(pairs: str) -> str:
    """Return a subquery exploding each ``n/d`` into characters and their required glyph types."""
    return f"""(
        SELECT *, plain[place] AS ascii_text,
            CASE WHEN place < instr(plain, '/') THEN 'P' WHEN place > instr(plain, '/') THEN 'B' END
                AS glyph_type
        FROM (
            SELECT *, unnest(range(1, length(plain) + 1)) AS place
            FROM (SELECT *, n || '/' || d AS plain FROM {pairs})))"""


def _labelled_pairs_sql(pairs: str) -> str:
    return f"""(
        WITH pairs AS (SELECT * FROM {pairs}),
        typed AS (SELECT DISTINCT ON (glyph_type, ascii_text) * FROM glyphs ORDER BY glyph_no),
        spelled AS (
            SELECT n, d, CASE WHEN count(utf8_text) = count(*) - 1
                THEN string_agg(coalesce(utf8_text, '⁄'), '' ORDER BY place) END AS constructed
            FROM {_pair_characters_sql("(SELECT DISTINCT n, d FROM pairs)")}
            LEFT JOIN typed USING (glyph_type, ascii_text) GROUP BY n, d)
        SELECT pairs.*, if(glyph_no IS NULL, constructed, utf8_text) AS f
        FROM pairs LEFT JOIN spelled USING (n, d)
        LEFT JOIN {_FIRST_GLYPHS} ON ascii_text = n || '/' || d)"""


def _radius_sql(size: str) -> str:
    min_size = f"min({size}) OVER ()"
    max_size = f"max({size}) OVER ()"
    return f"sqrt(9 + 135 * coalesce(({size} - {min_size}) / nullif({max_size} - {min_size}, 0), 1))"


_TWELFTHS = _labelled_pairs_sql(
    _reduced_fractions_sql("(SELECT 2 AS min_d, 12 AS max_d)")
)

_BOUNDS_PER_FILE = (
    "(SELECT file_id, 2 AS min_d, 12 AS max_d FROM script_files WHERE body IS NOT NULL)"
)

_GLYPHS_PER_FILE = f"""
    entries AS ({GLYPH_TABLE_EXTRACT}),
    whole AS (
        SELECT DISTINCT ON (file_id, ascii_text) file_id, ascii_text AS plain, utf8_text AS single
        FROM entries ORDER BY line_no),
    typed AS (SELECT DISTINCT ON (file_id, glyph_type, ascii_text) * FROM entries ORDER BY line_no),
    parts AS (
        SELECT *, single IS NULL AND utf8_text IS NULL AND glyph_type IS NOT NULL AS is_lacking
        FROM {_pair_characters_sql(_reduced_fractions_sql(_BOUNDS_PER_FILE))} LEFT JOIN whole USING (file_id, plain)
        LEFT JOIN typed USING (file_id, glyph_type, ascii_text))"""

FRACTION_STUDY_RUN = f"""
    WITH {_GLYPHS_PER_FILE}
    SELECT file_id, n, d, r,
        coalesce(single, string_agg(coalesce(utf8_text, '⁄'), '' ORDER BY place)) AS f,
        {text_measure_columns("f")}
    FROM parts WHERE file_id NOT IN (SELECT file_id FROM parts WHERE is_lacking)
    GROUP BY file_id, n, d, r, single"""

GLYPH_MAP_GAPS = f"""
    WITH {_GLYPHS_PER_FILE}
    SELECT file_id, count(*)::INT AS n_lacking, string_agg(slot, ',' ORDER BY slot) AS lacking
    FROM (SELECT DISTINCT file_id, glyph_type || ascii_text AS slot FROM parts WHERE is_lacking)
    GROUP BY file_id"""

FRACTION_TABLE_REPORT = (
    f"SELECT r, f, n, d, {text_measure_columns('f')} FROM {_TWELFTHS}"
)

FRACTION_BUBBLE_CHART = (
    f"SELECT d, n, r, f, {_radius_sql('r')} AS radius FROM {_TWELFTHS}"
)

EXPAND_DENOMINATORS = """
    SELECT request_id, unnest(generate_series(min_d, max_d)) AS d FROM fraction_requests"""

REQUESTED_FRACTION_TABLES = f"""
    SELECT request_id, n, d, r, f FROM {_labelled_pairs_sql(_reduced_fractions_sql("fraction_requests"))}"""

PAIR_REDUCE = """
    SELECT pair_id, gcd(a, b)::BIGINT AS divisor, divisor = 1 AS is_coprime,
        CASE WHEN b <> 0 THEN sign(b) * (a // divisor) END AS reduced_n,
        CASE WHEN b <> 0 THEN abs(b) // divisor END AS reduced_d
    FROM (
        SELECT pair_id, nullif(n, -9223372036854775808) AS a, nullif(d, -9223372036854775808) AS b
        FROM fraction_pairs)"""

PAIR_LABELS = f"SELECT * FROM {_labelled_pairs_sql('fraction_pairs')}"

GLYPH_LOOKUP_FIRST = f"""
    SELECT pair_id, n || '/' || d AS lookup_key, glyph_no,
        if(glyph_no IS NULL, lookup_key, utf8_text) AS shown
    FROM fraction_pairs LEFT JOIN {_FIRST_GLYPHS} ON ascii_text = n || '/' || d"""

_BUBBLES = """(
    SELECT n // gcd(n, d) AS n, d // gcd(p.n, d) AS d, count(*) AS n_pairs
    FROM fraction_pairs p WHERE 0 < p.n AND p.n < p.d GROUP BY 1, 2)"""

PAIR_BUBBLE_TABLE = f"""
    SELECT n, d, n / d AS r, f, n_pairs, {_radius_sql("n_pairs")} AS radius
    FROM {_labelled_pairs_sql(_BUBBLES)}"""

_MIXED_HEIGHTS = """(
    SELECT pupil_id, base + top // bottom AS whole, top % bottom AS n, bottom AS d
    FROM (
        SELECT *, unnest(generate_series(0, bottom)) AS top FROM (
            SELECT pupil_id, floor(height)::BIGINT AS base, height - floor(height) AS rest,
                unnest(generate_series(1, 12)) AS bottom
            FROM pupils WHERE isfinite(height) AND height >= 0 AND height < 2 ** 53))
    WHERE gcd(top, bottom) = 1
    QUALIFY row_number() OVER (
        PARTITION BY pupil_id ORDER BY abs(rest - top / bottom), top / bottom) = 1)"""

HEIGHT_NEAREST_FRACTION = f"""
    SELECT pupil_id, whole, n, d, whole || if(n = 0, '', f) AS label
    FROM (SELECT DISTINCT pupil_id FROM pupils)
    LEFT JOIN {_labelled_pairs_sql(_MIXED_HEIGHTS)} USING (pupil_id)"""
