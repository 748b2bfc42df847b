"""DuckDB reference queries for the jobs in :mod:`statframe.plans.uploads`."""

_RECORD = ";".join(['("(?:[^"]|"")*"|[^;"]*)'] * 5)
_DECIMAL = r"'-?[0-9]+(\.[0-9]+)?'"
_FIELDS = ", ".join(
    f"regexp_extract(line, '^{_RECORD}$', {field_no})" for field_no in range(1, 6)
)

CHECKED_LINES = f"""
    trimmed AS (
        SELECT upload_id, line_no, regexp_replace(line_text, '\\r$', '') AS whole,
            if(line_no = 1, regexp_replace(whole, '^' || chr(65279), ''), whole) AS line
        FROM (SELECT DISTINCT * FROM upload_lines)),
    fielded AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_RECORD}') THEN list_transform(
            [{_FIELDS}], lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)) END AS fields
        FROM trimmed),
    checked AS (
        SELECT *, CASE
            WHEN line_no = 1 OR coalesce(line, '') = '' THEN 'skipped'
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN list_bool_and(list_transform(
                fields[3:], lambda x: x = '' OR regexp_full_match(x, {_DECIMAL}))) THEN 'ok'
            ELSE 'bad_number' END AS status
        FROM fielded)"""

CSV_INGEST = f"""
    WITH {CHECKED_LINES}
    SELECT upload_id, line_no, status, good[1] AS pupil_name, good[2] AS sex,
        good[3]::DOUBLE AS age, good[4]::DOUBLE AS height, good[5]::DOUBLE AS weight
    FROM (
        SELECT *, if(status = 'ok', list_transform(fields, lambda x: nullif(x, '')), NULL) AS good
        FROM checked WHERE status <> 'skipped')"""

CSV_INFER_TYPES = f"""
    WITH {CHECKED_LINES},
    cells AS (
        SELECT upload_id, line_no, unnest([1, 2, 3, 4, 5]) AS field_no, unnest(fields) AS x
        FROM checked WHERE fields IS NOT NULL),
    header AS (SELECT upload_id, field_no, x AS column_name FROM cells WHERE line_no = 1)
    SELECT upload_id, field_no, column_name,
        CASE WHEN bool_and(x = '') THEN 'empty'
            WHEN bool_and(x = '' OR regexp_full_match(x, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(x = '' OR regexp_full_match(x, {_DECIMAL})) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(*) FILTER (x <> '') AS n_values, count(*) FILTER (x = '') AS n_empty
    FROM cells LEFT JOIN header USING (upload_id, field_no) WHERE line_no <> 1 GROUP BY 1, 2, 3"""
