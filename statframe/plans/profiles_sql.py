"""DuckDB reference queries for the jobs in :mod:`statframe.plans.profiles`."""

from collections.abc import Sequence

from statframe.plans.fuel_model_sql import DISTINCT_TESTS, SPLIT, finite, null_if_nan
from statframe.sources.tables import CAR_MEASURES, PUPIL_MEASURES, SCHEMAS


def _unpivot_sql(table: str, columns: Sequence[str], keys: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {keys} '{name}' AS variable, {finite(name)} AS x FROM {table}"
        for name in columns
    )


def _summary(table: str, columns: Sequence[str], keys: str = "") -> str:
    quartiles = ", ".join(
        f"(xs[(n * {quartile} + 3) // 4] + xs[n * {quartile} // 4 + 1]) / 2 AS {name}"
        for quartile, name in enumerate(("p25", "median", "p75"), start=1)
    )
    return f"""
    SELECT {keys} variable, n, n_missing, mean, stddev, xs[1] AS min_value, {quartiles},
        xs[-1] AS max_value
    FROM (
        SELECT {keys} variable, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean,
            stddev_samp(x) AS stddev, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs
        FROM ({_unpivot_sql(table, columns, keys)}) GROUP BY ALL)"""


def _binned_sql(values_sql: str, bins: int | None = None) -> str:
    return f"""
    SELECT *, CASE WHEN low = high THEN 1 ELSE {bins or "ceil(log2(m))::INT + 1"} END AS k,
        CASE WHEN low = high THEN 0 ELSE least(floor((x - low) * k / (high - low)), k - 1) END::INT
            AS bin_no,
        low + bin_no * (high - low) / k AS lo, low + (bin_no + 1) * (high - low) / k AS hi
    FROM (
        SELECT *, min(x) OVER w AS low, max(x) OVER w AS high, count(*) OVER w AS m
        FROM ({values_sql}) WHERE x IS NOT NULL WINDOW w AS (PARTITION BY variable))"""


def _histogram_sql(table: str, columns: Sequence[str], keys: str = "") -> str:
    return f"""
    SELECT {keys} variable, b::INT AS bin_no, low + b * (high - low) / k AS lo,
        low + (b + 1) * (high - low) / k AS hi, coalesce(counts[b], 0)::BIGINT AS n,
        100 * n / size AS pct
    FROM (
        SELECT *, unnest(range(k)) AS b
        FROM (
            SELECT {keys} variable, low, high, k, histogram(bin_no) AS counts, count(*) AS size
            FROM ({_binned_sql(_unpivot_sql(table, columns, keys))}) GROUP BY ALL))"""


def heatmap_grid_sql(
    table: str, x: str, y: str, key: str | None = None, bins: int | None = None
) -> str:
    """Build a query for the non-empty heatmap cells of ``table``, optionally grouped by ``key``."""
    key_sql, qualified_key_sql = (f"{key},", f"a.{key},") if key else ("", "")
    return f"""
    WITH usable AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM {table}
        WHERE isfinite({x}) AND isfinite({y})),
    binned AS ({_binned_sql(_unpivot_sql("usable", [x, y], f"{key_sql} row_no,"), bins)})
    SELECT {qualified_key_sql} a.bin_no AS {x}_bin, b.bin_no AS {y}_bin, a.lo AS {x}_lo, a.hi AS {x}_hi,
        b.lo AS {y}_lo, b.hi AS {y}_hi, count(*) AS n
    FROM binned a JOIN binned b USING (row_no)
    WHERE a.variable = '{x}' AND b.variable = '{y}' GROUP BY ALL"""


def _sample_comparison_sql(table: str, sample_a: str, sample_b: str) -> str:
    filter_a = f"FILTER (is_{sample_a})"
    filter_b = f"FILTER (NOT is_{sample_a})"
    return f"""
    SELECT variable, count(x) {filter_a} AS n_{sample_a}, count(x) {filter_b} AS n_{sample_b},
        avg(x) {filter_a} AS mean_{sample_a}, avg(x) {filter_b} AS mean_{sample_b}, max(abs(gap)) AS max_gap
    FROM (
        SELECT *, count(x) {filter_a} OVER upto / nullif(count(x) {filter_a} OVER whole, 0)
            - count(x) {filter_b} OVER upto / nullif(count(x) {filter_b} OVER whole, 0) AS gap
        FROM ({_unpivot_sql(table, CAR_MEASURES, f"is_{sample_a},")})
        WINDOW whole AS (PARTITION BY variable), upto AS (PARTITION BY variable ORDER BY x))
    GROUP BY variable"""


def _get_schema_columns(table: str) -> list[list[str]]:
    return [column.split() for column in SCHEMAS[table].split(", ")]


def _nan_as_null(column: str) -> str:
    return null_if_nan(column) if column.endswith(CAR_MEASURES) else column


PUPIL_PROFILE_REPORT = f"""
    SELECT variable, replace(statistic, '_value', '') AS statistic, stat_value
    FROM (
        SELECT variable, COLUMNS(* EXCLUDE variable)::DOUBLE
        FROM ({_summary("pupils", PUPIL_MEASURES)}))
    UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (COLUMNS(* EXCLUDE variable)))
    UNION ALL
    SELECT variable, 'bin_' || bin_no, n FROM ({_histogram_sql("pupils", ["height"])})"""

CAR_DESCRIBE = _summary("cars", CAR_MEASURES)

CAR_DESCRIBE_BY_MAKE = _summary("cars", ["mpg", "wt", "hp"], "make,")

HEIGHT_HISTOGRAM_BY_SEX = f"""
    SELECT * EXCLUDE variable FROM ({_histogram_sql("pupils", ["height"], "sex,")})"""

CAR_HISTOGRAMS = _histogram_sql("cars", CAR_MEASURES)

PUPIL_SCATTER_GRID = heatmap_grid_sql("pupils", "height", "weight", "sex")

CAR_SNAPSHOT_HEATMAP = f"""
    SELECT *, (SELECT count(*) FROM cars) AS snapshot_rows FROM ({heatmap_grid_sql("cars", "mpg", "cyl")})"""

CAR_CORRELATION_MATRIX = f"""
    WITH complete AS (
        SELECT * FROM cars WHERE {" AND ".join(f"isfinite({name})" for name in CAR_MEASURES)}),
    long AS ({_unpivot_sql("complete", CAR_MEASURES, "car_id,")})
    SELECT a.variable AS col_x, b.variable AS col_y, count(*) AS n,
        CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r,
        r * r AS r2
    FROM long a JOIN long b USING (car_id) GROUP BY 1, 2"""

SPLIT_BALANCE = f"WITH {SPLIT} {_sample_comparison_sql('split', 'train', 'test')}"

FEED_DRIFT = f"""
    WITH stacked AS (
        SELECT *, true AS is_stored FROM cars
        UNION ALL BY NAME SELECT *, false AS is_stored FROM {DISTINCT_TESTS})
    {_sample_comparison_sql("stacked", "stored", "feed")}"""

_MISSING_NAMES = ", ".join(
    f"if({finite(name)} IS NULL, '{name}', NULL)" for name in CAR_MEASURES
)

MISSING_VALUE_PATTERNS = f"""
    SELECT coalesce(array_to_string(names, ','), '') AS missing_columns,
        len(names)::INT AS n_missing, count(*) AS n_cars,
        100 * count(*) / sum(count(*)) OVER () AS pct,
        NOT list_has_any(names, ['mpg', 'wt', 'hp', 'am']) AS fits_model
    FROM (SELECT list_filter([{_MISSING_NAMES}], lambda x: x IS NOT NULL) AS names FROM cars)
    GROUP BY names"""

TABLE_CONTENTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {column_no} AS column_no, '{name}' AS column_name,
        '{data_type}' AS data_type, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        {f"max(strlen({name}))" if data_type == "string" else "NULL"}::INT AS max_bytes
    FROM {table}"""
    for table in ("cars", "pupils", "captions")
    for column_no, (name, data_type) in enumerate(_get_schema_columns(table), start=1)
)

COPY_RECONCILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (paired AND was IS NOT DISTINCT FROM now) AS n_equal,
        count(*) FILTER (was <> now) AS n_changed,
        count(*) FILTER (paired AND was IS NULL AND now IS NOT NULL) AS n_filled,
        count(*) FILTER (was IS NOT NULL AND now IS NULL) AS n_emptied,
        count(*) FILTER (NOT paired) AS n_unpaired
    FROM (
        SELECT c.car_id IS NOT NULL AS paired, {_nan_as_null(f"c.{name}")} AS was,
            {_nan_as_null(f"t.{name}")} AS now
        FROM {DISTINCT_TESTS} t LEFT JOIN cars c ON c.car_id = t.car_id)"""
    for name in ("make", "model_name", *CAR_MEASURES)
)

CAR_BUBBLE_POINTS = """
    SELECT *, sqrt(9 + 135 * coalesce((mean_mpg - min(mean_mpg) OVER ())
        / nullif(max(mean_mpg) OVER () - min(mean_mpg) OVER (), 0), 1)) AS radius
    FROM (
        SELECT hp, cyl, count(*) AS n, avg(mpg) AS mean_mpg, min(model_name) AS label
        FROM cars WHERE isfinite(hp) AND isfinite(cyl) AND isfinite(mpg) GROUP BY hp, cyl)"""
