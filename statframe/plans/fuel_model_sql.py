"""Shared DuckDB SQL fragments for the car jobs."""

from statframe.sources.tables import CAR_MEASURES


def finite(column: str) -> str:
    """Return an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def null_if_nan(column: str) -> str:
    """Replace NaN with null without ``isnan``, which DuckDB evaluates from stats that omit NaN."""
    return f"CASE WHEN isfinite({column}) OR isinf({column}) THEN {column} END"


def cleaned_cars_sql(table: str) -> str:
    """Return a subquery over ``table`` with non-finite car measures replaced by null."""
    measures = ", ".join(f"{finite(name)} AS {name}" for name in CAR_MEASURES)
    return f"(SELECT * REPLACE ({measures}) FROM {table})"


def squared_correlation(a: str, b: str) -> str:
    """Return an R-squared aggregate, null if either column is constant. Expects non-null pairs."""
    return f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) ** 2 END"


def fit(table: str, group_by: str = "0") -> str:
    """Build the ``fit`` CTE: the fuel model per ``grp``, fit on complete rows by Cramer's rule."""
    return f"""
    sums AS (
        SELECT {group_by} AS grp, count(*) AS n,
            avg(wt) AS m1, avg(hp) AS m2, avg(am) AS m3, avg(mpg) AS my,
            covar_pop(wt, wt) AS s11, covar_pop(wt, hp) AS s12, covar_pop(wt, am) AS s13,
            covar_pop(hp, hp) AS s22, covar_pop(hp, am) AS s23, covar_pop(am, am) AS s33,
            covar_pop(wt, mpg) AS s1y, covar_pop(hp, mpg) AS s2y, covar_pop(am, mpg) AS s3y,
            covar_pop(mpg, mpg) AS syy, min(mpg) < max(mpg) AS target_varies,
            min(wt) < max(wt) AND min(hp) < max(hp) AND min(am) < max(am) AS predictors_vary
        FROM {table} WHERE isfinite(mpg) AND isfinite(wt) AND isfinite(hp) AND isfinite(am)
        GROUP BY grp),
    cofactors AS (
        SELECT *, s22 * s33 - s23 * s23 AS c11, s13 * s23 - s12 * s33 AS c12,
            s12 * s23 - s13 * s22 AS c13, s11 * s33 - s13 * s13 AS c22,
            s12 * s13 - s11 * s23 AS c23, s11 * s22 - s12 * s12 AS c33,
            s11 * c11 + s12 * c12 + s13 * c13 AS det
        FROM sums),
    fit AS (
        SELECT *, (c11 * s1y + c12 * s2y + c13 * s3y) / det AS b_wt,
            (c12 * s1y + c22 * s2y + c23 * s3y) / det AS b_hp,
            (c13 * s1y + c23 * s2y + c33 * s3y) / det AS b_am,
            my - b_wt * m1 - b_hp * m2 - b_am * m3 AS intercept,
            n * syy AS sst,
            greatest(n * (syy - b_wt * s1y - b_hp * s2y - b_am * s3y), 0) AS sse,
            CASE WHEN n > 4 THEN sqrt(sse / (n - 4)) END AS sigma,
            CASE WHEN target_varies THEN 1 - sse / sst END AS fit_r2
        FROM cofactors)"""


def leverage(wt: str, hp: str, am: str) -> str:
    """Return SQL for leverage at the given predictors: fitted mean variance over sigma squared."""
    d1 = f"({wt} - m1)"
    d2 = f"({hp} - m2)"
    d3 = f"({am} - m3)"
    return f"""(1 + (c11 * {d1} * {d1} + c22 * {d2} * {d2} + c33 * {d3} * {d3}
        + 2 * (c12 * {d1} * {d2} + c13 * {d1} * {d3} + c23 * {d2} * {d3})) / det) / n"""


PREDICTED = "intercept + b_wt * wt + b_hp * hp + b_am * am"


def scored(table: str) -> str:
    """Build the ``scored`` CTE: ``table`` joined to ``fit``, plus ``act``, ``prd`` and ``rsd``."""
    return f"""
    scored AS (
        SELECT *, mpg AS act, {PREDICTED} AS prd, act - prd AS rsd
        FROM (SELECT *, 0 AS grp FROM {cleaned_cars_sql(table)}) JOIN fit USING (grp))"""


SPLIT = """
    split AS (
        SELECT *, row_number() OVER (ORDER BY md5('42:' || car_id))
            <= 7 * count(*) OVER () // 10 AS is_train
        FROM cars),
    train AS (SELECT * FROM split WHERE is_train),
    test AS (SELECT * FROM split WHERE NOT is_train)"""

DISTINCT_TESTS = "(SELECT DISTINCT * FROM car_feed)"
SCORED_CARS = f"{fit('cars')}, {scored('cars')}"
SCORED_FEED = f"{fit('cars')}, {scored(DISTINCT_TESTS)}"
SCORED_HOLDOUT = f"{SPLIT}, {fit('train')}, {scored('test')}"
