"""DuckDB reference queries for the jobs in :mod:`statframe.plans.stored_models`."""

from statframe.plans.fuel_model_sql import cleaned_cars_sql, squared_correlation
from statframe.sources.tables import CAR_MEASURES

_TERM = rf"'^\+ (-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?: \* ({'|'.join(CAR_MEASURES)}))?$'"
_WEIGHTS = ", ".join(
    f"sum(weight) FILTER (input = '{x}') AS w_{x}" for x in CAR_MEASURES
)
_PRODUCTS = " + ".join(f"if(w_{x} IS NULL, 0, w_{x} * {x})" for x in CAR_MEASURES)

_MODELS = f"""
    parsed AS (
        SELECT *, trim(coalesce(code, ''), ' ') AS line, regexp_matches(line, {_TERM}) AS is_term,
            NOT (is_term OR line = '' OR starts_with(line, '--')) AS is_offending,
            nullif(regexp_extract(line, {_TERM}, 1), '')::DOUBLE AS weight,
            regexp_extract(line, {_TERM}, 2) AS input
        FROM score_code),
    models AS (
        SELECT model_id, bool_or(is_term) AS has_term,
            has_term AND NOT bool_or(is_offending) AS is_valid,
            coalesce(sum(weight) FILTER (input = ''), 0) AS w_constant, {_WEIGHTS}
        FROM parsed GROUP BY model_id)"""


def _scores_sql(model_ids_expr: str) -> str:
    return f"""
        SELECT car_id, model_id, mpg, w_constant + {_PRODUCTS} AS p_mpg
        FROM (
            SELECT *, unnest((SELECT {model_ids_expr} FROM models WHERE is_valid)) AS model_id
            FROM {cleaned_cars_sql("cars")})
        JOIN models USING (model_id)"""


SCORE_CODE_LISTING = """
    SELECT model_id, count(*) AS n_lines, string_agg(
        translate(coalesce(code, ''), chr(13) || chr(10) || chr(65279), ''), chr(10)
        ORDER BY line_no) AS listing
    FROM score_code GROUP BY model_id"""

STORED_MODEL_COMPARISON = f"""
    WITH {_MODELS},
    scores AS (SELECT * FROM ({_scores_sql("list(model_id)")}) WHERE mpg - p_mpg IS NOT NULL)
    SELECT model_id, is_valid, CASE WHEN is_valid THEN count(mpg) END AS n,
        sqrt(avg((mpg - p_mpg) ** 2)) AS rmse, {squared_correlation("mpg", "p_mpg")} AS r2
    FROM models LEFT JOIN scores USING (model_id) GROUP BY model_id, is_valid"""

STORED_MODEL_SCORING = f"WITH {_MODELS} {_scores_sql('[min(model_id)]')}"
