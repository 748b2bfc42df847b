"""DuckDB SQL equivalents of the jobs in :mod:`statframe.plans.car_models`."""

from statframe.plans.fuel_model_sql import (
    PREDICTED,
    SCORED_CARS,
    cleaned_cars_sql,
    fit,
    leverage,
    squared_correlation,
)
from statframe.plans.profiles_sql import heatmap_grid_sql

CAR_MODELS_BY_MAKE = f"""
    WITH {fit("cars", "make")},
    checked AS (
        SELECT *, fit_r2 AS r2, CASE WHEN n < 5 THEN 'too_few'
            WHEN NOT predictors_vary OR det / (s11 * s22 * s33) < 1e-9 THEN 'collinear'
            ELSE 'ok' END AS status
        FROM fit)
    SELECT grp AS make, n, status,
        if(status = 'ok', COLUMNS('^intercept$'), NULL),
        if(status = 'ok', COLUMNS('^(b_.*|sigma|r2)$'), NULL)
    FROM checked"""

CAR_RESIDUAL_SUMMARY = f"""
    WITH {SCORED_CARS}
    SELECT count(rsd) AS n, min(rsd) AS min_value, quantile_cont(rsd, 0.25) AS p25,
        quantile_cont(rsd, 0.5) AS median, quantile_cont(rsd, 0.75) AS p75, max(rsd) AS max_value
    FROM scored"""

LARGEST_RESIDUALS = f"""
    WITH {SCORED_CARS}
    SELECT make, row_number() OVER (PARTITION BY make ORDER BY abs(rsd) DESC, car_id)::INT
        AS rank_no, car_id, act, prd, rsd
    FROM scored WHERE rsd IS NOT NULL QUALIFY rank_no <= 10"""

CAR_RESIDUAL_GRID = f"WITH {SCORED_CARS} SELECT * FROM ({heatmap_grid_sql('scored', 'prd', 'rsd', bins=200)})"

CAR_INFLUENCE = f"""
    WITH {SCORED_CARS}
    SELECT car_id, prd, {leverage("wt", "hp", "am")} AS leverage,
        CASE WHEN sigma > 0 AND leverage < 1 - 1e-12 THEN rsd / (sigma * sqrt(1 - leverage)) END
            AS student_rsd,
        student_rsd ** 2 * leverage / (4 * (1 - leverage)) AS cooks_d,
        cooks_d > 4 / n AS influential
    FROM scored WHERE rsd IS NOT NULL"""

CAR_CROSS_VALIDATION = f"""
    WITH folded AS (
        SELECT *, (('0x' || md5('42:' || car_id)[1:8])::BIGINT % 10)::INT AS fold
        FROM {cleaned_cars_sql("cars")} WHERE mpg + wt + hp + am IS NOT NULL),
    others AS (
        SELECT * FROM (SELECT *, unnest(range(10)) AS held_out FROM folded) WHERE fold <> held_out),
    {fit("others", "held_out")}
    SELECT fold, n AS n_train, count(*) AS n_test, intercept, b_wt, b_hp, b_am,
        sqrt(avg((mpg - prd) ** 2)) AS rmse, {squared_correlation("mpg", "prd")} AS r2
    FROM (SELECT *, {PREDICTED} AS prd FROM folded JOIN fit ON grp = fold) GROUP BY ALL"""
