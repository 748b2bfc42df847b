"""DuckDB SQL equivalents of the jobs in :mod:`statframe.plans.car_study`."""

from statframe.plans.fuel_model_sql import (
    DISTINCT_TESTS,
    PREDICTED,
    SCORED_HOLDOUT,
    SPLIT,
    cleaned_cars_sql,
    fit,
    squared_correlation,
)

_R2 = squared_correlation("act", "prd")

CAR_STUDY_RUN = f"""
    WITH {SCORED_HOLDOUT}
    SELECT unnest(['direct', 'stored_code']) AS route, (SELECT count(*) FROM train) AS n_train,
        (SELECT count(*) FROM test) AS n_test, any_value(n) AS n_fitted, count(*) AS n_scored,
        any_value(fit_r2) AS train_r2, {_R2} AS holdout_r2
    FROM scored WHERE rsd IS NOT NULL"""

CAR_SPLITS_PUBLISH = f"""
    WITH {SPLIT}
    SELECT unnest(['all', if(is_train, 'train', 'test')]) AS split_name, car_id, make, mpg
    FROM split"""

CAR_HOLDOUT_SCORING = f"WITH {SCORED_HOLDOUT} SELECT mpg, prd AS p_mpg FROM scored"

CAR_HOLDOUT_EVALUATION = f"""
    WITH {SCORED_HOLDOUT}
    SELECT car_id, act, prd, rsd, (SELECT {_R2} FROM scored WHERE rsd IS NOT NULL) AS holdout_r2
    FROM scored"""

HOLDOUT_METRICS_BY_MAKE = f"""
    WITH {SCORED_HOLDOUT}
    SELECT make, count(*) AS n, avg(rsd) AS bias, avg(abs(rsd)) AS mae,
        sqrt(avg(rsd * rsd)) AS rmse, {_R2} AS r2
    FROM scored WHERE rsd IS NOT NULL GROUP BY make"""

JDBC_SCORE_TABLE = f"WITH {SCORED_HOLDOUT} SELECT car_id, mpg, prd AS p_mpg FROM scored"

CAR_MODEL_REFRESH = f"""
    WITH tests AS (
        SELECT *, date_trunc('month', received_at)::DATE AS month_start
        FROM {cleaned_cars_sql(DISTINCT_TESTS)}),
    known AS (
        SELECT * FROM (SELECT DISTINCT month_start FROM tests) JOIN (
            SELECT '-infinity'::DATE AS since, mpg, wt, hp, am FROM cars
            UNION ALL SELECT month_start, mpg, wt, hp, am FROM tests) ON since < month_start),
    {fit("known", "month_start")}
    SELECT test_id, month_start, n AS n_fitted, mpg, {PREDICTED} AS p_mpg
    FROM tests JOIN fit ON grp = month_start"""
