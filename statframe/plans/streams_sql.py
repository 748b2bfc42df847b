"""DuckDB reference queries for the final results of the jobs in :mod:`statframe.plans.streams`."""

from statframe.plans.fuel_model_sql import (
    DISTINCT_TESTS,
    SCORED_FEED,
    cleaned_cars_sql,
    fit,
    leverage,
    squared_correlation,
)
from statframe.plans.scripts_sql import SCRIPT_ENTRIES
from statframe.plans.uploads_sql import CHECKED_LINES

STREAM_SCORE_FEED = (
    f"WITH {SCORED_FEED} SELECT test_id, car_id, mpg, prd AS p_mpg FROM scored"
)

STREAM_FEED_PROFILE = f"""
    SELECT make, count(mpg) AS n, count(*) - count(mpg) AS n_missing, avg(mpg) AS mean,
        stddev_samp(mpg) AS stddev, min(mpg) AS min_value, max(mpg) AS max_value,
        max(tested_at) AS last_tested_at
    FROM {cleaned_cars_sql(DISTINCT_TESTS)} GROUP BY make"""

STREAM_MODEL_REFIT = f"""
    WITH {fit(DISTINCT_TESTS)}
    SELECT unnest(['intercept', 'wt', 'hp', 'am']) AS term,
        unnest([intercept, b_wt, b_hp, b_am]) AS estimate,
        sigma * sqrt(unnest([{leverage("0", "0", "0")}, c11 / det / n, c22 / det / n,
            c33 / det / n])) AS std_error,
        n, fit_r2 AS r2
    FROM fit"""

STREAM_DAILY_ERROR = f"""
    WITH {SCORED_FEED}
    SELECT tested_at::DATE AS test_date, count(*) AS n, avg(rsd) AS bias,
        sqrt(avg(rsd * rsd)) AS rmse, {squared_correlation("act", "prd")} AS r2
    FROM scored WHERE rsd IS NOT NULL AND tested_at IS NOT NULL GROUP BY test_date"""

STREAM_CSV_INGEST = f"""
    WITH {CHECKED_LINES}
    SELECT upload_id, count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
        count(*) FILTER (status = 'bad_number') AS n_bad_number,
        count(*) FILTER (status = 'skipped') AS n_skipped
    FROM checked GROUP BY upload_id"""

STREAM_EXTRACT_PAIRS = SCRIPT_ENTRIES
