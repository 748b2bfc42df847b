"""DuckDB SQL equivalents of the jobs in :mod:`statframe.plans.preparation`."""

from statframe.plans.fuel_model_sql import DISTINCT_TESTS, cleaned_cars_sql

CAR_FILTER_DERIVE = f"""
    SELECT car_id, make, hp / nullif(wt, 0) AS hp_per_wt, 100 / nullif(mpg, 0) AS gallons_per_100
    FROM {cleaned_cars_sql("cars")} WHERE cyl = 4 AND am = 1"""

FIRST_TEST_PER_CAR = f"""
    SELECT car_id, test_id, tested_at, make, mpg, count(*) OVER (PARTITION BY car_id) AS n_tests
    FROM {DISTINCT_TESTS} WHERE car_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY tested_at NULLS LAST, test_id) = 1"""

CARS_OUTSIDE_FEED = """
    SELECT car_id, make, model_name, mpg FROM cars ANTI JOIN car_feed USING (car_id)"""

PUPIL_SAMPLE_EXACT = """
    SELECT *, row_number() OVER (ORDER BY md5('42:' || pupil_id))
        <= 7 * count(*) OVER () // 10 AS in_sample
    FROM (SELECT DISTINCT pupil_id, school_id, sex FROM pupils)"""

SEX_DUMMY_CODING = """
    SELECT pupil_id, 'sex_' || level AS term, (sex = level)::INT::DOUBLE AS coded
    FROM (
        SELECT *, unnest((SELECT list_sort(list_distinct(list(sex)))[2:] FROM pupils)) AS level
        FROM (SELECT DISTINCT pupil_id, sex FROM pupils))"""

LOCAL_FRAME_JOIN = f"""
    SELECT make,
        CASE WHEN am = 0 THEN 'automatic' WHEN am = 1 THEN 'manual' WHEN am IS NULL THEN 'unknown'
            END AS gearbox,
        count(*) AS n_cars, avg(mpg) AS mean_mpg
    FROM {cleaned_cars_sql("cars")} GROUP BY ALL"""
