"""DuckDB reference queries for the jobs in :mod:`statframe.plans.pupil_models`."""

from statframe.plans.fuel_model_sql import finite, squared_correlation

_MEASURED = "isfinite(height) AND isfinite(weight)"

PUPIL_WEIGHT_PREDICTIONS = f"""
    WITH sexes AS (
        SELECT sex, avg(height) AS mean_height, avg(weight) AS mean_weight,
            sum(regr_sxy(weight, height)) OVER () / sum(regr_sxx(weight, height)) OVER () AS slope
        FROM pupils WHERE sex IS NOT NULL AND {_MEASURED} GROUP BY sex)
    SELECT pupil_id, sex, {finite("weight")} AS weight,
        mean_weight + slope * ({finite("height")} - mean_height) AS p_weight
    FROM (SELECT DISTINCT * FROM pupils) LEFT JOIN sexes USING (sex)"""

WEIGHT_TREND_BY_SCHOOL = f"""
    SELECT school_id, count(*) AS n,
        CASE WHEN min(height) < max(height) THEN regr_slope(weight, height) END AS slope,
        avg(weight) - slope * avg(height) AS intercept,
        {squared_correlation("height", "weight")} AS r2
    FROM pupils WHERE {_MEASURED} GROUP BY school_id"""

SCHOOL_GROUP_APPLY = f"""
    SELECT pupil_id, school_id, count(*) OVER school AS group_size,
        CASE WHEN min(height) OVER school < max(height) OVER school THEN avg(weight) OVER school
            + regr_slope(weight, height) OVER school * (height - avg(height) OVER school) END
            AS expected_weight
    FROM (SELECT DISTINCT * FROM pupils) WHERE {_MEASURED}
    WINDOW school AS (PARTITION BY school_id)"""
