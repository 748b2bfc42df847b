"""DuckDB reference queries for the jobs in :mod:`statframe.plans.publishing`."""

from statframe.plans.fuel_model_sql import finite, null_if_nan
from statframe.sources.tables import PUPIL_MEASURES, SCHEMAS

_WITHOUT_NAN = ", ".join(f"{null_if_nan(name)} AS {name}" for name in PUPIL_MEASURES)
_ONLY_FINITE = ", ".join(f"{finite(name)} AS {name}" for name in PUPIL_MEASURES)

PUPIL_PUBLISH_MANAGED = "SELECT * FROM pupils"

PUPIL_PUBLISH_EXTERNAL = f"SELECT * REPLACE ({_WITHOUT_NAN}) FROM pupils"

JDBC_PUBLISH = f"SELECT * REPLACE ({_ONLY_FINITE}) FROM pupils"

CAR_FEED_UPSERT = """
    SELECT * FROM (
        SELECT * FROM cars
        UNION ALL BY NAME
        SELECT * EXCLUDE received_at FROM car_feed WHERE car_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY car_id ORDER BY tested_at DESC NULLS LAST, test_id DESC NULLS LAST) = 1"""

CATALOG_LISTING = """
    SELECT 'pupils_main' AS table_name, true AS is_listed, 'MANAGED' AS table_type,
        false AS in_chosen_folder, 7 AS n_columns, count(*) AS n_rows, 'parquet' AS provider
    FROM pupils
    UNION ALL SELECT 'cars_all', true, 'EXTERNAL', true, 14, count(*), 'parquet' FROM cars
    UNION ALL SELECT 'cars_train', false, NULL, NULL, NULL, NULL, NULL"""

WORKSPACE_TEARDOWN = """
    SELECT 'pupils_managed' AS table_name, 'MANAGED' AS table_type, count(*) AS rows_before,
        false AS listed_after, 0::BIGINT AS rows_left
    FROM pupils
    UNION ALL SELECT 'pupils_external', 'EXTERNAL', count(*), false, count(*) FROM pupils
    UNION ALL SELECT 'cars_managed', 'MANAGED', count(*), false, 0 FROM cars
    UNION ALL SELECT 'cars_external', 'EXTERNAL', count(*), false, count(*) FROM cars"""


def _column_profile_sql(
    table: str, table_type: str, column: str, data_type: str
) -> str:
    n_nan = (
        f"count({column}) - count({null_if_nan(column)})"
        if data_type == "double"
        else "0"
    )
    text_bytes = f"coalesce(sum(strlen({column})), 0)" if data_type == "string" else "0"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{table_type}' AS table_type,
        'orc' AS provider, count(*) AS n_rows, count(*) - count({column}) AS n_null,
        ({n_nan})::BIGINT AS n_nan, ({text_bytes})::BIGINT AS text_bytes
    FROM {table}"""


DATABASE_TRANSFER = " UNION ALL ".join(
    _column_profile_sql(table, table_type, *column.split())
    for table, table_type in [
        ("pupils", "MANAGED"),
        ("cars", "EXTERNAL"),
        ("captions", "EXTERNAL"),
    ]
    for column in SCHEMAS[table].split(", ")
)
