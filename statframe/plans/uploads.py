"""Jobs that ingest and profile the semicolon-delimited pupil files uploaded by schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statframe.operators.uploads import OK, UploadFormat
from statframe.sources.catalog import Namespace, save_managed
from statframe.sources.tables import PUPIL_RECORD, load_distinct, load_table
from statframe.sources.workspace import cached

PUPIL_UPLOADS = UploadFormat(doc="upload_id", record=PUPIL_RECORD)


def ingest_uploads(
    lines: DataFrame, table: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and validate lines, and return the accepted and quarantined DataFrames.

    Valid lines are saved to ``table`` and invalid lines to ``quarantine``.
    """
    with cached(PUPIL_UPLOADS.validate(lines.distinct())) as validated:
        accepted = save_managed(PUPIL_UPLOADS.accepted(validated), table)
        return accepted, save_managed(PUPIL_UPLOADS.quarantined(validated), quarantine)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads into a typed table, quarantine invalid lines and return each line's status."""
    lines = load_table(spark, data_dir, "upload_lines")
    namespace = Namespace.scratch(spark, "uploads")
    accepted, rejected = ingest_uploads(
        lines, namespace.table("pupils"), namespace.table("quarantine")
    )
    valid_df = accepted.select(
        "upload_id", "line_no", lit(OK).alias("status"), *accepted.columns[2:]
    )
    invalid_df = rejected.select("upload_id", "line_no", col("reason").alias("status"))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column names and types from all its lines to detect schema mismatches."""
    return PUPIL_UPLOADS.infer_types(
        load_distinct(spark, data_dir, "upload_lines", "line_text")
    )
