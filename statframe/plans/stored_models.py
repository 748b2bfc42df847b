"""Jobs that list, validate, compare and apply the stored scoring formulas for mpg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from statframe.functions.numeric import finite
from statframe.functions.text import BYTE_ORDER_MARK, remove_characters
from statframe.models.score_code import StoredModels
from statframe.operators.ordered import concat_ordered
from statframe.plans.fuel_model import PREDICTION, TARGET
from statframe.plans.report import log
from statframe.sources.catalog import Namespace, save_managed
from statframe.sources.local import from_local
from statframe.sources.tables import CAR_MEASURES, load_table
from statframe.sources.text import file_key, read_lines, write_text_files
from statframe.sources.workspace import new_folder_path

_SCORES = f"car_id bigint, model_id bigint, {TARGET} double, {PREDICTION} double"


def score_code_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each formula to a text file, read it back and return one code listing per model."""
    cleaned_line = remove_characters(
        coalesce("code", lit("")), f"\r\n{BYTE_ORDER_MARK}"
    )
    terminated_line = concat(cleaned_line, lit("\n"))
    lines = load_table(spark, data_dir, "score_code").withColumn(
        "code", terminated_line
    )
    folder = new_folder_path(spark, "score_code")
    files = concat_ordered(lines, ["model_id"], "line_no", "code", sep="")
    write_text_files(files, folder, "model_id", "body")

    stored_lines = read_lines(spark, folder).withColumn(
        "model_id", file_key("path").cast("long")
    )
    listings = concat_ordered(stored_lines, ["model_id"], "line_no", "line_text")
    return listings.select("model_id", "n_lines", col("body").alias("listing"))


def stored_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored formula and compare the accuracy of the valid models on all cars."""
    models = _load_stored_models(spark, data_dir)
    folder = new_folder_path(spark, "model_problems")
    models.problems().write.parquet(folder)
    log.info("The offending lines of invalid models are listed in %s", folder)
    return models.compare(load_table(spark, data_dir, "cars"), TARGET)


def stored_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all cars with the first valid stored formula and save the scores as a managed table."""
    selected_model = _load_stored_models(spark, data_dir).first_valid()
    if selected_model is None:
        scores = from_local(spark, [], _SCORES)
    else:
        model_id, formula = selected_model
        scores = load_table(spark, data_dir, "cars").select(
            "car_id",
            lit(model_id).cast("long").alias("model_id"),
            finite(TARGET).alias(TARGET),
            formula.prediction().alias(PREDICTION),
        )
    return save_managed(scores, Namespace.scratch(spark, "scored").table("car_scores"))


def _load_stored_models(spark: SparkSession, data_dir: str) -> StoredModels:
    input_schema = load_table(spark, data_dir, "cars").select(*CAR_MEASURES).schema
    return StoredModels(load_table(spark, data_dir, "score_code"), input_schema)
