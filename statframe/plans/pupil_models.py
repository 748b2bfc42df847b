"""Regression models of pupil weight on height, by sex and by school."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, regr_slope, when

from statframe.functions.numeric import finite
from statframe.models.bootstrap import bootstrap_band
from statframe.models.diagnostics import residual_summary
from statframe.models.factor import FactorModel, compare_slopes, fit_factor_model
from statframe.models.grouped import fit_by_group, trend_band
from statframe.models.inference import fit_stats
from statframe.operators.groups import GroupTable, apply_by_group
from statframe.operators.missing import drop_incomplete_rows
from statframe.plans.report import report
from statframe.sources.catalog import Namespace, save_managed
from statframe.sources.tables import load_distinct, load_table
from statframe.sources.workspace import checkpoint_to_parquet

EXPECTED_WEIGHTS = (
    "pupil_id bigint, school_id bigint, group_size bigint, expected_weight double"
)


def pupil_weight_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save pupils as a managed table, regress weight on height and sex, and summarise the fit."""
    table = Namespace.scratch(spark, "weight_study").table("pupils")
    pupils = save_managed(load_table(spark, data_dir, "pupils"), table)
    model = _fit_weight_model(pupils)
    report("Fit statistics and residuals", _summarise_fit(model, pupils))
    return model.coef_table()


def pupil_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight model's goodness of fit, F-test and five-number summary of residuals."""
    pupils = load_table(spark, data_dir, "pupils")
    return _summarise_fit(_fit_weight_model(pupils), pupils)


def pupil_weight_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weight for every pupil, including those with no recorded weight.

    The prediction is null if the pupil's sex was not in the training data.
    """
    model = _fit_weight_model(load_table(spark, data_dir, "pupils"))
    predictions = model.predict(
        load_distinct(spark, data_dir, "pupils", "sex", "height", "weight")
    )
    return predictions.select(
        "pupil_id", "sex", finite("weight").alias("weight"), "p_weight"
    )


def slope_equality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the regression intercepts, and then the slopes, differ by sex."""
    return compare_slopes(
        load_table(spark, data_dir, "pupils"), "height", "weight", "sex"
    )


def pupil_trend_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression line of weight on height and its 95% confidence band for each sex."""
    pupils = load_table(spark, data_dir, "pupils").where(col("sex").isNotNull())
    return trend_band(pupils, "height", "weight", ["sex"])


def trend_band_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression line and a bootstrap confidence band for each sex.

    The band does not assume that errors have constant variance or are normally distributed.
    """
    pupils = load_table(spark, data_dir, "pupils").where(col("sex").isNotNull())
    return bootstrap_band(pupils, "height", "weight", ["sex"])


def weight_trend_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of weight on height for each school, regardless of its size."""
    return fit_by_group(
        load_table(spark, data_dir, "pupils"), "height", "weight", ["school_id"]
    )


def school_group_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pupil's expected weight from a per-school regression using a grouped apply."""

    def add_expected_weight(school: GroupTable) -> GroupTable:
        slope = when(F.min("height") < F.max("height"), regr_slope("weight", "height"))
        school_stats = school.agg(
            count("*").alias("group_size"),
            avg("height").alias("mean_height"),
            avg("weight").alias("mean_weight"),
            slope.alias("slope"),
        )
        expected_weight = expr("mean_weight + slope * (height - mean_height)")
        return school.join(school_stats).with_columns(
            {"expected_weight": expected_weight}
        )

    pupils = load_distinct(spark, data_dir, "pupils", "school_id", "height", "weight")
    complete_rows = checkpoint_to_parquet(
        drop_incomplete_rows(pupils, ["height", "weight"]), "pupils"
    )
    return apply_by_group(
        complete_rows, ["school_id"], add_expected_weight, EXPECTED_WEIGHTS
    )


def _fit_weight_model(pupils: DataFrame) -> FactorModel:
    return fit_factor_model(pupils, "weight", ["height"], "sex")


def _summarise_fit(model: FactorModel, pupils: DataFrame) -> DataFrame:
    residual_stats = residual_summary(model.residuals(pupils)).drop("n")
    residual_stats = residual_stats.toDF(
        *(f"residual_{name.removesuffix('_value')}" for name in residual_stats.columns)
    )
    fit_stats_long, residual_stats_long = (
        df.unpivot([], df.columns, "statistic", "stat_value")
        for df in (fit_stats(pupils.sparkSession, model.solution), residual_stats)
    )
    return fit_stats_long.unionByName(residual_stats_long)
