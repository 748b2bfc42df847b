"""Fuel economy regression jobs: inference, diagnostics, model selection and robust fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from statframe.functions.numeric import finite, total
from statframe.models import diagnostics
from statframe.models.additive import fit_additive
from statframe.models.evaluation import accuracy
from statframe.models.factor import fit_factor_model
from statframe.models.grouped import fit_models_by_group
from statframe.models.holdout import cross_validate
from statframe.models.inference import coef_table, fit_stats
from statframe.models.linear import fit_ols, predict, residuals
from statframe.models.robust import HUBER_CONSTANT, fit_huber
from statframe.models.score_code import export_score, score_table
from statframe.models.selection import forward_selection, variance_inflation
from statframe.operators.charts import heatmap
from statframe.operators.factors import encode_factors
from statframe.operators.missing import drop_incomplete_rows
from statframe.operators.profile import named_quantiles
from statframe.operators.relational import top_per_key
from statframe.operators.summary import sketch_summary
from statframe.plans.fuel_model import (
    CANDIDATE_PREDICTORS,
    CODE_TITLE,
    PREDICTION,
    PREDICTORS,
    TARGET,
    fit_fuel_model,
    evaluate_fuel_model_on_holdout,
)
from statframe.plans.report import report
from statframe.sources.local import from_local
from statframe.sources.tables import load_distinct, load_table
from statframe.sources.workspace import new_folder_path, checkpoint_to_parquet

# Outliers stretch both axes, so the default bin count would put most cars into a few cells.
RESIDUAL_BINS = 200


def car_full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress mpg on all ten other measures, with t-tests and 95% confidence intervals per term."""
    model = fit_ols(load_table(spark, data_dir, "cars"), TARGET, CANDIDATE_PREDICTORS)
    return coef_table(spark, model, level=0.95)


def car_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ANOVA and goodness-of-fit statistics for the fuel model."""
    return fit_stats(
        spark, fit_fuel_model(load_table(spark, data_dir, "cars")).solution
    )


def car_models_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate fuel model per make, flagging makes that cannot be fitted."""
    return fit_models_by_group(
        load_table(spark, data_dir, "cars"), TARGET, PREDICTORS, ["make"]
    )


def car_make_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fuel model with shared slopes and a fixed effect per make, and test each term."""
    cars = load_table(spark, data_dir, "cars")
    return fit_factor_model(cars, TARGET, PREDICTORS, "make").coef_table()


def feed_make_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fuel model with make effects; score the feed with it and its exported scoring code."""
    model = fit_ols(load_table(spark, data_dir, "cars"), TARGET, [*PREDICTORS, "make"])
    code_path = f"{new_folder_path(spark, 'make_model')}/score_code.txt"
    export_score(spark, model.formula, code_path, f"{CODE_TITLE}, make")

    feed = load_distinct(spark, data_dir, "car_feed", "make", *PREDICTORS)
    design = encode_factors(
        score_table(feed, code_path, PREDICTION), ["make"], model.formula.levels
    )
    # Makes may differ only in case and column names are case-insensitive, so name terms by index.
    indicators = [
        f"term_{index}" for index in range(len(model.terms) - len(PREDICTORS))
    ]
    intercept, *slopes = model.estimates
    products = [
        col(name) * b
        for name, b in zip([*PREDICTORS, *indicators], slopes, strict=True)
    ]
    model_prediction = finite(intercept + total(products)).alias("p_mpg_model")
    renamed = design.toDF(*feed.columns, PREDICTION, *indicators)
    return renamed.select("test_id", "make", PREDICTION, model_prediction)


def car_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact five-number summary of the fuel model's residuals."""
    return diagnostics.residual_summary(_compute_car_residuals(spark, data_dir))


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the fuel model's residual quantiles per make, within 0.5% rank error."""
    quantiles = {"p05": 0.05, "median": 0.5, "p95": 0.95}
    cars = _compute_car_residuals(spark, data_dir)
    summary = sketch_summary(
        cars, "rsd", ["make"], list(quantiles.values()), rank_error=0.005
    )
    return summary.withColumns(named_quantiles("quantiles", quantiles)).select(
        "make", "n", *quantiles
    )


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cars with the largest absolute residuals for each make."""
    order_by = [F.abs("rsd").desc(), "car_id"]
    top_residuals = top_per_key(
        _compute_car_residuals(spark, data_dir), ["make"], order_by, 10
    )
    return top_residuals.select("make", "rank_no", "car_id", "act", "prd", "rsd")


def car_residual_normal_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Q-Q plot data to check the residual normality that significance tests assume."""
    cars = load_table(spark, data_dir, "cars")
    return diagnostics.normal_plot(fit_fuel_model(cars), cars)


def car_residual_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a residuals-vs-fitted heatmap to reveal nonlinearity or heteroscedasticity."""
    return heatmap(
        _compute_car_residuals(spark, data_dir), "prd", "rsd", bins=RESIDUAL_BINS
    )


def car_sandwich_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heteroscedasticity-robust tests and 95% confidence intervals for the fuel model."""
    cars = load_table(spark, data_dir, "cars")
    return diagnostics.robust_coefficient_table(fit_fuel_model(cars), cars, level=0.95)


def car_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage, studentised residuals and Cook's distance, and flag influential cars."""
    cars = load_table(spark, data_dir, "cars")
    influence = diagnostics.with_influence_measures(fit_fuel_model(cars), cars)
    return influence.select(
        "car_id", "prd", "leverage", "student_rsd", "cooks_d", "influential"
    )


def feed_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with 95% prediction intervals, and flag observed values outside them."""
    model = fit_fuel_model(load_table(spark, data_dir, "cars"))
    feed = load_distinct(spark, data_dir, "car_feed", TARGET, *PREDICTORS)
    intervals = diagnostics.with_prediction_intervals(model, feed)
    return intervals.select(
        "test_id", PREDICTION, "limit_low", "limit_high", "is_outside"
    )


def car_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each candidate predictor."""
    return variance_inflation(load_table(spark, data_dir, "cars"), CANDIDATE_PREDICTORS)


def car_forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection on the predictors of mpg until the criterion stops improving."""
    return forward_selection(
        load_table(spark, data_dir, "cars"), TARGET, CANDIDATE_PREDICTORS
    )


def car_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fuel model with 10-fold cross-validation."""
    return cross_validate(
        load_table(spark, data_dir, "cars"), TARGET, PREDICTORS, "car_id"
    )


def car_robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OLS estimates with a Huber fit, which downweights outliers such as unit errors."""
    cars = load_table(spark, data_dir, "cars")
    model = fit_fuel_model(cars)
    cutoff = HUBER_CONSTANT * model.solution.sigma
    robust_coefs = fit_huber(cars, model, cutoff).coefficients
    rows = [
        (term.name, estimate, robust_coefs[term], cutoff, model.solution.n)
        for term, estimate in model.formula.coefficients.items()
    ]
    schema = "term string, ols_estimate double, robust_estimate double, cutoff double, n bigint"
    return from_local(spark, rows, schema)


def mpg_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an additive mpg model on make, model name and all other measures; score the holdout."""
    baseline = evaluate_fuel_model_on_holdout(load_table(spark, data_dir, "cars"))
    train = baseline.split.train
    test = baseline.split.test
    model = fit_additive(
        train, TARGET, CANDIDATE_PREDICTORS, hierarchy=["make", "model_name"]
    )
    scored = predict(baseline.model, model.predict(test, "learned"), "baseline")
    actual = finite(TARGET).alias("act")
    holdout = checkpoint_to_parquet(
        scored.select("car_id", actual, "learned", "baseline"), "holdout"
    )

    predictions = holdout.dropna().unpivot(
        "act", ["baseline", "learned"], "model", "prd"
    )
    report("Holdout errors", accuracy(predictions, "act", "prd", by=["model"]))
    # Round because the last digits depend on the nondeterministic order of floating-point sums.
    return holdout.select("car_id", "act", F.round("learned", 6).alias("prd"))


def _compute_car_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    cars = load_table(spark, data_dir, "cars")
    return residuals(
        fit_fuel_model(cars), drop_incomplete_rows(cars, [TARGET, *PREDICTORS])
    )
