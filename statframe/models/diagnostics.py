"""Regression diagnostics: residual distribution, influence measures and prediction intervals."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode, sqrt, try_divide, when

from statframe.functions.distributions import t_critical
from statframe.functions.names import col
from statframe.functions.numeric import double_array, finite
from statframe.models.inference import ESTIMATE_SCHEMA, with_t_tests
from statframe.models.linear import LinearModel, predict, residuals
from statframe.models.moments import product_sums, to_symmetric_matrix
from statframe.operators.profile import QUARTILES, named_quantiles
from statframe.operators.ranks import exact_summary
from statframe.operators.relational import melt
from statframe.sources.local import from_local

_FULL_LEVERAGE = 1 - 1e-12


def residual_summary(scored: DataFrame, residual_col: str = "rsd") -> DataFrame:
    """Return exact ``(n, min_value, p25, median, p75, max_value)`` with interpolated quartiles."""
    summary = _interpolated_quantiles(scored, residual_col, list(QUARTILES.values()))
    with_quartiles = summary.withColumns(named_quantiles("quantiles", QUARTILES))
    return with_quartiles.select("n", "min_value", *QUARTILES, "max_value")


def normal_plot(model: LinearModel, df: DataFrame, points: int = 200) -> DataFrame:
    """Return normal Q-Q data ``(point_no, p, observed, expected)`` from exact residual quantiles."""
    probabilities = [(i + 0.5) / points for i in range(points)]
    expected = [NormalDist().inv_cdf(p) * model.solution.sigma for p in probabilities]
    summary = _interpolated_quantiles(residuals(model, df), "rsd", probabilities)
    index = F.col("place")
    return summary.select(posexplode("quantiles").alias("place", "observed")).select(
        (index + 1).alias("point_no"),
        ((index + 0.5) / points).alias("p"),
        "observed",
        double_array(expected)[index].alias("expected"),
    )


def with_influence_measures(model: LinearModel, df: DataFrame) -> DataFrame:
    """Return the fitted rows with ``leverage``, ``student_rsd``, ``cooks_d`` and ``influential``.

    A row is influential if its Cook's distance exceeds ``4 / n``. The last three columns are null
    for a perfect fit, and for rows with a leverage of 1.
    """
    fit = model.solution
    leverage = F.col("leverage")
    studentised = F.col("student_rsd")
    scale = when(leverage < _FULL_LEVERAGE, fit.sigma * sqrt(1 - leverage))
    cooks_d = try_divide(
        studentised * studentised * leverage, len(model.names) * (1 - leverage)
    )
    return (
        residuals(model, df)
        .where(F.col("rsd").isNotNull())
        .withColumn("leverage", model.leverage())
        .withColumn("student_rsd", try_divide("rsd", scale))
        .withColumn("cooks_d", cooks_d)
        .withColumn("influential", F.col("cooks_d") > 4 / fit.n)
    )


def robust_coefficient_table(
    model: LinearModel, df: DataFrame, level: float | None = None
) -> DataFrame:
    """Return a coefficient table with heteroscedasticity-robust standard errors.

    ``std_error`` is the HC3 estimate of MacKinnon and White (1985), from one pass over the fitted
    rows. Where it is far from ``classical_error``, the classical tests should not be trusted.
    """
    fit, leverage = model.solution, F.col("_leverage")
    scored = residuals(model, df).withColumn("_leverage", model.leverage())
    loo_residual = when(leverage < _FULL_LEVERAGE, F.col("rsd") / (1 - leverage))
    names = [f"x{i}" for i in range(len(model.terms))]
    design_df = scored.select(loo_residual, *model.centred_terms()).toDF(
        "error", *names
    )
    sums = design_df.agg(
        product_sums(["1D", *names], weight="error * error")
    ).collect()[0][0]

    # The sandwich estimator's bread maps X'y to the coefficients, where X = [1, centred terms].
    slope_block = np.vstack(
        [-model.means[:-1] @ fit.inverse_scatter, fit.inverse_scatter]
    )
    bread = np.column_stack([np.eye(len(model.names))[0] / fit.n, slope_block])
    robust_se = np.sqrt(
        np.diag(bread @ to_symmetric_matrix(sums, len(model.names)) @ bread.T)
    )
    terms = zip(
        model.names, model.estimates, robust_se.tolist(), model.std_errors, strict=True
    )
    schema = f"{ESTIMATE_SCHEMA}, classical_error double"
    return with_t_tests(from_local(df.sparkSession, terms, schema), fit, level)


def with_prediction_intervals(
    model: LinearModel, df: DataFrame, level: float = 0.95
) -> DataFrame:
    """Add ``p_<target>``, its prediction interval, and an ``is_outside`` flag for the target."""
    fit, name = model.solution, f"p_{model.target}"
    margin = (
        t_critical(level, lit(fit.df_error)) * fit.sigma * sqrt(1 + model.leverage())
    )
    bounds = {"limit_low": col(name) - margin, "limit_high": col(name) + margin}
    is_inside = finite(model.target).between(col("limit_low"), col("limit_high"))
    return (
        predict(model, df, name)
        .withColumns(bounds)
        .withColumn("is_outside", ~is_inside)
    )


def _interpolated_quantiles(
    df: DataFrame, column: str, probabilities: list[float]
) -> DataFrame:
    return exact_summary(
        melt(df, [column]), "value", ["variable"], probabilities, "interpolated"
    )
