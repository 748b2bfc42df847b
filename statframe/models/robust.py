"""Huber regression, which limits the influence of outliers on a fit."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from statframe.functions.names import col
from statframe.models.formula import INTERCEPT, Formula
from statframe.models.linear import NEGLIGIBLE_VARIANCE_RATIO, FitError, LinearModel
from statframe.models.moments import product_sums, to_symmetric_matrix
from statframe.operators.missing import drop_incomplete_rows

# Gives 95% efficiency relative to least squares when errors are normal (Huber, 1964).
HUBER_CONSTANT = 1.345


@dataclass(frozen=True, eq=False)
class _Loss:
    """The Huber loss at the coefficients ``position``, with its negative gradient ``downhill``.

    ``curvature`` is the exact Hessian, to which only inliers contribute. Adding
    ``outlier_curvature`` gives the Hessian of iteratively reweighted least squares (IRLS), whose
    steps are small but never increase the loss.
    """

    position: np.ndarray
    value: float
    downhill: np.ndarray
    curvature: np.ndarray
    outlier_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        return np.linalg.solve(
            self.curvature + damping * self.outlier_curvature, self.downhill
        )


def fit_huber(
    df: DataFrame,
    ols_model: LinearModel,
    cutoff: float,
    tolerance: float = 1e-8,
    max_iter: int = 100,
) -> Formula:
    """Minimise the Huber loss with a fixed ``cutoff``, starting from the least-squares fit.

    The loss is piecewise quadratic, so Newton's method converges as soon as the set of outliers
    stops changing, usually within five iterations. If a step increases the loss, the next one is
    damped towards reweighted least squares. Fitting stops when the RMS change in the predictions
    is at most ``tolerance`` times the cutoff.
    """
    if ols_model.solution.sse == 0:
        return ols_model.formula
    if cutoff <= 0:
        raise ValueError(f"cutoff must be positive, not {cutoff}")

    centred_df = _centred_rows(df, ols_model)
    fit = ols_model.solution
    covariance = np.linalg.inv(fit.inverse_scatter) / fit.n
    best = _evaluate_loss(centred_df, np.append(0.0, fit.slopes), cutoff)
    damping = 1e-2
    for _ in range(max_iter):
        step = best.step(damping)
        if step[0] ** 2 + step[1:] @ covariance @ step[1:] <= (tolerance * cutoff) ** 2:
            return _uncentre_formula(ols_model, best.position + step)
        trial = _evaluate_loss(centred_df, best.position + step, cutoff)
        if trial.value <= best.value * (1 + NEGLIGIBLE_VARIANCE_RATIO):
            best, damping = trial, max(damping / 10, 1e-6)
        else:
            damping = min(damping * 10, 1.0)
    raise FitError(f"the robust fit did not converge in {max_iter} passes")


def _centred_rows(df: DataFrame, model: LinearModel) -> DataFrame:
    complete_df = drop_incomplete_rows(
        df, [*(term.column for term in model.terms), model.target]
    )
    values = [*map(model.formula.value_of, model.terms), col(model.target)]
    centred = [
        value - mean for value, mean in zip(values, model.means.tolist(), strict=True)
    ]
    return complete_df.select(*centred).toDF(
        *(f"x{i}" for i in range(len(model.terms))), "y"
    )


def _uncentre_formula(model: LinearModel, coefficients: np.ndarray) -> Formula:
    offset, *slopes = coefficients.tolist()
    intercept = float(model.means[-1] + offset - model.means[:-1] @ slopes)
    refitted = dict(zip((INTERCEPT, *model.terms), (intercept, *slopes), strict=True))
    return Formula({**model.formula.coefficients, **refitted})


def _evaluate_loss(df: DataFrame, beta: np.ndarray, cutoff: float) -> _Loss:
    factors = ["1D", *df.columns[:-1]]
    cutoff_sql = f"{float(cutoff)!r}D"
    fitted_sql = " + ".join(
        f"{b!r}D * {x}" for b, x in zip(beta.tolist(), factors, strict=True)
    )
    residuals_df = df.selectExpr("*", f"y - ({fitted_sql}) AS error").selectExpr(
        "*",
        f"greatest(least(error, {cutoff_sql}), -{cutoff_sql}) AS pull",
        f"double(abs(error) <= {cutoff_sql}) AS inlier",
        f"if(abs(error) <= {cutoff_sql}, 0D, {cutoff_sql} / abs(error)) AS outlier",
    )
    loss, negative_gradient, *hessian_sums = residuals_df.agg(
        expr("sum(pull * (error - pull / 2))"),
        array(*(expr(f"sum(pull * {factor})") for factor in factors)),
        product_sums(factors, "inlier"),
        product_sums(factors, "outlier"),
    ).collect()[0]
    hessians = (to_symmetric_matrix(sums, len(factors)) for sums in hessian_sums)
    return _Loss(beta, loss, np.array(negative_gradient), *hessians)
