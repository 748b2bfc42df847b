"""Ordinary least squares with an intercept, plus per-row predictions, residuals and leverage."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from statframe.functions.numeric import finite, total
from statframe.models.design import design_moments
from statframe.models.formula import INTERCEPT, Formula, Term
from statframe.models.moments import Moments
from statframe.operators.factors import level_text

# Variance ratios below this threshold are treated as floating-point error.
NEGLIGIBLE_VARIANCE_RATIO = 1e-12
# Predictors are collinear if their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-10


class FitError(ValueError):
    """Raised when a model cannot be fitted to the data."""


@dataclass(frozen=True, eq=False)
class LeastSquaresSolution:
    """Least-squares slopes and the statistics needed for significance tests."""

    slopes: np.ndarray
    inverse_scatter: np.ndarray
    n: int
    df_error: int
    sse: float
    sst: float

    @property
    def sigma(self) -> float:
        """The residual standard error."""
        return math.sqrt(self.sse / self.df_error)

    @property
    def r2(self) -> float | None:
        """The proportion of variance explained, or None for a constant target."""
        return 1 - self.sse / self.sst if self.sst else None

    @property
    def slope_errors(self) -> np.ndarray:
        """The classical standard errors of the slopes."""
        return self.sigma * np.sqrt(np.diag(self.inverse_scatter))

    def distance(self, deviations: Sequence[Column]) -> Column:
        """Return the variance the slopes add to the fit at ``deviations``, in ``sigma^2`` units."""
        cholesky_factor = np.linalg.cholesky(self.inverse_scatter).T.tolist()
        components = [
            total(
                [x * weight for x, weight in zip(deviations[i:], row[i:], strict=True)]
            )
            for i, row in enumerate(cholesky_factor)
        ]
        return total([component * component for component in components])


def is_collinear(moments: Moments) -> bool:
    """Check whether the predictors (all but the last column) are collinear, given an intercept."""
    correlation = moments.correlation()[:-1, :-1]
    return (
        np.isnan(correlation).any()
        or (np.linalg.eigvalsh(correlation) < COLLINEARITY_TOLERANCE).any()
    )


def solve(
    moments: Moments, n_intercepts: int = 1, sst: float | None = None
) -> LeastSquaresSolution:
    """Regress the last column of ``moments`` on the others.

    For within-group scatter, pass the group count as ``n_intercepts`` and the overall ``sst``.
    """
    df_error = moments.n - n_intercepts - (len(moments.mean) - 1)
    if df_error < 1:
        raise FitError(
            f"too few rows: {moments.n} for {moments.n - df_error} coefficients"
        )
    if is_collinear(moments):
        raise FitError("the predictors are collinear, or one of them is constant")

    correlation = moments.correlation()[:-1, :-1]
    scale = np.sqrt(np.diag(moments.scatter)[:-1])
    sxy = moments.scatter[:-1, -1]
    syy = float(moments.scatter[-1, -1])
    slopes = np.linalg.solve(correlation, sxy / scale) / scale
    sse = syy - float(slopes @ sxy)
    return LeastSquaresSolution(
        slopes=slopes,
        inverse_scatter=np.linalg.inv(correlation) / np.outer(scale, scale),
        n=moments.n,
        df_error=df_error,
        sse=sse if sse > NEGLIGIBLE_VARIANCE_RATIO * syy else 0.0,
        sst=syy if sst is None else sst,
    )


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A regression of ``target`` on an intercept and ``terms``.

    ``means`` holds the term means followed by the target mean.
    """

    target: str
    terms: tuple[Term, ...]
    means: np.ndarray
    solution: LeastSquaresSolution
    baselines: tuple[Term, ...] = ()

    @classmethod
    def from_moments(
        cls, moments: Moments, target: str, predictors: Sequence[str]
    ) -> LinearModel:
        """Fit from the moments of the numeric ``predictors`` followed by the target."""
        return cls(target, tuple(map(Term, predictors)), moments.mean, solve(moments))

    @property
    def names(self) -> list[str]:
        """The coefficient names: ``intercept`` followed by the term names."""
        return [term.name for term in (INTERCEPT, *self.terms)]

    @property
    def estimates(self) -> list[float]:
        """The coefficients, in the order of ``names``."""
        slopes = self.solution.slopes
        return [float(self.means[-1] - self.means[:-1] @ slopes), *slopes.tolist()]

    @property
    def std_errors(self) -> list[float]:
        """The classical standard errors of the coefficients, in the order of ``names``."""
        fit, x_mean = self.solution, self.means[:-1]
        intercept_error = fit.sigma * math.sqrt(
            1 / fit.n + x_mean @ fit.inverse_scatter @ x_mean
        )
        return [intercept_error, *fit.slope_errors.tolist()]

    @property
    def formula(self) -> Formula:
        """The terms and coefficients needed for prediction."""
        coefficients = dict(zip((INTERCEPT, *self.terms), self.estimates, strict=True))
        return Formula(coefficients | dict.fromkeys(self.baselines, 0.0))

    def centred_terms(self) -> list[Column]:
        """Return an expression for each term, centred on its training mean."""
        formula = self.formula
        means = self.means[:-1].tolist()
        return [
            formula.value_of(term) - mean
            for term, mean in zip(self.terms, means, strict=True)
        ]

    def leverage(self) -> Column:
        """Return each row's leverage: the variance of its fitted mean divided by ``sigma^2``."""
        return (
            finite(self.solution.distance(self.centred_terms())) + 1 / self.solution.n
        )


def fit_ols(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    categories: Sequence[str] = (),
) -> LinearModel:
    """Fit OLS on the complete rows. String predictors are dummy-encoded, dropping the first level.

    Numeric predictors in ``categories`` are encoded the same way, one level per distinct value.

    Raises :class:`FitError` for collinear predictors or too few rows. The model stores the full
    covariance matrix of its terms; ``fit_factor_model`` avoids this for a high-cardinality factor.
    """
    prepared_df = df.withColumns({name: level_text(name) for name in categories})
    terms, baselines, moments = design_moments(prepared_df, predictors, target)
    return LinearModel(target, terms, moments.mean, solve(moments), baselines)


def predict(model: LinearModel, df: DataFrame, name: str | None = None) -> DataFrame:
    """Add a prediction column, ``p_<target>`` by default. It is null if a predictor is missing."""
    return df.withColumn(name or f"p_{model.target}", model.formula.prediction())


def residuals(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add the actual value ``act``, the prediction ``prd`` and the residual ``rsd``."""
    scored_df = df.withColumns(
        {"act": finite(model.target), "prd": model.formula.prediction()}
    )
    return scored_df.withColumn("rsd", col("act") - col("prd"))
