"""Fixed-effects models with shared slopes and an intercept per level of one categorical column.

No indicator columns are built. Slopes are estimated from the within-level scatter matrix, and each
intercept from its level's means, which gives the same fit. Levels stay in a DataFrame throughout,
so the factor can have any cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, sqrt

from statframe.functions.distributions import f_p_value
from statframe.functions.names import col
from statframe.functions.numeric import finite, total
from statframe.models.formula import INTERCEPT, Formula, Term
from statframe.models.grouped import line_sse
from statframe.models.inference import ESTIMATE_SCHEMA, with_t_tests
from statframe.models.linear import (
    NEGLIGIBLE_VARIANCE_RATIO,
    FitError,
    LeastSquaresSolution,
    solve,
)
from statframe.models.moments import group_moments, mean_of, pool_groups, scatter_entry
from statframe.operators.factors import term_name
from statframe.operators.joins import join_lookup
from statframe.sources.local import from_local
from statframe.sources.workspace import checkpoint


@dataclass(frozen=True)
class FactorModel:
    """A fit of ``target`` on ``predictors`` and ``factor``. ``levels`` has each level's moments."""

    target: str
    predictors: tuple[str, ...]
    factor: str
    levels: DataFrame
    solution: LeastSquaresSolution

    def coef_table(self, level: float | None = None) -> DataFrame:
        """Return estimates and t-tests. The baseline is the first level in code point order."""
        fit = self.solution
        baseline = self.levels.orderBy(col(self.factor)).first()
        x_means = np.array(baseline.mean[:-1])
        intercept = (
            INTERCEPT.name,
            float(baseline.mean[-1] - x_means @ fit.slopes),
            fit.sigma
            * math.sqrt(1 / baseline.n + x_means @ fit.inverse_scatter @ x_means),
        )
        slopes = zip(
            self.predictors, fit.slopes.tolist(), fit.slope_errors.tolist(), strict=True
        )
        shared_coefs = from_local(
            self.levels.sparkSession, [intercept, *slopes], ESTIMATE_SCHEMA
        )

        *x_diffs, target_diff = (
            mean_of(i) - mean for i, mean in enumerate(baseline.mean)
        )
        variance = 1 / F.col("n") + 1 / baseline.n + fit.distance(x_diffs)
        effects = self.levels.where(col(self.factor) != baseline[self.factor]).select(
            term_name(self.factor, col(self.factor)).alias("term"),
            (target_diff - self._along_slopes(x_diffs)).alias("estimate"),
            (fit.sigma * sqrt(variance)).alias("std_error"),
        )
        return with_t_tests(shared_coefs.unionByName(effects), fit, level)

    @property
    def formula(self) -> Formula:
        """The model as an exportable formula, with one intercept per level."""
        slopes = zip(
            map(Term, self.predictors), self.solution.slopes.tolist(), strict=True
        )
        intercepts = sorted(self._intercepts().collect())
        return Formula(
            dict(slopes) | {Term(self.factor, level): b0 for level, b0 in intercepts}
        )

    def predict(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Add the prediction column, which is null for a missing predictor or an unseen level."""
        joined = join_lookup(df, self._intercepts(), [self.factor])
        prediction = F.col("_intercept") + self._along_slopes(
            [*map(finite, self.predictors)]
        )
        return joined.withColumn(name or f"p_{self.target}", prediction).drop(
            "_intercept"
        )

    def residuals(self, df: DataFrame) -> DataFrame:
        """Add the actual value ``act``, the prediction ``prd`` and their difference ``rsd``."""
        scored = self.predict(df.withColumn("act", finite(self.target)), "prd")
        return scored.withColumn("rsd", F.col("act") - F.col("prd"))

    def _intercepts(self) -> DataFrame:
        *x_means, target_mean = map(mean_of, range(len(self.predictors) + 1))
        intercept = target_mean - self._along_slopes(x_means)
        return self.levels.select(col(self.factor), intercept.alias("_intercept"))

    def _along_slopes(self, values: Sequence[Column]) -> Column:
        slopes = self.solution.slopes.tolist()
        return total(
            [value * slope for value, slope in zip(values, slopes, strict=True)]
        )


def fit_factor_model(
    df: DataFrame, target: str, predictors: Sequence[str], factor: str
) -> FactorModel:
    """Fit a fixed-effects model in one pass, skipping rows with missing values."""
    levels = _level_moments(df, [*predictors, target], factor)
    pooled = pool_groups(levels, len(predictors) + 1)
    solution = solve(
        pooled.within, pooled.groups, sst=float(pooled.total.scatter[-1, -1])
    )
    return FactorModel(target, tuple(predictors), factor, levels, solution)


def compare_slopes(df: DataFrame, x: str, y: str, factor: str) -> DataFrame:
    """Run nested F-tests for per-level intercepts and then for per-level slopes.

    Returns ``(model_name, n, n_params, sse, f_value, p_value)`` for ``one_line``,
    ``shared_slope`` and ``own_slopes``, each tested against the previous model.
    """
    levels = _level_moments(df, [x, y], factor)
    n_slopes, full_sse = levels.agg(
        count_if(scatter_entry(0, 0) > 0), F.sum(line_sse())
    ).collect()[0]
    if not n_slopes:
        raise FitError(f"no level of {factor} has two distinct values of {x}")
    pooled = pool_groups(levels, 2)
    n = pooled.total.n
    fits = [
        ("one_line", 2, _line_sse(pooled.total.scatter)),
        ("shared_slope", pooled.groups + 1, _line_sse(pooled.within.scatter)),
        ("own_slopes", pooled.groups + n_slopes, full_sse),
    ]

    rows = []
    for (_, prev_n_params, prev_sse), (name, n_params, sse) in zip(
        [fits[0], *fits], fits
    ):
        n_added = n_params - prev_n_params
        df_error = n - n_params
        testable = n_added and df_error and sse
        f_value = (
            max(prev_sse - sse, 0) / n_added / (sse / df_error) if testable else None
        )
        rows.append((name, n, n_params, sse, f_value, n_added))
    schema = "model_name string, n bigint, n_params int, sse double, f_value double, added int"
    p_value = f_p_value("f_value", "added", F.col("n") - F.col("n_params"))
    return (
        from_local(df.sparkSession, rows, schema)
        .withColumn("p_value", p_value)
        .drop("added")
    )


def _level_moments(df: DataFrame, columns: Sequence[str], factor: str) -> DataFrame:
    return checkpoint(
        group_moments(df.where(col(factor).isNotNull()), columns, [factor])
    )


def _line_sse(scatter: np.ndarray) -> float:
    (sxx, sxy), (_, syy) = scatter.tolist()
    sse = syy - sxy * sxy / sxx
    return sse if sse > NEGLIGIBLE_VARIANCE_RATIO * syy else 0.0
