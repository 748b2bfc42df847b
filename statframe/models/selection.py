"""Correlation, multicollinearity diagnostics and feature selection.

Each function scans the table once to compute moments, skipping rows with any missing input value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from statframe.models.formula import INTERCEPT
from statframe.models.linear import (
    NEGLIGIBLE_VARIANCE_RATIO,
    FitError,
    is_collinear,
    solve,
)
from statframe.models.moments import Moments, table_moments
from statframe.sources.local import from_local

_FULLY_EXPLAINED = 1 - 1e-9


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(col_x, col_y, n, r, r2)`` for every ordered pair of columns.

    ``r`` and ``r2`` are null if either column is constant.
    """
    moments = table_moments(df, columns)
    rows = [
        (x, y, moments.n, r, r * r)
        for x, row in zip(columns, moments.correlation().tolist(), strict=True)
        for y, r in zip(columns, row, strict=True)
    ]
    schema = "col_x string, col_y string, n bigint, r double, r2 double"
    return from_local(df.sparkSession, rows, schema)


def variance_inflation(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Return each predictor's variance inflation factor as ``(predictor, n, r2, vif)``.

    ``r2`` and ``vif`` are null for a constant predictor; ``vif`` also for perfect collinearity.
    """
    moments = table_moments(df, predictors)
    correlation = moments.correlation()
    non_constant = np.flatnonzero(np.diag(moments.scatter) > 0)
    rows = []
    for index, name in enumerate(predictors):
        r2 = vif = None
        if index in non_constant:
            others = non_constant[non_constant != index]
            corr_xx = correlation[np.ix_(others, others)]
            corr_xy = correlation[others, index]
            weights = np.linalg.lstsq(
                corr_xx, corr_xy, rcond=NEGLIGIBLE_VARIANCE_RATIO
            )[0]
            r2 = min(float(weights @ corr_xy), 1.0)
            vif = 1 / (1 - r2) if r2 < _FULLY_EXPLAINED else None
        rows.append((name, moments.n, r2, vif))
    return from_local(
        df.sparkSession, rows, "predictor string, n bigint, r2 double, vif double"
    )


def forward_selection(
    df: DataFrame, target: str, candidates: Sequence[str]
) -> DataFrame:
    """Greedily add predictors until the Bayesian information criterion (BIC) stops decreasing.

    Returns ``(step_no, added, n, sse, r2, bic)``, where step 0 is the intercept-only model. Ties
    are broken alphabetically, and collinear candidates are skipped.
    """
    names = sorted(candidates)
    moments = table_moments(df, [*names, target])
    n, sst = moments.n, float(moments.scatter[-1, -1])

    def build_step(step_no: int, added: str, sse: float) -> tuple:
        if sse == 0:
            raise FitError(
                "the fit is perfect, so models cannot be compared" if n else "no rows"
            )
        bic = n * math.log(sse / n) + (step_no + 1) * math.log(n)
        return step_no, added, n, sse, 1 - sse / sst, bic

    selected = []
    steps = [build_step(0, INTERCEPT.name, sst)]
    while sse_by_candidate := _sse_after_adding(moments, selected):
        tie_threshold = min(sse_by_candidate.values()) + NEGLIGIBLE_VARIANCE_RATIO * sst
        best_index = min(
            index for index, sse in sse_by_candidate.items() if sse <= tie_threshold
        )
        next_step = build_step(
            len(steps), names[best_index], sse_by_candidate[best_index]
        )
        if next_step[-1] >= steps[-1][-1]:
            break
        selected.append(best_index)
        steps.append(next_step)
    schema = "step_no int, added string, n bigint, sse double, r2 double, bic double"
    return from_local(df.sparkSession, steps, schema)


def _sse_after_adding(moments: Moments, selected: Sequence[int]) -> dict[int, float]:
    target_index = len(moments.mean) - 1
    sse_by_candidate = {}
    for index in set(range(target_index)) - set(selected):
        candidate_moments = moments.select([*selected, index, target_index])
        if not is_collinear(candidate_moments):
            is_saturated = moments.n <= len(selected) + 2
            sse_by_candidate[index] = (
                0.0 if is_saturated else solve(candidate_moments).sse
            )
    return sse_by_candidate
