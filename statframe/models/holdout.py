"""Holdout validation and k-fold cross-validation for linear models.

Coefficients and error metrics are both derived from moments, so a single scan covers all splits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from statframe.functions.names import col, cols, quoted
from statframe.models.evaluation import accuracy
from statframe.models.linear import FitError, LinearModel, fit_ols
from statframe.models.moments import Moments, group_moments, product_sums, table_moments
from statframe.operators.missing import (
    drop_incomplete_rows,
    is_complete,
    numeric_columns,
)
from statframe.operators.sampling import Split, find_cut, fold_number, split_exact
from statframe.sources.local import from_local


@dataclass(frozen=True)
class Holdout:
    """A ``model`` fitted on the training set of ``split``, with its test set metrics.

    ``rmse`` and ``r2`` are defined as in :func:`statframe.models.evaluation.accuracy`.
    """

    split: Split
    model: LinearModel
    rmse: float | None
    r2: float | None


def fit_with_holdout(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    key: str,
    fraction: float = 0.7,
    seed: int = 42,
) -> Holdout:
    """Combine ``split_exact``, ``fit_ols`` and ``accuracy``, in one pass for all-numeric input."""
    columns = [*predictors, target]
    if not set(columns) <= set(numeric_columns(df)):
        split = split_exact(df, key, fraction, seed)
        model = fit_ols(split.train, target, predictors)
        metrics = accuracy(split.test, target, model.formula.prediction()).first()
        return Holdout(split, model, metrics.rmse, metrics.r2)

    first_row = drop_incomplete_rows(df, columns).select(*cols(columns)).first()
    if first_row is None:
        raise FitError("too few rows: none is complete")
    origin = np.array(first_row, dtype=float)

    factors_df = _centred_factors(df, key, columns, origin)
    cut = find_cut(
        factors_df, key, fraction, seed, product_sums(factors_df.columns[1:])
    )
    split = Split(df, cut.is_train)

    def get_moments(sums: np.ndarray, subset_df: DataFrame) -> Moments:
        moments = Moments.from_sums(sums, origin)
        return (
            table_moments(subset_df, columns)
            if moments.lost_digits_about(origin)
            else moments
        )

    model = LinearModel.from_moments(
        get_moments(cut.train_sums, split.train), target, predictors
    )
    return Holdout(
        split, model, *_error_metrics(model, get_moments(cut.test_sums, split.test))
    )


def cross_validate(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    key: str,
    folds: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate and return ``(fold, n_train, n_test, intercept, b_<x>..., rmse, r2)``."""
    folds_df = df.withColumn("fold", fold_number(key, folds, seed))
    summaries = group_moments(folds_df, [*predictors, target], ["fold"]).collect()
    moments_by_fold = {row.fold: Moments.from_row(row) for row in sorted(summaries)}
    if not moments_by_fold:
        raise FitError("too few rows: none is complete")

    rows = []
    for fold, test in moments_by_fold.items():
        train_folds = (
            moments for fold_id, moments in moments_by_fold.items() if fold_id != fold
        )
        train = sum(train_folds, Moments.empty(len(predictors) + 1))
        model = LinearModel.from_moments(train, target, predictors)
        rows.append(
            (fold, train.n, test.n, *model.estimates, *_error_metrics(model, test))
        )
    double_columns = ["intercept", *(f"b_{name}" for name in predictors), "rmse", "r2"]
    fields = ", ".join(f"{quoted(name)} double" for name in double_columns)
    return from_local(
        df.sparkSession, rows, f"fold int, n_train bigint, n_test bigint, {fields}"
    )


def _centred_factors(
    df: DataFrame, key: str, columns: list[str], origin: np.ndarray
) -> DataFrame:
    """Select ``key``, a constant 1 and the columns centred on ``origin``.

    Incomplete rows are still ranked for the split, but contribute zeros to the sums.
    """
    aliases = [f"_x{i}" for i in range(len(columns))]
    flagged_df = df.select(col(key), is_complete(df, columns), *cols(columns))
    centred = [
        when(F.col("_complete"), F.col(name).cast("double") - offset)
        .otherwise(0.0)
        .alias(name)
        for name, offset in zip(aliases, origin.tolist(), strict=True)
    ]
    constant = F.col("_complete").cast("double").alias("_one")
    return flagged_df.toDF(key, "_complete", *aliases).select(
        col(key), constant, *centred
    )


def _error_metrics(
    model: LinearModel, test: Moments
) -> tuple[float | None, float | None]:
    """Compute the model's RMSE and ``r2`` from the moments of the test set."""
    if test.n == 0:
        return None, None
    prediction_weights = np.append(model.solution.slopes, 0.0)
    residual_weights = np.append(-model.solution.slopes, 1.0)
    bias = residual_weights @ test.mean - model.estimates[0]
    rmse = math.sqrt(
        max(residual_weights @ test.scatter @ residual_weights, 0) / test.n + bias**2
    )
    denominator = (
        prediction_weights @ test.scatter @ prediction_weights
    ) * test.scatter[-1, -1]
    if denominator <= 0:
        return rmse, None
    return rmse, min(
        float((prediction_weights @ test.scatter[-1]) ** 2 / denominator), 1.0
    )
