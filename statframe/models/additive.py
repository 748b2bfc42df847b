"""An additive model over numeric and categorical features that tolerates dirty data.

The target is transformed with the inverse hyperbolic sine, which behaves like a logarithm but is
defined for all real numbers. On that scale the prediction is a ridge regression on the numeric
features, plus a shrunken effect for each level of a categorical hierarchy, such as make and then
model within make. Missing or outlying feature values are imputed with the mean, and unseen levels
have no effect. Outlying targets are clipped to the z-score limit during training.

Training takes two passes and is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    greatest,
    least,
    lit,
    posexplode,
    sinh,
    stddev_pop,
    struct,
    when,
)

from statframe.functions.names import col, cols
from statframe.functions.numeric import finite, total
from statframe.models.linear import FitError
from statframe.models.moments import Moments, product_sums
from statframe.operators.joins import join_lookup, measure_bytes
from statframe.operators.missing import drop_incomplete_rows
from statframe.sources.workspace import checkpoint

_MAX_Z_SCORE = 5.0


@dataclass(frozen=True)
class _Scale:
    """The mean and standard deviation of a column in the training data."""

    mean: float
    stddev: float

    def score(self, value: Column) -> Column:
        """Return the z-score, or null if the value is missing or an outlier."""
        z_score = (value.cast("double") - self.mean) / self.stddev
        return when(F.abs(z_score) <= _MAX_Z_SCORE, z_score)

    def clipped_score(self, value: Column) -> Column:
        """Return the z-score of a finite value, clipped to ``_MAX_Z_SCORE`` in magnitude."""
        return _clip_z_score((value - self.mean) / self.stddev)

    def value(self, z_score: Column) -> Column:
        """Clip a z-score and invert the standardisation."""
        return self.mean + self.stddev * _clip_z_score(z_score)


@dataclass(frozen=True)
class _Effects:
    """The ``_effect`` of each category level, as a lookup table of at most ``size`` bytes."""

    levels: DataFrame
    size: int

    def added_to(self, scored: DataFrame) -> DataFrame:
        joined = join_lookup(
            scored, self.levels, self.levels.columns[:-1], lookup_bytes=self.size
        )
        score = F.col("_score") + coalesce("_effect", lit(0.0))
        return joined.withColumn("_score", score).drop("_effect")


@dataclass(frozen=True)
class AdditiveModel:
    """The result of :func:`fit_additive` on ``n`` rows."""

    n: int
    target_scale: _Scale
    scales: Mapping[str, _Scale]
    intercept: float
    slopes: Sequence[float]
    effects: Sequence[_Effects] = ()

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add the prediction column, which is always finite."""
        prediction = sinh(self.target_scale.value(F.col("_score")))
        return self._scored(df).withColumn(name, prediction).drop("_score")

    def _scored(self, df: DataFrame) -> DataFrame:
        terms = [
            x * b
            for x, b in zip(
                _standardised_features(self.scales), self.slopes, strict=True
            )
        ]
        scored = df.withColumn("_score", total(terms) + self.intercept)
        for effects in self.effects:
            scored = effects.added_to(scored)
        return scored


def fit_additive(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    hierarchy: Sequence[str] = (),
    prior_weight: float = 5.0,
) -> AdditiveModel:
    """Fit an additive model, skipping rows with a missing target.

    Slopes and effects are shrunk towards zero by ``prior_weight`` zero-effect pseudo-observations.
    """
    train_df = drop_incomplete_rows(df, [target])
    response = asinh(col(target))
    stat_exprs = [
        struct(avg(x), stddev_pop(x)) for x in (response, *map(finite, features))
    ]
    stats = train_df.agg(*stat_exprs).collect()[0]
    if stats[0][0] is None:
        raise FitError(f"too few rows: none has a value of {target}")
    target_scale, *feature_scales = (
        _Scale(mean or 0.0, stddev or 1.0) for mean, stddev in stats
    )
    scales = dict(zip(features, feature_scales, strict=True))

    values = [*_standardised_features(scales), target_scale.clipped_score(response)]
    cell_sums = _sums_per_cell(train_df, values, hierarchy)
    totals = cell_sums.select(posexplode("_sums")).groupBy("pos").sum("col").collect()
    moments = Moments.from_sums(
        [value for _, value in sorted(totals)], np.zeros(len(values))
    )
    ridge_scatter = moments.scatter[:-1, :-1] + prior_weight * np.eye(len(features))
    slopes = np.linalg.solve(ridge_scatter, moments.scatter[:-1, -1])
    intercept = float(moments.mean[-1] - moments.mean[:-1] @ slopes)
    model = AdditiveModel(moments.n, target_scale, scales, intercept, slopes.tolist())
    return replace(
        model, effects=_fit_effects(model, cell_sums, hierarchy, prior_weight)
    )


def _sums_per_cell(
    df: DataFrame, values: list[Column], hierarchy: Sequence[str]
) -> DataFrame:
    """Sum cross products of ``[1, *values]`` per cell into ``_sums``, count and totals first."""
    names = [f"_x{i}" for i in range(len(values))]
    renamed = df.select(*cols(hierarchy), *values).toDF(*hierarchy, *names)
    sums = product_sums(["1D", *names]).alias("_sums")
    return checkpoint(renamed.groupBy(*cols(hierarchy)).agg(sums))


def _fit_effects(
    model: AdditiveModel,
    cell_sums: DataFrame,
    hierarchy: Sequence[str],
    prior_weight: float,
) -> list[_Effects]:
    """Fit each hierarchy level to the residuals of the regression and the levels above it."""
    if not hierarchy:
        return []
    count, *feature_sums, target_sum = (
        F.col("_sums")[i] for i in range(len(model.slopes) + 2)
    )
    explained = total([x * b for x, b in zip(feature_sums, model.slopes, strict=True)])
    cells = cell_sums.select(
        *cols(hierarchy),
        count.alias("_rows"),
        (target_sum / count).alias("_wanted"),
        (explained / count + model.intercept).alias("_score"),
    )
    residual_sum = F.sum(F.col("_rows") * (F.col("_wanted") - F.col("_score")))
    effect = (residual_sum / (F.sum("_rows") + prior_weight)).alias("_effect")
    tables, size_bytes = [], measure_bytes(cells)
    for depth in range(1, len(hierarchy) + 1):
        if tables:
            cells = tables[-1].added_to(cells)
        tables.append(
            _Effects(cells.groupBy(*cols(hierarchy[:depth])).agg(effect), size_bytes)
        )
    return tables


def _clip_z_score(z_score: Column) -> Column:
    limit = lit(_MAX_Z_SCORE)
    return greatest(least(z_score, limit), -limit)


def _standardised_features(scales: Mapping[str, _Scale]) -> list[Column]:
    return [
        coalesce(scale.score(col(name)), lit(0.0)) for name, scale in scales.items()
    ]
