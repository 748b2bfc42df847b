"""Per-group linear regression.

Groups are aggregated to their moments before the shuffle and solved with column expressions, so
fitting scales to any number or size of groups. A group that cannot be fitted never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from statframe.functions.distributions import t_critical
from statframe.functions.names import cols
from statframe.functions.numeric import total
from statframe.models.linear import NEGLIGIBLE_VARIANCE_RATIO
from statframe.models.moments import group_moments, mean_of, scatter_entry

COLLINEAR_DETERMINANT = 1e-9


def line_sse() -> Column:
    """Compute the line's SSE from ``(x, y)`` moments, or the SSE about the mean for constant x."""
    explained = try_divide(
        scatter_entry(0, 1) * scatter_entry(0, 1), scatter_entry(0, 0)
    )
    return _zero_negligible_sse(
        scatter_entry(1, 1) - coalesce(explained, lit(0.0)), scatter_entry(1, 1)
    )


def fit_by_group(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fit a line per group and return ``(*by, n, slope, intercept, r2)``.

    The last three columns are null if x is constant. ``r2`` is also null if y is constant.
    """
    r2 = try_divide(col("slope") * scatter_entry(0, 1), scatter_entry(1, 1))
    capped_r2 = when(r2 > 1, 1.0).otherwise(r2).alias("r2")
    return fit_lines_by_group(df, x, y, by).select(
        *cols(by), "n", "slope", "intercept", capped_r2
    )


def fit_lines_by_group(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Return the moments of ``(x, y)`` per group, with the fitted ``slope`` and ``intercept``."""
    slope = try_divide(scatter_entry(0, 1), scatter_entry(0, 0))
    coefficients = {"slope": slope, "intercept": mean_of(1) - slope * mean_of(0)}
    return group_moments(df, [x, y], by).withColumns(coefficients)


def evaluate_lines_on_grid(lines: DataFrame, points: int) -> DataFrame:
    """Evaluate each line from :func:`fit_lines_by_group` on an evenly spaced grid.

    Adds the grid index ``point_no``, the x value ``_at`` and the fitted value ``fit``.
    """
    if points < 2:
        raise ValueError(f"a line needs at least two points, not {points}")
    x_min, x_max = col("low")[0], col("high")[0]
    return (
        lines.where(col("slope").isNotNull())
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("_at", x_min + (x_max - x_min) * (col("point_no") / (points - 1)))
        .withColumn("fit", mean_of(1) + col("slope") * (col("_at") - mean_of(0)))
    )


def trend_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    points: int = 100,
    level: float = 0.95,
) -> DataFrame:
    """Compute each group's regression line and classical confidence band over its range of x.

    Returns ``(*by, point_no, n, slope, intercept, <x>, fit, se_fit, band_low, band_high)``.
    The last three columns are null for a group of two rows.
    """
    n = col("n")
    fit = col("fit")
    dx = col("_at") - mean_of(0)
    lines = fit_lines_by_group(df, x, y, by).withColumns(
        {
            "variance": when(n > 2, line_sse() / (n - 2)),
            "critical": t_critical(level, n - 2),
        }
    )
    se_fit = sqrt(col("variance") * (1 / n + dx * dx / scatter_entry(0, 0)))
    margin = col("critical") * col("se_fit")
    band = evaluate_lines_on_grid(lines, points).withColumn("se_fit", se_fit)
    return band.select(
        *cols([*by, "point_no", "n", "slope", "intercept"]),
        col("_at").alias(x),
        fit,
        "se_fit",
        (fit - margin).alias("band_low"),
        (fit + margin).alias("band_high"),
    )


def fit_models_by_group(
    df: DataFrame, target: str, predictors: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fit a multiple regression per group.

    Returns ``(*by, n, status, intercept, b_<predictor>..., sigma, r2)``. ``status`` is ``too_few``
    if there are no residual degrees of freedom, ``collinear`` if the determinant of the predictor
    correlation matrix is below ``COLLINEAR_DETERMINANT``, and ``ok`` otherwise.
    """
    p = len(predictors)
    matrix = col("_matrix")
    determinant = col("_determinant")
    n = col("n")
    groups = group_moments(df, [*predictors, target], by).withColumns(
        {"_matrix": col("scatter"), "_determinant": lit(1.0)}
    )
    for pivot in range(p):
        unexplained = try_divide(matrix[pivot][pivot], scatter_entry(pivot, pivot))
        groups = groups.withColumns(
            {
                "_matrix": _gauss_jordan_step(matrix, pivot),
                "_determinant": determinant * unexplained,
            }
        )

    status = (
        when(n < p + 2, "too_few")
        .when(determinant >= COLLINEAR_DETERMINANT, "ok")
        .otherwise("collinear")
    )
    slopes = [matrix[i][p] for i in range(p)]
    sse = _zero_negligible_sse(matrix[p][p], scatter_entry(p, p))
    results = {
        "intercept": mean_of(p) - total([b * mean_of(i) for i, b in enumerate(slopes)]),
        **{f"b_{name}": slope for name, slope in zip(predictors, slopes, strict=True)},
        "sigma": sqrt(sse / (n - p - 1)),
        "r2": 1 - try_divide(sse, scatter_entry(p, p)),
    }
    is_ok = col("status") == "ok"
    result_cols = [when(is_ok, value).alias(name) for name, value in results.items()]
    return groups.withColumn("status", status).select(
        *cols(by), n, "status", *result_cols
    )


def _gauss_jordan_step(matrix: Column, pivot: int) -> Column:
    """Apply one Gauss-Jordan elimination step to an array of arrays. A zero pivot gives nulls."""
    pivot_row = transform(
        matrix[pivot], lambda value: try_divide(value, matrix[pivot][pivot])
    )

    def reduce_row(row: Column, index: Column) -> Column:
        eliminated = zip_with(
            row, pivot_row, lambda x, pivot_x: x - row[pivot] * pivot_x
        )
        return when(index == pivot, pivot_row).otherwise(eliminated)

    return transform(matrix, reduce_row)


def _zero_negligible_sse(sse: Column, sst: Column) -> Column:
    return when(sse > NEGLIGIBLE_VARIANCE_RATIO * sst, sse).otherwise(0.0)
