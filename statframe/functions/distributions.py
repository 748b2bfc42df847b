"""Student's t and F distributions as column expressions, so tests scale to any number of groups."""

from __future__ import annotations

from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import get, java_method, least, lit, when

from statframe.functions.names import col
from statframe.functions.numeric import double_array

MIN_P_VALUE = 1e-16

_BETA = "org.apache.commons.math3.special.Beta"
# Above this df, tail probabilities change by less than the double-precision evaluation error.
_ASYMPTOTIC_DF = 1e9
# Quantiles are solved numerically up to this df. Above it, a 1/df series is accurate to ten digits.
_MAX_TABULATED_DF = 200


def f_p_value(
    f: Column | str, df_model: Column | str, df_error: Column | str
) -> Column:
    """Return the upper-tail p-value of an F statistic: 0 below ``MIN_P_VALUE``, null if undefined."""
    f = col(f)
    df_model = col(df_model)
    df_error = col(df_error)
    df = least(df_error.cast("double"), lit(_ASYMPTOTIC_DF))
    beta_args = (df / (df + df_model * f), df / 2, df_model / 2)
    tail_prob = java_method(lit(_BETA), lit("regularizedBeta"), *beta_args).cast(
        "double"
    )
    p_value = when(tail_prob < MIN_P_VALUE, 0.0).otherwise(tail_prob)
    return when((f >= 0) & (df_model > 0) & (df_error > 0), p_value)


def t_p_value(t: Column | str, df: Column | str) -> Column:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_p_value(col(t) * col(t), lit(1), df)


def t_critical(level: float, df: Column | str) -> Column:
    """Return the two-sided critical t value at confidence ``level``, or null if ``df`` < 1."""
    if not 0 < level < 1:
        raise ValueError(f"level must lie strictly between 0 and 1, not {level}")
    df = col(df)
    table = double_array(_critical_value_table(level))
    series = lit(0.0)
    for coefficient in reversed(_series_coefficients(level)):
        series = series / df + coefficient
    return when(df > _MAX_TABULATED_DF, series).when(
        df >= 1, get(table, df.cast("int") - 1)
    )


@cache
def _critical_value_table(level: float) -> tuple[float, ...]:
    """Compute critical values for 1 to ``_MAX_TABULATED_DF`` degrees of freedom.

    With ``t = sqrt(df) * tan(angle)`` the density is proportional to ``cos(angle)^(df-1)``.
    Its integral is concave, so Newton's method converges from below without overshooting.
    """
    df = np.arange(1, _MAX_TABULATED_DF + 1)
    nodes, weights = np.polynomial.legendre.leggauss(96)

    def integrate_density(angle: np.ndarray) -> np.ndarray:
        densities = np.cos(np.outer(angle, (nodes + 1) / 2)) ** (df[:, None] - 1)
        return densities @ weights * angle / 2

    target_area = level * integrate_density(np.full(df.size, np.pi / 2))
    angle = np.zeros(df.size)
    for _ in range(40):
        angle += (target_area - integrate_density(angle)) / np.cos(angle) ** (df - 1)
    return tuple((np.sqrt(df) * np.tan(angle)).tolist())


def _series_coefficients(level: float) -> list[float]:
    """Return Fisher's 1/df series coefficients for the t quantile (Abramowitz and Stegun 26.7.5)."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]
