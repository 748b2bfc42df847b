"""Regression evaluation metrics.

``r2`` here is the squared Pearson correlation between actual and predicted values. On
out-of-sample data, that is not the same as ``1 - SSE / SST``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from statframe.functions.names import cols
from statframe.functions.numeric import finite


def accuracy(
    df: DataFrame, actual: Column | str, predicted: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, n, bias, mae, rmse, r2)`` over the rows where both values are finite.

    Errors are actual minus predicted. ``r2`` is null if either column is constant. Streaming
    DataFrames are supported.
    """
    act, prd = col("_act"), col("_prd")
    pairs = df.select(
        *cols(by), finite(actual).alias("_act"), finite(predicted).alias("_prd")
    )
    error = act - prd
    covariance = covar_pop(act, prd)
    both_vary = (F.min(act) < F.max(act)) & (F.min(prd) < F.max(prd))
    r2 = try_divide(covariance * covariance, var_pop(act) * var_pop(prd))
    return (
        pairs.where(act.isNotNull() & prd.isNotNull())
        .groupBy(*cols(by))
        .agg(
            count("*").alias("n"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            when(both_vary, least(r2, lit(1.0))).alias("r2"),
        )
    )


def holdout_r2(
    df: DataFrame, actual: Column | str, predicted: Column | str
) -> float | None:
    """Return the ``r2`` of :func:`accuracy` over the whole DataFrame."""
    return accuracy(df, actual, predicted).select("r2").collect()[0][0]
