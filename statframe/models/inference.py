"""Regression summary tables: coefficient tests, confidence limits and analysis of variance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from statframe.functions.distributions import f_p_value, t_critical, t_p_value
from statframe.functions.names import quoted
from statframe.models.linear import LinearModel, LeastSquaresSolution
from statframe.sources.local import from_local

ESTIMATE_SCHEMA = "term string, estimate double, std_error double"

# Maps each row of the estimates table to its source column in the coefficient table.
_STATISTICS = {
    "estimate": "estimate",
    "std_error": "std_error",
    "t_value": "t_value",
    "p_value": "p_value",
    "lower": "limit_low",
    "upper": "limit_high",
}


def with_t_tests(
    estimates_df: DataFrame, fit: LeastSquaresSolution, level: float | None = None
) -> DataFrame:
    """Add ``t_value``, ``p_value``, confidence limits (if ``level`` is given) and ``n``."""
    estimate = col("estimate")
    std_error = col("std_error")
    dof = lit(fit.df_error)
    t_value = try_divide(estimate, std_error)
    columns = {"t_value": t_value, "p_value": t_p_value(t_value, dof)}
    if level is not None:
        margin = t_critical(level, dof) * std_error
        columns |= {"limit_low": estimate - margin, "limit_high": estimate + margin}
    return estimates_df.withColumns({**columns, "n": lit(fit.n).cast("long")})


def coef_table(
    spark: SparkSession, model: LinearModel, level: float | None = None
) -> DataFrame:
    """Return one row per term: its estimate, standard error and :func:`with_t_tests` columns."""
    rows = zip(model.names, model.estimates, model.std_errors, strict=True)
    return with_t_tests(from_local(spark, rows, ESTIMATE_SCHEMA), model.solution, level)


def estimates_table(
    spark: SparkSession, model: LinearModel, level: float = 0.95
) -> DataFrame:
    """Transpose :func:`coef_table`: one row per ``statistic``, a column per term, and ``sigma``."""
    terms = coef_table(spark, model, level).collect()
    rows = [
        (statistic, *(term[column] for term in terms), model.solution.sigma)
        for statistic, column in _STATISTICS.items()
    ]
    term_fields = ", ".join(f"{quoted(term.term)} double" for term in terms)
    return from_local(spark, rows, f"statistic string, {term_fields}, sigma double")


def fit_stats(spark: SparkSession, fit: LeastSquaresSolution) -> DataFrame:
    """Return one row with the sums of squares, ``sigma``, R squared and the overall F-test."""
    df_model = fit.n - 1 - fit.df_error
    ssr = fit.sst - fit.sse
    adj_r2 = None if fit.r2 is None else 1 - (1 - fit.r2) * (fit.n - 1) / fit.df_error
    f_value = ssr / df_model / fit.sigma**2 if df_model and fit.sse else None
    row = (
        fit.n,
        df_model,
        fit.df_error,
        ssr,
        fit.sse,
        fit.sst,
        fit.sigma,
        fit.r2,
        adj_r2,
        f_value,
    )
    stats_df = from_local(
        spark,
        [row],
        "n bigint, df_model bigint, df_error bigint, ssr double, sse double, sst double, "
        "sigma double, r2 double, adj_r2 double, f_value double",
    )
    return stats_df.withColumn(
        "f_p_value", f_p_value("f_value", "df_model", "df_error")
    )
