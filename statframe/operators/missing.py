"""Missing values. Throughout the library a number is missing if it is null, NaN or infinite."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    expr,
    isnan,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from statframe.functions.names import col, quoted
from statframe.functions.numeric import finite

_MAX_DOUBLE_SQL = f"{sys.float_info.max!r}D"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a pushdown-compatible predicate for rows with no missing values in ``columns``."""
    float_columns = _floating_columns(df)
    predicates = [f"{quoted(name)} IS NOT NULL" for name in columns] + [
        f"{quoted(name)} >= -{_MAX_DOUBLE_SQL} AND {quoted(name)} <= {_MAX_DOUBLE_SQL}"
        for name in columns
        if name in float_columns
    ]
    return expr(" AND ".join(predicates))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.where(is_complete(df, columns))


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns(
        {
            name: when(finite(name).isNotNull(), col(name))
            for name in _floating_columns(df)
        }
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, leaving infinite values unchanged."""
    return df.withColumns(
        {name: when(~isnan(col(name)), col(name)) for name in _floating_columns(df)}
    )


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by missing-value pattern across the numeric ``columns``.

    Returns one row per observed pattern, with ``missing`` (an array of column names), ``n_rows``
    and ``pct`` (the percentage of all rows).
    """
    missing_flags = [finite(name).isNull().alias(name) for name in columns]
    counts = df.groupBy(*missing_flags).agg(count("*").alias("n_rows"))
    missing_names = array(*(when(col(name), name) for name in columns))
    return counts.select(
        array_compact(missing_names).alias("missing"),
        "n_rows",
        try_divide(F.col("n_rows") * 100.0, lit(df.count())).alias("pct"),
    )


def _floating_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
