"""Numeric column expressions for missing values and exact integer arithmetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, expr, lit, when
from pyspark.sql.types import LongType

from statframe.functions.names import col

_MIN_LONG = -(2**63)


def finite(value: Column | str) -> Column:
    """Cast the value to double, returning null if it is null, NaN or infinite."""
    number = col(value).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(number) < math.inf, number)


def gcd(a: Column | str, b: Column | str) -> Column:
    """Return the greatest common divisor of the absolute values, or 0 if both are zero.

    The result is null if either input is null or -2^63, whose absolute value overflows a long.
    Spark has no built-in GCD, and Euclid's algorithm as an interpreted fold is over ten times
    slower than NumPy on Arrow batches. Like any UDF, this cannot be used inside the lambda of a
    higher-order function.
    """

    @arrow_udf(LongType())
    def gcd_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            np.gcd(left.fill_null(0).to_numpy(), right.fill_null(0).to_numpy())
        )

    a, b = col(a).cast("long"), col(b).cast("long")
    return when((a != _MIN_LONG) & (b != _MIN_LONG), gcd_udf(a, b))


def exact_quotient(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide integers, truncating towards zero. Unlike ``/``, this keeps full 64-bit precision."""
    return call_function("div", col(dividend), col(divisor))


def total(columns: Sequence[Column]) -> Column:
    """Sum the columns as a balanced binary tree to limit expression depth."""
    if len(columns) <= 1:
        return columns[0] if columns else lit(0.0)
    middle = len(columns) // 2
    return total(columns[:middle]) + total(columns[middle:])


def double_array(values: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one JVM call instead of one per value."""
    return expr("array(" + ", ".join(f"{float(value)!r}D" for value in values) + ")")
