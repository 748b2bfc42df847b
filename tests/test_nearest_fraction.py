"""Rounding to the nearest fraction, checked against a brute-force search."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import pytest

from statframe.operators.fractions import nearest_fraction
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize("max_d", [1, 2, 12])
def test_matches_brute_force_at_and_near_rounding_boundaries(spark, max_d):
    fractions = sorted(
        {Fraction(n, d) for d in range(1, max_d + 1) for n in range(d + 1)}
    )
    boundaries = [*fractions, *((a + b) / 2 for a, b in pairwise(fractions))]
    exact = [
        float(whole + boundary) for whole in (0, 61, 2**51) for boundary in boundaries
    ]
    adjacent = [
        math.nextafter(value, toward)
        for value in exact
        for toward in (-math.inf, math.inf)
    ]
    values = [
        *exact,
        *adjacent,
        None,
        math.nan,
        math.inf,
        -0.0,
        2.0**53 - 1,
        2.0**53,
        1e300,
    ]

    def find_nearest(value: float | None) -> tuple:
        if value is None or not 0 <= value < 2**53:
            return None, None, None
        nearest = min(fractions, key=lambda fraction: abs(value % 1 - float(fraction)))
        return math.floor(value) + int(nearest), *(nearest % 1).as_integer_ratio()

    df = spark.createDataFrame(list(enumerate(values)), "place long, x double")
    expected = [(index, *find_nearest(value)) for index, value in enumerate(values)]
    assert_rows_equal(nearest_fraction(df, "x", max_d).drop("x"), expected)
