"""Design matrix moments for categorical predictors, computed without one-hot encoding.

An indicator's moments follow from its level's count and means, and from its co-occurrence counts
with the levels of other factors. The cost per row is therefore independent of the number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import StringType

from statframe.functions.names import col, cols
from statframe.models.formula import Term
from statframe.models.moments import Moments, expression_moments
from statframe.operators.missing import drop_incomplete_rows


class Design(NamedTuple):
    """The ``moments`` of the ``terms`` followed by the target, and each factor's baseline level."""

    terms: tuple[Term, ...]
    baselines: tuple[Term, ...]
    moments: Moments


def design_moments(df: DataFrame, predictors: Sequence[str], target: str) -> Design:
    """Compute moments over complete rows: one pass for numeric columns and one for all factors."""
    complete_df = drop_incomplete_rows(df, [*predictors, target])
    factors = [
        name for name in predictors if isinstance(df.schema[name].dataType, StringType)
    ]
    numeric_cols = [*(name for name in predictors if name not in factors), target]
    moments = expression_moments(complete_df, cols(numeric_cols))
    if not (factors and moments.n):
        return Design(tuple(map(Term, numeric_cols[:-1])), (), moments)

    levels, moments = _with_indicators(complete_df, factors, numeric_cols, moments)
    index = {term: i for i, term in enumerate([*map(Term, numeric_cols), *levels])}
    terms, baselines = [], []
    for name in predictors:
        factor_levels = sorted(
            (t for t in levels if t.column == name), key=lambda t: t.level
        )
        baselines += factor_levels[:1]
        terms += factor_levels[1:] if name in factors else [Term(name)]
    order = [index[term] for term in (*terms, Term(target))]
    return Design(tuple(terms), tuple(baselines), moments.select(order))


def _with_indicators(
    df: DataFrame, factors: Sequence[str], numeric_cols: Sequence[str], moments: Moments
) -> tuple[list[Term], Moments]:
    """Return all factor levels and the numeric ``moments`` extended with an indicator per level."""
    groupings = [
        cols(names) for size in (1, 2) for names in combinations(factors, size)
    ]
    sum_exprs = [
        F.sum(col(name) - mean)
        for name, mean in zip(numeric_cols, moments.mean.tolist())
    ]
    grouped = df.groupingSets(groupings, *cols(factors)).agg(
        F.count("*"), array(*sum_exprs)
    )
    cells = [
        (
            [Term(*pair) for pair in zip(factors, values) if pair[1] is not None],
            count,
            sums,
        )
        for *values, count, sums in grouped.collect()
    ]
    levels, counts, cross_scatter = zip(
        *((key[0], n, sums) for key, n, sums in cells if len(key) == 1)
    )
    index = {term: i for i, term in enumerate(levels)}
    counts = np.array(counts, float)
    joint_counts = np.zeros((len(levels), len(levels)))
    for key, count, _ in cells:
        joint_counts[index[key[0]], index[key[-1]]] = joint_counts[
            index[key[-1]], index[key[0]]
        ] = count

    cross_scatter = np.array(cross_scatter)
    level_scatter = joint_counts - np.outer(counts, counts) / moments.n
    scatter = np.block(
        [[moments.scatter, cross_scatter.T], [cross_scatter, level_scatter]]
    )
    return list(levels), Moments(
        moments.n, np.append(moments.mean, counts / moments.n), scatter
    )
