"""Sufficient statistics for least squares: counts, means and scatter matrices.

The scatter of two columns is the sum of the products of their deviations from their means. A
constant column has a scatter of exactly zero, with no floating-point error, so columns with
fewer than two distinct values can be detected from the matrix alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from statframe.functions.names import cols, quoted
from statframe.operators.missing import drop_incomplete_rows

# Sums are recomputed about the mean if cancellation reduces precision by more than this factor.
_MAX_CANCELLATION = 1e3
# More columns need over 100 sums, at which point Spark disables codegen for the aggregate.
_MAX_SQL_COLUMNS = 12


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, column means and scatter matrix. Merge moments of disjoint rows with ``+``."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))

    @classmethod
    def from_row(cls, row: Row) -> Moments:
        """Build moments from one output row of :func:`group_moments`."""
        if row.n == 0:
            return cls.empty(len(row.mean))
        return cls(row.n, np.array(row.mean), np.array(row.scatter))

    @classmethod
    def from_sums(cls, products: Sequence[float], origin: np.ndarray) -> Moments:
        """Build moments from :func:`product_sums` of 1 and the columns centred on ``origin``."""
        sums = to_symmetric_matrix(products, len(origin) + 1)
        n = int(sums[0, 0])
        if n == 0:
            return cls.empty(len(origin))
        offset = sums[0, 1:] / n
        return cls(n, origin + offset, sums[1:, 1:] - n * np.outer(offset, offset))

    def lost_digits_about(self, origin: np.ndarray) -> bool:
        """Check whether ``origin`` is so far from the mean that sums about it lose precision."""
        cancellation = self.n * (self.mean - origin) ** 2
        return bool((cancellation > _MAX_CANCELLATION * np.diag(self.scatter)).any())

    def __add__(self, other: Moments) -> Moments:
        if self.n == 0 or other.n == 0:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        between = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            n, self.mean + delta * (other.n / n), self.scatter + other.scatter + between
        )

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at ``indices``, in the given order."""
        indices = list(indices)
        return Moments(
            self.n, self.mean[indices], self.scatter[np.ix_(indices, indices)]
        )

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        scale = np.sqrt(np.diag(self.scatter))
        scale = np.where(scale > 0, scale, np.nan)
        matrix = np.clip(self.scatter / np.outer(scale, scale), -1, 1)
        np.fill_diagonal(matrix, scale / scale)
        return matrix


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of ``columns``, skipping rows where any of them is missing."""
    return expression_moments(drop_incomplete_rows(df, columns), cols(columns))


def expression_moments(df: DataFrame, expressions: Sequence[Column]) -> Moments:
    """Compute the moments of expressions that are finite in every row, normally in one pass.

    Plain sums of products support codegen for many more columns than ``covar_pop`` does.
    Values are centred on the first row to avoid catastrophic cancellation when means are large.
    """
    values_df = df.select(*expressions).toDF(
        *(f"_x{i}" for i in range(len(expressions)))
    )
    first_row = values_df.first()
    if first_row is None:
        return Moments.empty(len(expressions))
    origin = np.array(first_row, dtype=float)
    moments = _moments_about(values_df, origin)
    return (
        _moments_about(values_df, moments.mean)
        if moments.lost_digits_about(origin)
        else moments
    )


def group_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the ``mean``, ``low``, ``high`` and ``scatter`` arrays for each group.

    Incomplete rows are skipped. This is a single aggregation with fixed-size state per group, so
    it also supports streaming DataFrames.
    """
    indices = range(len(columns))
    aggregates = ["count(*) AS n"]
    for i in indices:
        aggregates += [
            f"avg(_x{i}) AS _m{i}",
            f"min(_x{i}) AS _lo{i}",
            f"max(_x{i}) AS _hi{i}",
        ]
        aggregates += [f"covar_pop(_x{i}, _x{j}) AS _c{i}_{j}" for j in indices[i:]]

    def scatter_sql(i: int, j: int) -> str:
        return f"if(_lo{i} < _hi{i} AND _lo{j} < _hi{j}, n * _c{min(i, j)}_{max(i, j)}, 0D)"

    casts = (
        f"double({quoted(name)}) AS _x{index}" for index, name in enumerate(columns)
    )
    values_df = drop_incomplete_rows(df, columns).selectExpr(*map(quoted, by), *casts)
    grouped_df = values_df.groupBy(*cols(by)).agg(*map(expr, aggregates))
    return grouped_df.selectExpr(
        *map(quoted, by),
        "n",
        _array(f"if(_lo{i} < _hi{i}, _m{i}, _lo{i})" for i in indices) + " AS mean",
        _array(f"_lo{i}" for i in indices) + " AS low",
        _array(f"_hi{i}" for i in indices) + " AS high",
        _array(_array(scatter_sql(i, j) for j in indices) for i in indices)
        + " AS scatter",
    )


def mean_of(place: int) -> Column:
    """Return the mean at index ``place`` in the output of :func:`group_moments`."""
    return col("mean")[place]


def scatter_entry(row: int, column: int) -> Column:
    """Return one entry of the scatter matrix in the output of :func:`group_moments`."""
    return col("scatter")[row][column]


@dataclass(frozen=True)
class PooledMoments:
    """Moments pooled across groups, with within-group and total scatter."""

    groups: int
    within: Moments
    total: Moments


def pool_groups(groups_df: DataFrame, n_columns: int) -> PooledMoments:
    """Pool :func:`group_moments` output over any number of groups. Scans ``groups_df`` twice."""
    indices = range(n_columns)
    mean_sql = _array(f"sum(n * mean[{i}]) / sum(n)" for i in indices)
    within_sql = _array(
        _array(f"sum(scatter[{i}][{j}])" for j in indices) for i in indices
    )
    varies_sql = _array(f"min(low[{i}]) < max(high[{i}])" for i in indices)
    sums = groups_df.selectExpr(
        "count(*)", "sum(n)", mean_sql, within_sql, varies_sql
    ).collect()[0]
    n_groups, n, mean, within, varies = sums
    if not n_groups:
        return PooledMoments(0, Moments.empty(n_columns), Moments.empty(n_columns))

    deviations = [f"(mean[{i}] - {mean[i]!r}D)" for i in indices]
    between_sql = _array(
        _array(f"sum(n * {a} * {b})" for b in deviations) for a in deviations
    )
    between = np.array(groups_df.selectExpr(between_sql).collect()[0][0]) * np.outer(
        varies, varies
    )
    mean, within = np.array(mean), np.array(within)
    return PooledMoments(
        n_groups, Moments(n, mean, within), Moments(n, mean, within + between)
    )


def product_sums(factors: Sequence[str], weight: str = "1") -> Column:
    """Sum the weighted pairwise products of SQL ``factors``. See :func:`to_symmetric_matrix`."""
    pairs = [(a, b) for i, a in enumerate(factors) for b in factors[i:]]
    return expr(_array(f"sum({weight} * {a} * {b})" for a, b in pairs))


def to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Expand the upper triangle returned by :func:`product_sums` into a symmetric matrix."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _moments_about(df: DataFrame, origin: np.ndarray) -> Moments:
    offsets = zip(df.columns, origin.tolist(), strict=True)
    centred_df = df.selectExpr(
        "1D AS one", *(f"{c} - {offset!r}D AS {c}" for c, offset in offsets)
    )
    if len(origin) <= _MAX_SQL_COLUMNS:
        products = centred_df.agg(product_sums(centred_df.columns)).collect()[0][0]
    else:
        products = _product_sums_by_blas(centred_df)
    return Moments.from_sums(products, origin)


def _product_sums_by_blas(df: DataFrame) -> list[float]:
    """Compute :func:`product_sums` for a wide DataFrame by summing per-partition Gram matrices."""
    n_columns = len(df.columns)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_columns, n_columns))
        for batch in batches:
            block = np.stack([column.to_numpy() for column in batch.columns])
            sums += block @ block.T
        upper_triangle = sums[np.triu_indices(n_columns)]
        yield pa.record_batch(
            {"place": np.arange(len(upper_triangle)), "part": upper_triangle}
        )

    partials_df = df.mapInArrow(compute_partial_sums, "place bigint, part double")
    return [
        product
        for _, product in sorted(partials_df.groupBy("place").sum("part").collect())
    ]


def _array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"
