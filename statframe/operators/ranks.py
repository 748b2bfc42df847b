"""Exact quantiles and KS statistics without sorting the data or holding a group in one task.

The first pass builds a histogram per group from narrow bins, called cells. Cumulative counts give
each cell's rank range, which identifies the few cells that determine the result. Later passes
subdivide only those cells until each holds one distinct value. Passes shuffle counts, never rows.
Two passes are usually enough, and each additional pass handles 4,096 times more rows. Once the
candidate values are a small fraction of the table, they are materialized for the remaining passes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from statframe import limits
from statframe.functions.names import cols
from statframe.functions.numeric import finite
from statframe.operators.joins import fits_broadcast, join_lookup, table_bytes
from statframe.operators.summary import merge_partial_summaries, with_group_mean
from statframe.sources.workspace import checkpoint, checkpoint_to_parquet

# Definitions 2 and 7 in Hyndman and Fan, "Sample Quantiles in Statistical Packages" (1996).
QuantileRule = Literal["averaged", "interpolated"]

# Quantile a/b is interpolated by ``weight`` between the values at ranks ``lower`` and ``upper``.
# Ranks are 1-based and use integer arithmetic because 0.7 * 90 < 63 in double precision.
_RANKS = {
    "averaged": {
        "lower": "greatest((n_total * a + b - 1) div b, 1)",
        "upper": "least(n_total * a div b + 1, n_total)",
        "weight": "0.5D",
    },
    "interpolated": {
        "lower": "(n_total - 1) * a div b + 1",
        "upper": "((n_total - 1) * a + b - 1) div b + 1",
        "weight": "(n_total - 1) * a % b / b",
    },
}
_BAND_BITS = 8
_NUM_SUBDIVISIONS = 4096
# Materializing up to this fraction of the values is cheaper than another full scan.
_MATERIALIZE_THRESHOLD = 0.25


def exact_summary(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str],
    probabilities: Sequence[float],
    rule: QuantileRule,
) -> DataFrame:
    """Return ``(*by, n, n_missing, mean, stddev, min_value, max_value, quantiles)`` per group.

    ``quantiles`` is an array in the order of ``probabilities``. Its elements are null if all of
    the group's values are missing.
    """
    fractions = _exact_fractions(probabilities)

    def flag_quantile_candidates(cells: DataFrame, _: WindowSpec) -> DataFrame:
        indexed = _with_quantile_index_bounds(cells, probabilities)
        return indexed.withColumn("relevant", expr("passed < reached")).drop(
            "passed", "reached"
        )

    counter = _CellCounter.over(
        df, value, by, {"n": lit(True)}, flag_quantile_candidates
    )
    coarse = counter.first_pass(
        rows=count("*"), mean=avg("value"), variance=var_pop("value")
    )
    coarse = checkpoint(with_group_mean(coarse, counter.keys))

    rank_matches = (
        _with_quantile_index_bounds(counter.narrow(coarse), probabilities)
        .select(
            "*",
            inline(F.slice(fractions, expr("passed + 1"), expr("reached - passed"))),
        )
        .withColumns({name: expr(sql) for name, sql in _RANKS[rule].items()})
        .where("n_before < upper AND n_before + n >= lower")
        .select(*counter.keys, struct("place", "low", "weight").alias("hit"))
    )
    partials = coarse.unionByName(rank_matches, allowMissingColumns=True)
    summary = merge_partial_summaries(partials, counter.keys, hits=collect_list("hit"))
    quantiles = transform(fractions, lambda _, index: _interpolate(index))
    return counter.with_key_names(
        summary.withColumn("quantiles", quantiles).drop("hits")
    )


def compare_distributions(
    df: DataFrame, value: Column | str, by: Sequence[str], in_first: Column
) -> DataFrame:
    """Compare two samples: ``(*by, n_first, n_second, mean_first, mean_second, max_gap)``.

    ``max_gap`` is the group's Kolmogorov-Smirnov statistic: the maximum absolute difference
    between the samples' empirical CDFs. It is null if either sample has no values.
    """
    samples = {"first": in_first, "second": ~in_first}
    cdf_before = [expr(f"try_divide({name}_before, {name}_total)") for name in samples]
    cdf_after = [
        expr(f"try_divide({name}_before + {name}, {name}_total)") for name in samples
    ]
    cdf_gap = F.abs(cdf_after[0] - cdf_after[1])

    def flag_max_gap_candidates(cells: DataFrame, window: WindowSpec) -> DataFrame:
        max_gap = F.max(cdf_gap).over(window)
        if "seen" in cells.columns:
            max_gap = greatest(max_gap, "seen")
        gap_bound = greatest(cdf_after[0] - cdf_before[1], cdf_after[1] - cdf_before[0])
        return cells.withColumn("seen", max_gap).withColumn(
            "relevant", gap_bound >= col("seen")
        )

    counter = _CellCounter.over(df, value, by, samples, flag_max_gap_candidates)
    sums = {
        f"{name}_sum": expr(f"sum(value) FILTER (WHERE in_{name})") for name in samples
    }
    coarse = checkpoint(counter.first_pass(**sums))
    gaps = counter.narrow(coarse, carried=["seen"]).select(
        *counter.keys, cdf_gap.alias("gap")
    )
    partials = coarse.unionByName(gaps, allowMissingColumns=True)
    comparison = partials.groupBy(*counter.keys).agg(
        *(F.sum(name).alias(f"n_{name}") for name in samples),
        *(
            expr(f"try_divide(sum({name}_sum), sum({name})) AS mean_{name}")
            for name in samples
        ),
        F.max("gap").alias("max_gap"),
    )
    return counter.with_key_names(comparison)


@dataclass(frozen=True)
class _CellCounter:
    """Counts the values of disjoint ``samples`` in histogram cells.

    Each cell has its group ``keys``, a ``band``, its min and max (``low`` and ``high``), and three
    counts per sample: in the cell, in preceding cells (``_before``) and in the group (``_total``).
    The ``mark`` callback takes new cells and a window over cells with the same parent, and adds
    the ``relevant`` flag.
    """

    values: DataFrame
    by: Sequence[str]
    keys: Sequence[str]
    samples: Sequence[str]
    mark: Callable[[DataFrame, WindowSpec], DataFrame]

    @classmethod
    def over(
        cls,
        df: DataFrame,
        value: Column | str,
        by: Sequence[str],
        samples: Mapping[str, Column],
        mark: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> _CellCounter:
        keys = [f"key_{index}" for index in range(len(by))]
        values = df.select(*cols(by), finite(value), *samples.values())
        values = values.toDF(*keys, "value", *(f"in_{name}" for name in samples))
        return cls(values.withColumn("band", _band_id()), by, keys, list(samples), mark)

    def with_key_names(self, result: DataFrame) -> DataFrame:
        """Restore the original names of the leading ``keys`` columns."""
        return result.toDF(*self.by, *result.columns[len(self.by) :])

    def first_pass(self, **aggregates: Column) -> DataFrame:
        """Build one cell per group and band, plus one for each group's missing values."""
        extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        cells = self.values.groupBy(*self.keys, "band").agg(
            *self._counts(), *extra_aggs
        )
        window = Window.partitionBy(*self.keys)
        totals = {f"{name}_total": F.sum(name).over(window) for name in self.samples}
        rank_offsets = {
            f"{name}_before": _exclusive_cumsum(name, window) for name in self.samples
        }
        return self.mark(cells.withColumns(totals | rank_offsets), window)

    def narrow(self, coarse: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Subdivide the relevant first-pass cells until each holds one distinct value."""
        sort_limit = limits.SORTED_VALUES.of(coarse.sparkSession)
        counts = [
            f"{name}{suffix}"
            for name in self.samples
            for suffix in ("", "_before", "_total")
        ]
        columns = [*self.keys, "band", "low", "high", *counts, *carried]
        cell_size = expr(" + ".join(self.samples))
        cells = coarse
        values = self.values
        n_values = None
        while True:
            cells = cells.where("relevant").select(*columns)
            resolved = cells.where("low = high")
            pending = (
                cells.where("low < high")
                .withColumn("size", cell_size)
                .drop(*self.samples)
            )
            pending = pending.withColumnsRenamed({"low": "start", "high": "stop"})
            size_stats = pending.agg(F.max("size"), F.sum("size"), table_bytes(pending))
            max_cell_size, n_candidates, pending_bytes = size_stats.collect()[0]
            if max_cell_size is None:
                return resolved
            if max_cell_size <= sort_limit:
                subcells, _ = self._split(values, pending, pending_bytes, sort_limit)
                return resolved.unionByName(subcells.select(*columns))

            n_values = n_values or coarse.agg(F.sum(cell_size)).collect()[0][0]
            if n_candidates <= _MATERIALIZE_THRESHOLD * n_values:
                candidates = self._inside(values, pending, pending_bytes).select(
                    *values.columns
                )
                values = checkpoint_to_parquet(candidates, "candidates")
                n_values = n_candidates
            flagged = self.mark(
                *self._split(values, pending, pending_bytes, sort_limit)
            )
            retained = resolved.withColumn("relevant", lit(True))
            cells = checkpoint(retained.unionByName(flagged.select(*retained.columns)))

    def _inside(
        self, values: DataFrame, cells: DataFrame, cell_bytes: int
    ) -> DataFrame:
        """Inner join each value to the cell whose ``[start, stop]`` range contains it."""
        join_keys = [*self.keys, "band"]
        if fits_broadcast(cells, cell_bytes):
            # Few values match, and a semi join on one integer hash is the fastest prefilter.
            key = xxhash64(*join_keys).alias("cell")
            values = values.select("*", key).join(
                broadcast(cells.select(key)), "cell", "semi"
            )
        joined = join_lookup(values, cells, join_keys, "inner", lookup_bytes=cell_bytes)
        return joined.where("value >= start AND value <= stop")

    def _split(
        self, values: DataFrame, cells: DataFrame, cell_bytes: int, sort_limit: int
    ) -> tuple[DataFrame, WindowSpec]:
        """Recount ``cells``, splitting small ones by value and large ones into equal-width bins."""
        bin_sql = f"floor((value - start) / (stop - start) * {_NUM_SUBDIVISIONS})"
        subcells = (
            self._inside(values, cells, cell_bytes)
            .groupBy(
                *cells.columns,
                expr(f"if(size <= {sort_limit}, value, {bin_sql}) AS piece"),
            )
            .agg(*self._counts())
        )
        parent_window = Window.partitionBy(*self.keys, "start")
        rank_offsets = {
            f"{name}_before": col(f"{name}_before")
            + _exclusive_cumsum(name, parent_window)
            for name in self.samples
        }
        return subcells.withColumns(rank_offsets), parent_window

    def _counts(self) -> list[Column]:
        counts = [
            f"count(value) FILTER (WHERE in_{name}) AS {name}" for name in self.samples
        ]
        return [
            expr(sql) for sql in ("min(value) AS low", "max(value) AS high", *counts)
        ]


def _band_id() -> Column:
    """Hash the value after rounding it to a few significant bits with Veltkamp splitting.

    This gives a bounded number of bands for values of any magnitude without scanning the data.
    The hash is one-to-one on 64 bits and distributes bands evenly over a hash table.
    """
    clamped = "if(abs(value) > 1e290D, signum(value) * 1e290D, value)"
    scaled = f"{clamped} * {2.0 ** (53 - _BAND_BITS) + 1}D"
    return expr(f"xxhash64({scaled} - ({scaled} - {clamped}))")


def _exclusive_cumsum(count_col: str, window: WindowSpec) -> Column:
    running_window = window.orderBy("low").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(count_col).over(running_window) - col(count_col)


def _exact_fractions(probabilities: Sequence[float]) -> Column:
    """Return the probabilities as ascending fractions ``a/b``, with input index ``place``."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"expected probabilities between 0 and 1, not {probabilities}")
    fractions = sorted((_as_fraction(p), i) for i, p in enumerate(probabilities))
    encoded = json.dumps(
        [{"place": i, "a": p.numerator, "b": p.denominator} for p, i in fractions]
    )
    return from_json(lit(encoded), "array<struct<place: int, a: bigint, b: bigint>>")


def _as_fraction(probability: float) -> Fraction:
    return Fraction(probability).limit_denominator(10**6)


def _with_quantile_index_bounds(
    cells: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Add the index range ``[passed, reached)`` of the sorted quantiles each cell may contain.

    Both bounds come from a binary search, so each cell is checked only against its candidates.
    """
    # JSON keeps the list to a single plan node, which matters as every search step repeats it.
    encoded = json.dumps(sorted(float(_as_fraction(p)) for p in probabilities))
    sorted_probs = from_json(lit(encoded), "array<double>")
    cdf_bounds = {
        "passed": expr("(n_before - 2) / greatest(n_total, 1)"),
        "reached": expr("(n_before + n + 2) / greatest(n_total, 1)"),
    }

    def advance_index(name: str, step: int) -> Column:
        is_below = get(sorted_probs, col(name) + (step - 1)) < cdf_bounds[name]
        return col(name) + when(is_below, step).otherwise(0)

    cells = cells.withColumns(dict.fromkeys(cdf_bounds, lit(0)))
    for bit in reversed(range(len(probabilities).bit_length())):
        cells = cells.withColumns(
            {name: advance_index(name, 1 << bit) for name in cdf_bounds}
        )
    return cells


def _interpolate(quantile_index: Column) -> Column:
    neighbours = F.filter("hits", lambda hit: hit["place"] == quantile_index)
    lower = array_min(neighbours)
    upper = array_max(neighbours)
    return lower["low"] + lower["weight"] * (upper["low"] - lower["low"])
