"""Aggregations that prepare data for histograms, heat maps and bubble charts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    floor,
    lit,
    map_from_entries,
    sqrt,
    struct,
    when,
)

from statframe.functions.names import col, cols
from statframe.functions.numeric import finite
from statframe.operators.missing import drop_incomplete_rows
from statframe.operators.relational import melt
from statframe.sources.local import from_local
from statframe.sources.workspace import checkpoint_to_parquet


@dataclass(frozen=True)
class Axis:
    """Equal-width bins from a column's minimum to its maximum, which falls in the last bin."""

    column: str
    least: float
    greatest: float
    bins: int

    def bin_no(self) -> Column:
        """Return the zero-based bin index of the column's value, or null if it is missing."""
        value = finite(self.column)
        value_range = (self.greatest - self.least) or 1.0
        bin_index = floor((value - self.least) * self.bins / value_range)
        return when(value.isNotNull(), F.least(bin_index, lit(self.bins - 1))).cast(
            "int"
        )

    def edge(self, bin_no: Column | int) -> Column | float:
        """Return the lower edge of the given bin."""
        return self.least + bin_no * (self.greatest - self.least) / self.bins


def measure_axes(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> list[Axis]:
    """Compute an axis for each column that has finite values, in one pass.

    Defaults to Sturges' rule: ``ceil(log2(m)) + 1`` bins for m values. Constant columns get one.
    """
    if bins is not None and bins < 1:
        raise ValueError(f"bins must be positive, not {bins}")
    stats = [
        struct(F.count(value), F.min(value), F.max(value))
        for value in map(finite, columns)
    ]
    axes = []
    for name, (count, minimum, maximum) in zip(
        columns, df.agg(*stats).collect()[0], strict=True
    ):
        if count:
            n_bins = bins or (count - 1).bit_length() + 1
            axes.append(
                Axis(name, minimum, maximum, n_bins if minimum < maximum else 1)
            )
    return axes


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    bins: int | None = None,
) -> DataFrame:
    """Return ``(*by, variable, bin_no, lo, hi, n, pct)`` for every bin, including empty bins.

    All groups share a column's bins, and ``pct`` is relative to the group's total for that column.
    """
    axes = measure_axes(df, columns, bins) or [Axis(columns[0], 0.0, 0.0, 1)]
    edges_df = from_local(
        df.sparkSession,
        [
            (index, axis.column, bin_no, axis.edge(bin_no), axis.edge(bin_no + 1))
            for index, axis in enumerate(axes)
            for bin_no in range(axis.bins)
        ],
        "_place int, variable string, bin_no int, lo double, hi double",
    )
    bin_counts_df = (
        melt(df, [axis.bin_no() for axis in axes], by)
        .where(F.col("value").isNotNull())
        .groupBy(*cols(by), F.col("variable").alias("_place"), "value")
        .agg(F.count("*").alias("n"))
    )
    group_counts_df = bin_counts_df.groupBy(*cols(by), "_place").agg(
        map_from_entries(collect_list(struct("value", "n"))).alias("_counts"),
        F.sum("n").alias("_total"),
    )
    n = coalesce(F.col("_counts")[F.col("bin_no")], lit(0))
    # Safe to broadcast: the edges have one row per column and bin, regardless of input size.
    return group_counts_df.join(broadcast(edges_df), "_place").select(
        *cols(by),
        *edges_df.columns[1:],
        n.alias("n"),
        (100.0 * n / F.col("_total")).alias("pct"),
    )


def heatmap(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), bins: int | None = None
) -> DataFrame:
    """Count rows per non-empty grid cell, skipping rows missing x or y. Groups share the grid.

    Returns ``by``, ``<x>_bin``, ``<y>_bin``, the edges ``<x>_lo`` to ``<y>_hi``, and ``n``.
    """
    complete_df = drop_incomplete_rows(df, [x, y])
    axes = measure_axes(complete_df, [x, y], bins) or [
        Axis(name, 0.0, 0.0, 1) for name in (x, y)
    ]
    bin_keys, edges = {}, {}
    for axis in axes:
        name = f"{axis.column}_bin"
        bin_keys[name] = axis.bin_no().alias(name)
        edges[f"{axis.column}_lo"] = axis.edge(col(name))
        edges[f"{axis.column}_hi"] = axis.edge(col(name) + 1)
    cells_df = complete_df.groupBy(*cols(by), *bin_keys.values()).agg(
        F.count("*").alias("n")
    )
    return cells_df.withColumns(edges).select(*cols([*by, *bin_keys, *edges]), "n")


def with_radius(
    df: DataFrame, size: str, radii: tuple[float, float] = (3.0, 12.0)
) -> DataFrame:
    """Add a ``radius`` in the range ``radii``, scaled so that area is linear in ``size``.

    If all sizes are equal, every bubble gets the maximum radius.
    """
    min_size, max_size = df.agg(F.min(col(size)), F.max(col(size))).collect()[0]
    min_radius, max_radius = radii
    scale = (
        lit(1.0)
        if min_size == max_size
        else (col(size) - min_size) / (max_size - min_size)
    )
    return df.withColumn(
        "radius", sqrt(min_radius**2 + (max_radius**2 - min_radius**2) * scale)
    )


def bubble_table(
    df: DataFrame,
    x: str,
    y: str,
    size: Column,
    label: Column | str | None = None,
    radii: tuple[float, float] = (3.0, 12.0),
) -> DataFrame:
    """Return one bubble per distinct point: ``(x, y, n_rows, size, label, radius)``.

    ``size`` must be an aggregate expression. Each bubble gets the minimum ``label`` of its rows.
    """
    bubbles_df = df.groupBy(col(x), col(y)).agg(
        F.count("*").alias("n_rows"),
        size.alias("size"),
        (lit(None).cast("string") if label is None else F.min(col(label))).alias(
            "label"
        ),
    )
    return with_radius(checkpoint_to_parquet(bubbles_df, "bubbles"), "size", radii)
