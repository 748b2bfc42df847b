"""Order-dependent aggregates over groups of any size.

A window partitioned by document would send a very large document to a single task. Instead, rows
are split into blocks by position, each block is processed independently, and one summary row per
block propagates state between blocks. The summaries are processed recursively until they fit in
one block.

Group keys and positions must be non-null, and their combination must be unique.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from statframe import limits
from statframe.functions.names import col, cols
from statframe.functions.numeric import exact_quotient


@dataclass(frozen=True)
class AssociativeAggregate:
    """An associative aggregate and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


MAX_AGGREGATE = AssociativeAggregate(F.max, F.greatest)
SUM_AGGREGATE = AssociativeAggregate(F.sum, lambda a, b: coalesce(a + b, a, b))


@dataclass(frozen=True)
class Ordering:
    """Grouping keys (``by``) and an integer sort column (``position``) with known bounds."""

    by: tuple[str, ...]
    position: str
    least: int
    greatest: int
    block_size: int

    @classmethod
    def measure(cls, df: DataFrame, by: Sequence[str], position: str) -> Ordering:
        """Scan the position column once for its min and max, which bound the group size."""
        min_pos, max_pos = df.agg(F.min(col(position)), F.max(col(position))).collect()[
            0
        ]
        block_size = max(limits.BLOCK_ROWS.of(df.sparkSession), 2)
        return cls(tuple(by), position, min_pos or 0, max_pos or 0, block_size)

    @property
    def fits_one_block(self) -> bool:
        """Whether every group is small enough for a single task."""
        return self.greatest - self.least < self.block_size

    @property
    def block(self) -> Column:
        """The block index of each row."""
        return exact_quotient(self.position, lit(self.block_size))

    @property
    def of_blocks(self) -> Ordering:
        """The block-level ordering, which uses the block index as its position."""
        bounds = (
            math.trunc(Fraction(pos, self.block_size))
            for pos in (self.least, self.greatest)
        )
        return Ordering(self.by, f"_{self.position}_block", *bounds, self.block_size)


def aggregate_preceding(
    df: DataFrame,
    ordering: Ordering,
    value: Column,
    agg: AssociativeAggregate,
    name: str,
) -> DataFrame:
    """Aggregate ``value`` over the group's preceding rows into ``name``; null if there are none."""

    def aggregate_over_window(keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*cols(keys)).orderBy(col(ordering.position))
        return agg.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if ordering.fits_one_block:
        return df.withColumn(name, aggregate_over_window(ordering.by))

    block_order = ordering.of_blocks
    keys = [*ordering.by, block_order.position]
    carry_col = f"{block_order.position}_carry"
    bucketed = df.withColumn(block_order.position, ordering.block)
    # Most rows are in the first block, which has no carry-in, so only its non-null values matter.
    filtered = bucketed.where(
        value.isNotNull() | (col(block_order.position) > block_order.least)
    )
    summaries = filtered.groupBy(*cols(keys)).agg(
        agg.aggregate(value).alias("_summary")
    )
    prefix_aggs = aggregate_preceding(
        summaries, block_order, F.col("_summary"), agg, carry_col
    )
    return (
        bucketed.withColumn(name, aggregate_over_window(keys))
        .join(
            prefix_aggs.where(col(carry_col).isNotNull()).drop("_summary"), keys, "left"
        )
        .select(*cols(df.columns), agg.combine(col(carry_col), col(name)).alias(name))
    )


def concat_ordered(
    df: DataFrame, by: Sequence[str], position: str, text_col: str, sep: str = "\n"
) -> DataFrame:
    """Concatenate each group's non-null strings in order: ``(*by, n_lines, n_null, body)``.

    ``body`` is null if all inputs are null. Blocks are sorted and concatenated in parallel before
    being merged into a single row, which Spark limits to 2 GB.
    """
    chunks = df.select(
        *cols([*by, position]),
        col(text_col).isNotNull().cast("long").alias("n_lines"),
        col(text_col).isNull().cast("long").alias("n_null"),
        col(text_col).alias("body"),
    )
    ordering = Ordering.measure(df, by, position)
    while not ordering.fits_one_block:
        block = ordering.block.alias(ordering.of_blocks.position)
        chunks = _concat_chunks(chunks, [*by, block], ordering.position, sep)
        ordering = ordering.of_blocks
    return _concat_chunks(chunks, by, ordering.position, sep)


def _concat_chunks(
    chunks: DataFrame, keys: Sequence[Column | str], position: str, sep: str
) -> DataFrame:
    sorted_chunks = sort_array(collect_list(struct(col(position), "body")))
    return chunks.groupBy(*cols(keys)).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_null").alias("n_null"),
        when(count("body") > 0, array_join(sorted_chunks["body"], sep)).alias("body"),
    )
