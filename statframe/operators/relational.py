"""Projections, filters, per-key row selection, anti joins and range expansion."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    try_add,
    when,
)

from statframe import limits
from statframe.functions.names import col, cols
from statframe.session import estimate_task_count

_BLOCKS_PER_TASK = 512


def keep(df: DataFrame, *columns: str) -> DataFrame:
    """Select the named columns."""
    return df.select(*cols(columns))


def derive(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(expressions)


def where_equal(df: DataFrame, **values: object) -> DataFrame:
    """Filter to rows where every named column equals the given value. Null never matches."""
    for name, value in values.items():
        df = df.where(col(name) == lit(value))
    return df


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame ``(n_rows)``."""
    return df.agg(count("*").alias("n_rows"))


def melt(
    df: DataFrame, values: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*by, variable, value)``, where ``variable`` is the index into ``values``.

    Grouping by an integer index is much cheaper than grouping by the names ``unpivot`` produces.
    """
    exploded = posexplode(array(*cols(values))).alias("variable", "value")
    return df.select(*cols(by), exploded)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row by ``order_by``. Nulls sort first.

    ``aggregates`` are computed over all the key's rows in the same pass. Partial aggregation runs
    before the shuffle, so a skewed key costs no more than any other.
    """
    return _pick_per_key(df, key, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the last row by ``order_by``."""
    return _pick_per_key(df, key, order_by, max_by, aggregates)


def _pick_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    select_row: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*cols(key)).agg(
        select_row(struct(*cols(non_key_columns)), struct(*cols(order_by))).alias(
            "_row"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return keep(deduplicated.select("*", "_row.*"), *df.columns, *aggregates)


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, with a 1-based ``rank_no``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task shuffles only
    its local top rows per key.
    """
    rank = row_number().over(Window.partitionBy(*cols(key)).orderBy(*cols(order_by)))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= limit)


def complement(df: DataFrame, excluded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join ``df`` against ``excluded`` on ``key``. Null keys never match."""
    return df.join(keep(excluded, *key).distinct(), list(key), "anti").select(
        *cols(df.columns)
    )


def expand_range(
    df: DataFrame,
    first: Column | str,
    last: Column | str,
    name: str,
    spread: bool = True,
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    A null bound or ``first > last`` yields no rows. Ranges are split into blocks. If ``spread`` is
    set, the blocks are repartitioned before expansion so that a very large range is distributed
    across many tasks. Choosing the partition count takes one extra scan of the bounds.
    """
    spark = df.sparkSession
    block_size = limits.BLOCK_ROWS.of(spark)
    start, end = col(name), F.col("_last")
    ranges = df.withColumns(
        {name: col(first).cast("long"), "_last": col(last).cast("long")}
    )

    def split_ranges(ranges_df: DataFrame, step: int) -> DataFrame:
        starts = when(start <= end, sequence(start, end, lit(step).cast("long")))
        subranges = ranges_df.withColumn(name, explode(starts))
        return subranges.withColumn("_last", least(end, try_add(start, lit(step - 1))))

    blocks = split_ranges(split_ranges(ranges, block_size * block_size), block_size)
    if spread:
        hashable_columns = [
            column for column, dtype in blocks.dtypes if "map<" not in dtype
        ]
        n_rows = (
            ranges.where(start <= end)
            .agg(F.sum(end.cast("double") - start + 1))
            .first()[0]
        )
        n_partitions = estimate_task_count(
            spark, n_rows or 0, _BLOCKS_PER_TASK * block_size
        )
        blocks = blocks.repartition(n_partitions, *cols(hashable_columns))
    return split_ranges(blocks, 1).drop("_last")
