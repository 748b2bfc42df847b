"""Bootstrap confidence bands for per-group regression lines.

Resamples are never materialised. Each is a vector of draw counts, and its line is computed from
five weighted sums. Duplicate points are collapsed into counts and each group is hash-partitioned
into small chunks, which sample their draw counts and return only the sums.

Every resample has exactly as many rows as its group. Draws are allocated by recursively halving
the group with binomial splits, each seeded by its row range. Every chunk can therefore compute
its own allocation without coordinating with other chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    collect_list,
    count,
    count_distinct,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from statframe import limits
from statframe.functions.names import col, cols
from statframe.models.grouped import fit_lines_by_group, evaluate_lines_on_grid
from statframe.models.moments import mean_of
from statframe.operators.joins import join_lookup, join_null_safe
from statframe.operators.missing import drop_incomplete_rows
from statframe.operators.ordered import SUM_AGGREGATE, Ordering, aggregate_preceding
from statframe.session import estimate_task_count
from statframe.sources.local import as_struct
from statframe.sources.workspace import checkpoint, checkpoint_to_parquet

# Each chunk holds a draw count matrix of this many points by the number of resamples.
_CHUNK_POINTS = 2048
_CHUNKS_PER_TASK = 64
_SUMS = ("w", "wx", "wy", "wxx", "wxy")


def bootstrap_band(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    points: int = 100,
    level: float = 0.95,
    resamples: int = 1000,
    min_distinct: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Compute a bootstrap confidence band along each group's regression line.

    Returns ``(*by, point_no, n, <x>, fit, band_low, band_high)``. The band is null for a group
    with fewer than ``min_distinct`` distinct x values. It depends on the seed and the data, but
    not on row order or partitioning.
    """
    xy_df = drop_incomplete_rows(df, [x, y]).select(
        *cols(by), col(x).cast("double").alias("_x"), col(y).cast("double").alias("_y")
    )
    deduped = checkpoint_to_parquet(
        xy_df.groupBy(*cols(by), "_x", "_y").agg(count("*").alias("_copies"))
    )
    sizes = deduped.groupBy(*cols(by)).agg(
        count_distinct("_x").alias("_distinct"),
        ceil(count("*") / _CHUNK_POINTS).alias("_chunks"),
    )
    lines = checkpoint(
        join_null_safe(fit_lines_by_group(xy_df, "_x", "_y", by), sizes, by, "inner")
    )

    eligible = lines.where(F.col("_distinct") >= min_distinct)
    joined = join_lookup(
        deduped, eligible.select(*cols(by), "n", "mean", "_chunks"), by, "inner"
    )
    centred = joined.select(
        struct(*cols(by)).alias("_group"),
        pmod(xxhash64("_x", "_y"), F.col("_chunks")).alias("_chunk"),
        (F.col("_x") - mean_of(0)).alias("_x"),
        (F.col("_y") - mean_of(1)).alias("_y"),
        "_copies",
        "n",
    )
    n_chunks, max_chunks = eligible.agg(F.sum("_chunks"), F.max("_chunks")).first()
    chunked = _with_chunk_offsets(centred, n_chunks or 0, max_chunks or 0)
    fits = join_null_safe(
        lines, _fit_bootstrap_lines(chunked, resamples, seed), by, "left"
    )
    grid = evaluate_lines_on_grid(
        fits.withColumn("_limits", _confidence_band(points, level)), points
    )
    bounds = F.col("_limits")[F.col("point_no")]
    return grid.select(
        *cols([*by, "point_no", "n"]),
        F.col("_at").alias(x),
        "fit",
        (mean_of(1) + bounds[0]).alias("band_low"),
        (mean_of(1) + bounds[1]).alias("band_high"),
    )


def _with_chunk_offsets(points: DataFrame, n_chunks: int, max_chunks: int) -> DataFrame:
    """Add ``_before``, the row count of the group's preceding chunks, and repartition by chunk."""
    spark = points.sparkSession
    keys = ["_group", "_chunk"]
    sizes = points.groupBy(*keys).agg(F.sum("_copies").alias("_rows"))
    ordering = Ordering(
        ("_group",), "_chunk", 0, max_chunks, max(limits.BLOCK_ROWS.of(spark), 2)
    )
    offsets = aggregate_preceding(
        sizes, ordering, F.col("_rows"), SUM_AGGREGATE, "_before"
    )
    joined = points.join(offsets.fillna(0, "_before"), keys)
    # Repartition last, since the partitioning would be lost if Spark chose a broadcast join.
    # Reverse the keys, or Spark may drop the repartition as redundant with the join's shuffle.
    return joined.repartition(
        estimate_task_count(spark, n_chunks, _CHUNKS_PER_TASK), *reversed(keys)
    )


def _fit_bootstrap_lines(points: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return ``_draws`` per group: each resample's intercept and slope on the centred data."""

    def count_draws_before(offset: int, n: int, group_seed: int) -> np.ndarray:
        """Count how many of each resample's ``n`` draws hit the group's first ``offset`` rows."""
        low = 0
        high = n
        n_before = np.zeros(resamples, int)
        n_within = np.full(resamples, n)
        while low < offset < high:
            middle = (low + high) // 2
            rng = np.random.default_rng([seed, group_seed, 0, low, high])
            n_left = rng.binomial(n_within, (middle - low) / (high - low))
            if offset < middle:
                high, n_within = middle, n_left
            else:
                low = middle
                n_before = n_before + n_left
                n_within = n_within - n_left
        return n_before + n_within if offset == high else n_before

    def resample_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([(name, "ascending") for name in ("_x", "_y", "_copies")])
        x, y, weights = (chunk[name].to_numpy() for name in ("_x", "_y", "_copies"))
        n, group_seed, start = (
            chunk[name][0].as_py() % 2**64 for name in ("n", "_seed", "_before")
        )
        draws = count_draws_before(
            start + int(weights.sum()), n, group_seed
        ) - count_draws_before(start, n, group_seed)
        rng = np.random.default_rng([seed, group_seed, 1, start])
        counts = rng.multinomial(draws, weights / weights.sum()).astype(float)
        sums = np.stack([np.ones_like(x), x, y, x * x, x * y]) @ counts.T
        groups = pa.repeat(chunk["_group"][0], resamples)
        return pa.table(
            [groups, np.arange(resamples), *sums], ["_group", "resample", *_SUMS]
        )

    sum_fields = as_struct(
        "resample bigint, " + ", ".join(f"{name} double" for name in _SUMS)
    )
    sums = (
        points.withColumn("_seed", xxhash64("_group"))
        .groupBy("_group", "_chunk")
        .applyInArrow(
            resample_chunk, StructType([points.schema["_group"], *sum_fields])
        )
        .groupBy("_group", "resample")
        .agg(*(F.sum(name).alias(name) for name in _SUMS))
    )
    w, wx, wy, wxx, wxy = cols(_SUMS)
    slope = try_divide(w * wxy - wx * wy, w * wxx - wx * wx)
    line = when(slope.isNotNull(), array((wy - slope * wx) / w, slope))
    fits = sums.groupBy("_group").agg(collect_list(line).alias("_draws"))
    return fits.select("_group.*", "_draws")


def _confidence_band(points: int, level: float) -> Column:
    """Compute the lower and upper quantiles of a group's ``_draws`` lines at each grid point."""
    tail_probs = [(1 - level) / 2, (1 + level) / 2]

    def compute_bounds(draws: pa.ListScalar, start: float, stop: float) -> list | None:
        if not draws.is_valid or len(draws) == 0:
            return None
        intercepts, slopes = draws.values.flatten().to_numpy().reshape(-1, 2).T
        fits = intercepts + np.outer(np.linspace(start, stop, points), slopes)
        return np.quantile(fits, tail_probs, axis=1).T.tolist()

    @arrow_udf("array<array<double>>")
    def bounds_udf(draws: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        bounds = map(compute_bounds, draws, starts.to_pylist(), stops.to_pylist())
        return pa.array(bounds, pa.list_(pa.list_(pa.float64())))

    return bounds_udf(
        "_draws", F.col("low")[0] - mean_of(0), F.col("high")[0] - mean_of(0)
    )
