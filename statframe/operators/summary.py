"""Single-column summary statistics and sketch-based approximate quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    spark_partition_id,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from statframe.functions.names import cols
from statframe.functions.numeric import double_array, finite
from statframe.session import shuffle_partitions

# A KLL sketch of size k exceeds a rank error of 3n/k in 1% of cases. This factor is far safer.
_KLL_SIZE_TIMES_ERROR = 8
_KLL_SIZES = range(8, 65536)


def summary_aggregates(value: Column | str) -> list[Column]:
    """Build ``n``, ``n_missing``, ``mean``, sample ``stddev``, ``min_value`` and ``max_value``."""
    finite_value = finite(value)
    return [
        count(finite_value).alias("n"),
        count_if(finite_value.isNull()).alias("n_missing"),
        avg(finite_value).alias("mean"),
        stddev_samp(finite_value).alias("stddev"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    ]


def with_group_mean(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``group_mean``, the average of the partial summaries' ``mean`` weighted by ``n``.

    The number of partial summaries per group must be bounded.
    """
    window = Window.partitionBy(*cols(by))
    weighted_sum = F.sum(col("n") * col("mean")).over(window)
    return partials.withColumn(
        "group_mean", try_divide(weighted_sum, F.sum("n").over(window))
    )


def merge_partial_summaries(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Merge partial summaries into per-group :func:`summary_aggregates` and extra ``aggregates``.

    Each input row needs a row count (``rows``), the ``n``, ``mean``, population ``variance``,
    ``low`` and ``high`` of its values, and the ``group_mean``.
    """
    n = F.sum("n")
    low = F.min("low")
    high = F.max("high")
    sum_of_squares = expr("sum(n * (variance + pow(mean - group_mean, 2)))")
    return df.groupBy(*cols(by)).agg(
        n.alias("n"),
        (F.sum("rows") - n).alias("n_missing"),
        when(low < high, F.max("group_mean")).otherwise(low).alias("mean"),
        when(low < high, sqrt(sum_of_squares / (n - 1)))
        .when(n > 1, 0.0)
        .alias("stddev"),
        low.alias("min_value"),
        high.alias("max_value"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def with_merge_salt(df: DataFrame) -> DataFrame:
    """Add a ``salt`` column for merging sketches in two stages.

    A large scan produces one sketch per partition, which is too many for a single task to merge.
    """
    return df.withColumn(
        "salt", spark_partition_id() % shuffle_partitions(df.sparkSession)
    )


def sketch_summary(
    df: DataFrame,
    value: Column | str,
    by: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Compute :func:`summary_aggregates` and a ``quantiles`` array per group in a single pass.

    Each quantile is an observed value within ``rank_error * n`` ranks of the exact quantile.
    """
    sketch_size = math.ceil(_KLL_SIZE_TIMES_ERROR / rank_error) if rank_error > 0 else 0
    if sketch_size not in _KLL_SIZES:
        raise ValueError(f"no sketch has a rank error of {rank_error}")

    keys = [f"key_{index}" for index in range(len(by))]
    values = with_merge_salt(df.select(*cols(by), finite(value)).toDF(*keys, "value"))
    partials = values.groupBy(*keys, "salt").agg(
        count("*").alias("rows"),
        count("value").alias("n"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        kll_sketch_agg_double("value", sketch_size).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    quantiles = kll_sketch_get_quantile_double(
        merged_sketch, double_array(probabilities)
    )
    summary = merge_partial_summaries(
        with_group_mean(partials, keys), keys, quantiles=when(F.sum("n") > 0, quantiles)
    )
    return summary.toDF(*by, *summary.columns[len(by) :])
