"""Global running totals that avoid moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from statframe.sources.workspace import checkpoint_to_parquet


def materialize_with_row_ids(
    df: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Checkpoint ``df`` with a ``serial`` row id that is unique even across duplicate rows.

    The ids are arbitrary, but once written they are stable across task retries.
    """
    with_row_ids = df.withColumn("serial", monotonically_increasing_id())
    return checkpoint_to_parquet(with_row_ids, label, compression)


def running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, int]:
    """Return ``df`` with an exclusive prefix sum of ``weight`` in ``before``, and the grand total.

    ``weight`` must be an integer column and ``order_by`` must have no ties; nulls sort first. Rows
    are range-partitioned, then checkpointed because the partition bounds are sampled. Each
    partition's cumulative sum is offset by the total of the preceding partitions. Only one value
    per partition is collected to the driver.
    """
    partitioned = checkpoint_to_parquet(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    partition_sums = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    num_partitions = max(partition_sums, default=0) + 1
    *offsets, total = accumulate(
        (partition_sums.get(i, 0) for i in range(num_partitions)), initial=0
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = offset + F.sum(weight).over(window) - weight
    result = partitioned.repartitionById(num_partitions, col("_range")).withColumn(
        "before", prefix_sum
    )
    return result.drop("_range"), total
