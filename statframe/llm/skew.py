"""Per-key aggregates for skewed joins, where one hot key may hold a third of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def aggregate_by_key(rows: DataFrame, key: str, /, **aggregates: Column) -> DataFrame:
    """Return ``(key, *aggregates)`` in a form that allows skew join optimisation on ``key``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. Returning the key as an aggregate hides the existing partitioning from the planner.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(col(key).alias("_key"))
        .agg(F.max(key).alias(key), *agg_exprs)
        .drop("_key")
    )
