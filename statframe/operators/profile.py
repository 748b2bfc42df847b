"""Column profiling, table reconciliation and two-sample comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from statframe.functions.names import col, cols
from statframe.functions.numeric import finite
from statframe.functions.text import byte_length
from statframe.operators.joins import fits_broadcast, join_large_lookup, table_bytes
from statframe.operators.missing import nan_as_null, numeric_columns
from statframe.operators.ranks import compare_distributions, exact_summary
from statframe.operators.relational import melt
from statframe.operators.summary import sketch_summary, with_merge_salt
from statframe.sources.local import from_local

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
SUMMARY_COLUMNS = (
    "n",
    "n_missing",
    "mean",
    "stddev",
    "min_value",
    *QUARTILES,
    "max_value",
)

# 2^14 registers give a standard error of 0.8%, and exact counts at low cardinality.
_SKETCH_BITS = 14


def named_quantiles(
    array: Column | str, probabilities: Mapping[str, float]
) -> dict[str, Column]:
    """Map each name in ``probabilities`` to the corresponding element of a quantile array."""
    return {name: col(array)[index] for index, name in enumerate(probabilities)}


def describe(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    rank_error: float | None = None,
) -> DataFrame:
    """Compute statistics per group and numeric column: ``(*by, variable, *SUMMARY_COLUMNS)``.

    Quartiles are exact, averaging the two adjacent values when the rank falls between them. If
    ``rank_error`` is set, they are estimated from a sketch and the table is scanned only once.
    """
    columns = columns or [name for name in numeric_columns(df) if name not in by]
    long_df = melt(df, _as_doubles(columns), by)
    keys = [*by, "variable"]
    if rank_error is None:
        summary = exact_summary(
            long_df, "value", keys, list(QUARTILES.values()), "averaged"
        )
    else:
        summary = sketch_summary(
            long_df, "value", keys, list(QUARTILES.values()), rank_error
        )
    summary = summary.withColumns(named_quantiles("quantiles", QUARTILES))
    named_summary = _with_variable_names(summary, columns, by).fillna(
        0, ["n", "n_missing"]
    )
    return named_summary.select(*cols(keys), *SUMMARY_COLUMNS)


def contents(df: DataFrame) -> DataFrame:
    """Profile each column: ``(column_no, column_name, data_type, n_rows, n_null, max_bytes)``.

    ``max_bytes`` is the maximum UTF-8 byte length of a string column's values.
    """
    column_stats = []
    for column_no, field in enumerate(df.schema, start=1):
        is_string = isinstance(field.dataType, StringType)
        max_bytes = (
            F.max(byte_length(field.name)) if is_string else lit(None).cast("int")
        )
        column_stats.append(
            struct(
                lit(column_no).alias("column_no"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("n_rows"),
                count_if(col(field.name).isNull()).alias("n_null"),
                max_bytes.alias("max_bytes"),
            )
        )
    return _aggregate_to_rows(df, column_stats)


def level_counts(df: DataFrame) -> DataFrame:
    """Estimate cardinality, ignoring missing values: ``(column_name, n_values, n_distinct)``."""
    hashes, partial_aggs, column_stats = [], [], []
    for index, field in enumerate(df.schema):
        is_float = isinstance(field.dataType, DoubleType | FloatType)
        value = finite(field.name) + 0.0 if is_float else col(field.name)
        name = f"column_{index}"
        # Hash the values first: the HLL sketch supports few types and ignores empty strings.
        hashes.append(when(value.isNotNull(), xxhash64(value)).alias(name))
        partial_aggs.append(hll_sketch_agg(name, _SKETCH_BITS).alias(name))
        partial_aggs.append(count(name).alias(f"n_{name}"))
        n_values = coalesce(F.sum(f"n_{name}"), lit(0))
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                n_values.alias("n_values"),
                least(hll_sketch_estimate(hll_union_agg(name)), n_values).alias(
                    "n_distinct"
                ),
            )
        )
    partials = with_merge_salt(df.select(*hashes)).groupBy("salt").agg(*partial_aggs)
    return _aggregate_to_rows(partials, column_stats)


def compare_samples(
    df: DataFrame, columns: Sequence[str], in_first: Column
) -> DataFrame:
    """Compare each numeric column's distribution between two samples of a table.

    Returns ``(variable, n_first, n_second, mean_first, mean_second, max_gap)``, where
    ``max_gap`` is the exact Kolmogorov-Smirnov statistic.
    """
    long_df = melt(df.withColumn("_first", in_first), _as_doubles(columns), ["_first"])
    comparison = compare_distributions(long_df, "value", ["variable"], F.col("_first"))
    return _with_variable_names(comparison, columns, by=()).fillna(
        0, ["n_first", "n_second"]
    )


def reconcile(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each incoming row with the unique stored row for its key, treating NaN as null.

    Returns per column: ``n_equal``, ``n_changed``, ``n_filled`` (null to non-null), ``n_emptied``
    (non-null to null) and ``n_unpaired`` (incoming rows with no matching stored row).
    """
    stored_aliases = {name: f"_stored_{index}" for index, name in enumerate(columns)}
    stored_rows = nan_as_null(stored_df).where(col(key).isNotNull())
    stored_rows = stored_rows.select(*cols([key, *columns])).toDF(
        key, *stored_aliases.values()
    )
    incoming_rows = nan_as_null(incoming_df).select(*cols([key, *columns]))
    n_incoming, n_bytes = incoming_rows.agg(
        count("*"), table_bytes(incoming_rows)
    ).collect()[0]
    if fits_broadcast(incoming_rows, n_bytes):
        matched = stored_rows.join(broadcast(incoming_rows), key)
    else:
        matched = join_large_lookup(incoming_rows, stored_rows, [key], "inner")

    column_stats = []
    for name in columns:
        old, new = F.col(stored_aliases[name]), col(name)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count_if(old.eqNullSafe(new)).alias("n_equal"),
                count_if(old != new).alias("n_changed"),
                count_if(old.isNull() & new.isNotNull()).alias("n_filled"),
                count_if(old.isNotNull() & new.isNull()).alias("n_emptied"),
                (n_incoming - count("*")).alias("n_unpaired"),
            )
        )
    return _aggregate_to_rows(matched, column_stats)


def _as_doubles(columns: Sequence[str]) -> list[Column]:
    return [col(name).cast("double") for name in columns]


def _with_variable_names(
    summary: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Replace :func:`melt` indices with column names. If ungrouped, emit a row for every column."""
    if not by:
        index_rows = [(index,) for index in range(len(columns))]
        variables_df = from_local(summary.sparkSession, index_rows, "variable int")
        # Safe to broadcast: an ungrouped summary has at most one row per column.
        summary = variables_df.join(broadcast(summary), "variable", "left")
    return summary.withColumn("variable", lit(list(columns))[F.col("variable")])


def _aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates in one pass, and return each as a row."""
    return df.agg(F.array(*agg_structs).alias("entries")).select(inline("entries"))
