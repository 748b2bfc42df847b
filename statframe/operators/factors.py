"""Dummy encoding of categorical columns as 0/1 model terms.

A factor's levels are its distinct non-null values. The first level in code point order is the
baseline and is dropped; every other level gets a term named ``<column>_<level>``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    collect_list,
    concat,
    explode,
    from_json,
    lit,
    nullif,
    pmod,
    sequence,
    typeof,
    when,
)

from statframe import limits
from statframe.functions.names import col, cols, quoted
from statframe.operators.joins import fits_broadcast
from statframe.session import shuffle_partitions
from statframe.sources.workspace import checkpoint


def term_name(column: str, level: Column | str) -> Column | str:
    """Return the term name ``<column>_<level>``."""
    prefix = f"{column}_"
    return prefix + level if isinstance(level, str) else concat(lit(prefix), level)


def level_text(column: str) -> Column:
    """Cast the column to its level string.

    Floats keep full precision, -0.0 is normalized to 0.0, and NaN and infinities become null.
    """
    text = col(column).cast("string")
    float_text = when(text == "-0.0", "0.0").when(
        ~text.isin("NaN", "Infinity", "-Infinity"), text
    )
    return when(typeof(col(column)).isin("double", "float"), float_text).otherwise(text)


def level_number(column: str, levels: Sequence[str]) -> Column:
    """Return the 0-based index of the value in ``levels``, or null if it is not found."""
    level_array = from_json(lit(json.dumps(list(levels))), "array<string>")
    return (
        nullif(array_position(level_array, level_text(column)), lit(0)).cast("int") - 1
    )


def indicator(column: str, level: str, levels: Sequence[str]) -> Column:
    """Return 1 for ``level``, 0 for the other known ``levels``, and null for anything else."""
    return (level_number(column, levels) == levels.index(level)).cast("double")


def collect_factor_levels(df: DataFrame, column: str) -> list[str]:
    """Collect a factor's sorted levels to the driver for wide-format encoding, baseline first."""
    return sorted(row[0] for row in _distinct_levels(df, column).collect())


def encode_factors(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add one dummy column per term. Pass the training ``levels`` to encode new data consistently.

    Levels that differ only in case get separate columns, but Spark distinguishes their names only
    when ``spark.sql.caseSensitive`` is enabled.
    """
    for column in columns:
        known_levels = (
            collect_factor_levels(df, column) if levels is None else levels[column]
        )
        term_exprs = [
            f"double(_level = {index}) AS {quoted(term_name(column, level))}"
            for index, level in enumerate(known_levels[1:], start=1)
        ]
        indexed_df = df.withColumn("_level", level_number(column, known_levels))
        df = indexed_df.selectExpr("*", *term_exprs).drop("_level")
    return df


def dummy_encode_long(df: DataFrame, column: str) -> DataFrame:
    """Like :func:`encode_factors`, but return one ``coded`` row per input row and ``term``.

    Levels are hash-bucketed into arrays of bounded length and joined to the rows on bucket ID.
    """
    spark = df.sparkSession
    levels = checkpoint(_distinct_levels(df, column))
    n_levels, baseline = levels.agg(F.count("*"), F.min("_level")).collect()[0]
    n_buckets = max(math.ceil(n_levels / limits.BLOCK_ROWS.of(spark)), 1)
    buckets_df = (
        levels.where(F.col("_level") > lit(baseline))
        .groupBy(pmod(F.hash("_level"), lit(n_buckets)).alias("_pack"))
        .agg(collect_list("_level").alias("_levels"))
    )
    replicated_df = df.withColumn("_pack", _explode_range(n_buckets))
    if fits_broadcast(levels):
        joined_df = replicated_df.join(broadcast(buckets_df), "_pack")
    else:
        n_salts = shuffle_partitions(spark)
        salted_df = replicated_df.withColumn(
            "_salt", pmod(F.hash(*cols(df.columns)), lit(n_salts))
        )
        joined_df = salted_df.join(
            buckets_df.withColumn("_salt", _explode_range(n_salts)), ["_pack", "_salt"]
        )

    level = F.col("_level")
    return joined_df.withColumn("_level", explode("_levels")).select(
        *cols(df.columns),
        term_name(column, level).alias("term"),
        (col(column) == level).cast("double").alias("coded"),
    )


def _distinct_levels(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).alias("_level")).dropna().distinct()


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
