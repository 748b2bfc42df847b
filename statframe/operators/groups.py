"""Apply a user-defined function to each group of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statframe import limits
from statframe.functions.names import col, cols
from statframe.operators.joins import join_lookup
from statframe.session import estimate_task_count
from statframe.sources.local import as_struct
from statframe.sources.workspace import checkpoint_to_parquet

# With fewer batches, hash partitioning would give some tasks several and leave others empty.
_BATCHES_PER_TASK = 8


class GroupTooLargeError(ValueError):
    """Raised when a group is too large to process in a single task."""


class GroupTable:
    """A view of a single group, passed to the user function in :func:`apply_by_group`.

    The function is written as if for a single table. Each operation runs on all groups at once,
    using hidden grouping keys to keep the groups isolated from each other.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = rows, keys

    @property
    def columns(self) -> list[str]:
        """The column names, excluding the hidden grouping keys."""
        return [name for name in self._rows.columns if name not in self._keys]

    def select(self, *columns: Column | str) -> GroupTable:
        """Select the given columns. Expressions must be row-wise."""
        return GroupTable(self._rows.select(*self._keys, *cols(columns)), self._keys)

    def with_columns(self, columns: Mapping[str, Column]) -> GroupTable:
        """Add or replace columns. Expressions must be row-wise."""
        return GroupTable(self._rows.withColumns(dict(columns)), self._keys)

    def where(self, condition: Column | str) -> GroupTable:
        """Filter rows by the given condition."""
        return GroupTable(self._rows.where(condition), self._keys)

    def agg(self, *aggregates: Column, by: Sequence[str] = ()) -> GroupTable:
        """Aggregate to one row, or one per value of ``by``. An empty group produces no rows."""
        return GroupTable(
            self._rows.groupBy(*self._keys, *cols(by)).agg(*aggregates), self._keys
        )

    def join(
        self, summary: GroupTable, on: Sequence[str] = (), how: str = "inner"
    ) -> GroupTable:
        """Join a summary of the same group that has a single row, or one per value of ``on``."""
        summary_df = checkpoint_to_parquet(summary._rows, "group_summary")
        return GroupTable(
            join_lookup(self._rows, summary_df, [*self._keys, *on], how), self._keys
        )


def apply_by_group(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[GroupTable], GroupTable],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group and return the combined results, cast to ``schema``.

    Works for groups of any size, since no group has to fit in a single task.
    """
    keys = {f"_group_{index}": col(name) for index, name in enumerate(by)}
    output_schema = as_struct(schema)
    result_df = func(GroupTable(df.withColumns(keys), list(keys)))._rows
    return result_df.select(
        *(col(field.name).cast(field.dataType) for field in output_schema)
    )


def apply_in_pandas(
    df: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`apply_by_group`, but pass each group to ``func`` as a pandas DataFrame.

    Non-empty results must contain the columns in ``schema``. Each group must fit in a single task,
    so :class:`GroupTooLargeError` is raised up front if any group exceeds ``limits.GROUP_ROWS``.
    """
    max_rows = limits.GROUP_ROWS.of(df.sparkSession)
    group_sizes_df = df.groupBy(*cols(by)).agg(count("*").alias("_rows"))
    n_rows, largest_group_size = group_sizes_df.agg(
        F.sum("_rows"), F.max("_rows")
    ).collect()[0]
    if largest_group_size is not None and largest_group_size > max_rows:
        raise GroupTooLargeError(
            f"a group has {largest_group_size} rows; use apply_by_group "
            f"or raise {limits.GROUP_ROWS.setting} above {max_rows}"
        )
    return _apply_in_batches(df, by, func, as_struct(schema), n_rows or 0)


def _apply_in_batches(
    df: DataFrame, by: Sequence[str], func: Callable, schema: StructType, n_rows: int
) -> DataFrame:
    """Send complete groups to Python workers in batches of a few thousand rows.

    With ``applyInPandas``, transferring a small group costs several times more than processing it.
    """
    arrow_schema = to_arrow_schema(schema)
    input_cols = df.columns

    def iter_groups(batch: pa.Table) -> Iterator[pd.DataFrame]:
        batch = batch.sort_by("_group")
        _, offsets = np.unique(batch["_group"].to_numpy(), return_index=True)
        rows = batch.select(input_cols)
        # Convert groups separately so a null in one does not upcast another's integers to floats.
        for start, stop in pairwise([*offsets, len(rows)]):
            yield rows[start:stop].to_pandas(use_threads=False)

    def process_batch(batch: pa.Table) -> pa.Table:
        results = [pdf for pdf in map(func, iter_groups(batch)) if len(pdf)]
        arrays = [
            pa.chunked_array([pa.array(pdf[name], dtype) for pdf in results], dtype)
            for name, dtype in zip(arrow_schema.names, arrow_schema.types, strict=True)
        ]
        return pa.table(arrays, schema=arrow_schema).combine_chunks()

    spark = df.sparkSession
    n_tasks = estimate_task_count(
        spark, n_rows, _BATCHES_PER_TASK * limits.BLOCK_ROWS.of(spark)
    )
    n_batches = _BATCHES_PER_TASK * n_tasks
    return (
        df.withColumn("_bundle", pmod(xxhash64(*cols(by)), lit(n_batches)))
        .repartition(n_tasks, "_bundle")
        .withColumn(
            "_group",
            dense_rank().over(Window.partitionBy("_bundle").orderBy(*cols(by))),
        )
        .groupBy("_bundle")
        .applyInArrow(process_batch, schema)
    )
