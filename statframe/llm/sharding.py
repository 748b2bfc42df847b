"""Deterministic shuffling and sharding using a Feistel permutation of row numbers.

Row ``r`` of ``n`` maps to position ``p = permute(r)``, which is slot ``p div num_shards`` of shard
``p mod num_shards``. Shard sizes differ by at most one row. The permutation and its inverse depend
only on ``(n, seed)``, so no ordering is stored. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    expr,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from statframe.functions.names import col
from statframe.llm.ordering import running_total, materialize_with_row_ids

_DOUBLE_STEPS = 4


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom bijection on ``0 .. size - 1`` (Black and Rogaway, 2002).

    The Feistel network permutes the cells of the smallest near-square grid that holds ``size``
    values. Cycle walking reapplies the network to out-of-range results until they are in range.
    """

    size: int
    seed: int = 0

    @property
    def _width(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    @property
    def _height(self) -> int:
        return max(-(-self.size // self._width), 1)

    def apply(self, value: Column) -> Column:
        """Map a row number to its permuted position."""
        return self._walk(value, self._forwards, range(_DOUBLE_STEPS))

    def invert(self, position: Column) -> Column:
        """Map a permuted position back to its original row number."""
        return self._walk(position, self._backwards, range(_DOUBLE_STEPS)[::-1])

    def _walk(
        self,
        value: Column,
        round_func: Callable[[Column, Column], Column],
        round_keys: range,
    ) -> Column:
        def apply_feistel(cell: Column) -> Column:
            row = call_function("div", cell, lit(self._width))
            initial = _cell(row, cell % self._width)
            return aggregate(
                lit(list(round_keys)),
                initial,
                round_func,
                lambda acc: acc.row * self._width + acc.place,
            )

        def cycle_walk(cell: Column, _: Column) -> Column:
            return when(cell < self.size, cell).otherwise(apply_feistel(cell))

        # Cycle walking visits each unused cell at most once, which bounds the number of iterations.
        num_unused = self._width * self._height - self.size
        permuted = apply_feistel(value.cast("bigint"))
        cycle_walked = aggregate(
            array_repeat(permuted, num_unused), permuted, cycle_walk
        )
        return when(permuted < self.size, permuted).otherwise(cycle_walked)

    def _forwards(self, cell: Column, key: Column) -> Column:
        row = (cell.row + self._shift(2 * key, cell.place, self._height)) % self._height
        return _cell(
            row, (cell.place + self._shift(2 * key + 1, row, self._width)) % self._width
        )

    def _backwards(self, cell: Column, key: Column) -> Column:
        column = pmod(
            cell.place - self._shift(2 * key + 1, cell.row, self._width), self._width
        )
        row = pmod(cell.row - self._shift(2 * key, column, self._height), self._height)
        return _cell(row, column)

    def _shift(self, key: Column, half: Column, modulus: int) -> Column:
        seed = lit(self.seed).cast("bigint")
        return pmod(xxhash64(seed, key.cast("bigint"), half), modulus)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot`` that is contiguous from 0 within each shard.

    Rows are numbered by ascending ``key``, nulls first, with ties broken by content hash. The
    result therefore depends on the rows and the ``seed``, not on partitioning. Each duplicate row
    gets its own slot. Existing ``shard`` and ``slot`` columns are replaced, and all other columns
    pass through unchanged. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be positive, not {num_shards}")
    keyed = df.drop("shard", "slot").select(
        col(key).alias("key"), struct("*").alias("row")
    )
    rows = materialize_with_row_ids(
        keyed.withColumn("content", xxhash64(to_json("row"))), "rows"
    )
    row_numbers, num_rows = running_total(
        rows.drop("row"), ["key", "content", "serial"], lit(1)
    )
    position = Permutation(num_rows, seed).apply(F.col("before"))
    positions = row_numbers.select("serial", position.alias("position"))
    return rows.join(positions, "serial").select(
        "row.*",
        (F.col("position") % num_shards).cast("int").alias("shard"),
        expr(f"position div {num_shards}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to ``output_dir/shard=N/``, sorted by slot when files are read in name order.

    A large shard is split across multiple tasks. ``output_dir`` must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _cell(row: Column, column: Column) -> Column:
    return struct(row.alias("row"), column.alias("place"))
