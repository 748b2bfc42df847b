"""Lookup joins that check table size before broadcasting and otherwise handle key skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from statframe import limits
from statframe.functions.names import col, cols, quoted
from statframe.operators.relational import first_per_key, keep
from statframe.sources.workspace import checkpoint, checkpoint_to_parquet

_ROW_OVERHEAD_BYTES = 48
# Maximum number of hot keys handled by a broadcast join. Remaining skewed keys are salted.
_HOT_KEYS = 1000
# Maximum number of salted keys, which bounds their broadcast size. The per-task row threshold is
# raised until no more than this many keys exceed it.
_SALTED_KEYS = 1 << 16
# 64-bit words and keys per Bloom filter block, for a false positive rate of about 0.1%.
_FILTER_WORDS = 8
_FILTER_KEYS = 32


def table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` in bytes as a hash table."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))]
    for field in df.schema:
        size_exprs += _variable_size_exprs(quoted(field.name), field.dataType)
    return expr(f"coalesce(sum(0L + {' + '.join(size_exprs)}), 0)")


def measure_bytes(df: DataFrame) -> int:
    """Compute :func:`table_bytes`."""
    return df.agg(table_bytes(df)).collect()[0][0]


def fits_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Check whether ``df`` fits the broadcast limit, measuring it unless a size bound is given."""
    size = measure_bytes(df) if known_bytes is None else known_bytes
    return size <= limits.BROADCAST_BYTES.of(df.sparkSession)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    aliases = {name: f"_right_{index}" for index, name in enumerate(on)}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Apply :func:`join_null_safe` to possibly skewed ``rows`` and a ``lookup`` table.

    The lookup should have few rows per key. It is broadcast if small enough, and otherwise joined
    with :func:`join_large_lookup`.
    """
    if fits_broadcast(lookup, lookup_bytes):
        return join_null_safe(rows, broadcast(lookup), on, how)
    return join_large_lookup(rows, lookup, on, how)


def join_large_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`join_lookup`, for a lookup that may be far larger than ``rows``.

    Rows are first counted per join key. If the distinct keys can be broadcast, the lookup is
    pruned to them before any shuffle. Hot keys use a broadcast join if their lookup entries are
    small enough, and any remaining skewed keys are salted for the shuffle.
    """
    max_rows = limits.GROUP_ROWS.of(rows.sparkSession)
    counts_df = checkpoint_to_parquet(
        rows.groupBy(*cols(on)).agg(count("*").alias("_rows")), "keys"
    )
    keys_df = keep(counts_df, *on)
    is_skewed = F.col("_rows") > max_rows
    stats_df = counts_df.agg(table_bytes(keys_df), F.sum("_rows"), count_if(is_skewed))
    key_bytes, n_rows, n_skewed_keys = stats_df.collect()[0]
    if fits_broadcast(keys_df, key_bytes):
        lookup = checkpoint_to_parquet(
            join_null_safe(lookup, broadcast(keys_df), on, "semi"), "entries"
        )
    if not n_skewed_keys:
        return join_null_safe(rows, lookup, on, how)

    rows_per_task = max(max_rows, n_rows // _SALTED_KEYS)
    grouped_by_hash = counts_df.where(F.col("_rows") > rows_per_task).groupBy(
        _key_hash(rows, on).alias("_hash")
    )
    salt_counts_df = grouped_by_hash.agg(
        ceil(F.max("_rows") / rows_per_task).alias("_salts")
    )
    top_skewed_df = counts_df.where(is_skewed).orderBy(desc("_rows")).limit(_HOT_KEYS)
    hot_keys_df = broadcast(checkpoint(keep(top_skewed_df, *on)))
    hot_lookup_df = checkpoint(join_null_safe(lookup, hot_keys_df, on, "semi"))
    if not fits_broadcast(hot_lookup_df):
        return _join_salted(rows, lookup, on, how, salt_counts_df)

    hot_joined_df = join_null_safe(
        join_null_safe(rows, hot_keys_df, on, "semi"), broadcast(hot_lookup_df), on, how
    )
    remaining_df = join_null_safe(rows, hot_keys_df, on, "anti")
    if n_skewed_keys > _HOT_KEYS:
        return hot_joined_df.unionByName(
            _join_salted(remaining_df, lookup, on, how, salt_counts_df)
        )
    return hot_joined_df.unionByName(join_null_safe(remaining_df, lookup, on, how))


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``keys_df`` and those whose key is not.

    Avoids shuffling ``rows`` by broadcasting the keys (including null), or a Bloom filter if there
    are too many. The filter size is capped at the broadcast limit, beyond which extra keys only
    add false positives to the first DataFrame.
    """
    keys_df = keep(keys_df, *on)
    if fits_broadcast(keys_df):
        broadcast_keys_df = broadcast(keys_df)
        return join_null_safe(rows, broadcast_keys_df, on, "semi"), join_null_safe(
            rows, broadcast_keys_df, on, "anti"
        )

    row_bytes = _ROW_OVERHEAD_BYTES + 8 * (1 + _FILTER_WORDS)
    max_blocks = limits.BROADCAST_BYTES.of(rows.sparkSession) // row_bytes
    n_blocks = max(min(keys_df.count() // _FILTER_KEYS, max_blocks), 1)

    key_hash = _key_hash(rows, on)
    block_id = pmod(key_hash, n_blocks)
    bit_hash = xxhash64(key_hash)
    bit_masks = {}
    for word_index in range(_FILTER_WORDS):
        bit_index = shiftright(bit_hash, 6 * word_index).bitwiseAND(63).cast("int")
        bit_masks[f"_word_{word_index}"] = call_function(
            "shiftleft", lit(1).cast("long"), bit_index
        )

    word_exprs = [bit_or(mask).alias(name) for name, mask in bit_masks.items()]
    bloom_df = keys_df.groupBy(block_id.alias("_block")).agg(*word_exprs)
    joined_df = rows.join(broadcast(bloom_df), block_id == F.col("_block"), "left")
    all_bits_set = reduce(
        and_, (F.col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items())
    )
    might_contain = coalesce(all_bits_set, lit(False))
    return keep(joined_df.where(might_contain), *rows.columns), keep(
        joined_df.where(~might_contain), *rows.columns
    )


def lookup_first(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    order_by: Sequence[str],
    value: str,
    default: Column,
) -> DataFrame:
    """Left join each row to its first matching lookup entry, ordered by ``order_by``.

    For unmatched rows ``value`` is set to ``default``, which may reference the row's columns. A
    null ``value`` in a matching entry stays null. Null keys never match, and rows never fan out.
    """
    for name in on:
        lookup = lookup.where(col(name).isNotNull())
    deduplicated_df = first_per_key(lookup, on, order_by).withColumn(
        "_found", lit(True)
    )
    joined_df = join_lookup(
        rows, deduplicated_df, on, lookup_bytes=measure_bytes(lookup)
    )
    resolved_value = when(F.col("_found"), col(value)).otherwise(default)
    return joined_df.withColumn(value, resolved_value).drop("_found")


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_counts_df: DataFrame,
) -> DataFrame:
    """Join after salting ``rows`` by content hash and replicating lookup entries once per salt."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            broadcast(salt_counts_df), _key_hash(rows, on) == F.col("_hash"), "left"
        )
        return (
            joined_df.fillna(1, "_salts")
            .withColumn("_salt", salt)
            .drop("_hash", "_salts")
        )

    row_hash = xxhash64(
        *(col(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    salted_df = add_salt(rows, pmod(row_hash, "_salts"))
    replicated_df = add_salt(lookup, explode(sequence(lit(0), F.col("_salts") - 1)))
    return join_null_safe(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    return xxhash64(*(col(name).try_cast(rows.schema[name].dataType) for name in on))


def _variable_size_exprs(value: str, dtype: DataType) -> list[str]:
    """Return SQL expressions for a value's size beyond its fixed 8 bytes in the row."""
    if isinstance(dtype, StructType):
        field_exprs = (
            _variable_size_exprs(f"{value}.{quoted(field.name)}", field.dataType)
            for field in dtype
        )
        return [str(8 * len(dtype)), *chain.from_iterable(field_exprs)]
    if isinstance(dtype, StringType | BinaryType | ArrayType | MapType):
        return [f"coalesce(octet_length(string({value})), 0)"]
    return []
